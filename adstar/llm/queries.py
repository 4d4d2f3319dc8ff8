"""One job per operator over the tables of a dataset folder:
``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import (archive, bpe_chunks, decontamination, language, manifest, outliers, phrases, pieces, secrets,
                        sharding, simhash, token_counts, toxicity)
from adstar.sources.warehouse import job_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % folds


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, then describe each record as read back."""
    path = job_folder(spark, "archive")
    archive.write_archive(_table(spark, data_dir, "pages"), path)
    header = F.col("header")
    return archive.read_archive(spark, path).select(
        F.col("record").alias("page_id"), "payload_bytes",
        F.regexp_replace(archive.header_field(header, "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        archive.header_field(header, "WARC-Type").alias("record_type"),
        archive.record_number(archive.header_field(header, "WARC-Refers-To")).alias("refers_to"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus into 24 shards of equal row counts, then list where
    each document went."""
    path = job_folder(spark, "shards")
    sharding.write_shards(_table(spark, data_dir, "documents"), path)
    shards = spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path)
    content = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return shards.select("doc_id", sharding.record_size(F.col("text")).alias("size"),
                         F.crc32(content).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts and places per kind, and the weak
    parts that complement each other."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == secrets.KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS],
        F.sha2(F.encode(secrets.listed(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question's id."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return outliers.judge(_table(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str, context: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context."""
    docs = _table(spark, data_dir, "documents")
    tokens = token_counts.token_counter(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
                                        token_counts.frequent_pre_tokens(docs))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (docs.select("doc_id", size.alias("n_bytes"), tokens(F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > context))


def score_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learnt from two of three folds of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(_fold(3) != 1))
    return (docs.select("doc_id", (_fold(3) == 1).alias("held_out"),
                        toxicity.toxicity_of(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three of four folds."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"),
                        language.language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encoding_digests(_table(spark, data_dir, "documents"))


def encoding_digests(docs: DataFrame, *labels: str) -> DataFrame:
    """Per document: its id and the columns ``labels``, its number of tokens, and
    checksums of its ids and of the decoded text, to verify exported token files with."""
    encoded = bpe_chunks.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    digests = encoded.select(
        "text_key", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(F.array_join("ids", ","), "UTF-8"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
    return (docs.select("doc_id", *labels, bpe_chunks.text_key(F.col("text")).alias("text_key"))
            .join(digests, "text_key").drop("text_key"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of the corpus and check a received copy against it, in
    which the texts of every third document lost their capitals."""
    docs = _table(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def leaf(text: Column) -> Column:
        return manifest.leaf(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    received = F.when(_fold(3) == 0, leaf(F.translate("text", capitals, capitals.lower())))
    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), received.alias("received"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return (manifest.build_manifest(leaves)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    manifest.folded(F.coalesce("received", "leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest word phrases of every language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def encode_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text they
    decode to, to verify exported token files with."""
    encoded = pieces.encode_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), F.col("text"))
    rows = _table(spark, data_dir, "documents").select("doc_id", encoded.alias("encoded"))
    return rows.select("doc_id", F.expr("cast(octet_length(encoded.ids) div 4 as long)").alias("n_tokens"),
                       F.sha2("encoded.ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode("encoded.decoded", "UTF-8"), 256).alias("decoded_sha256"))
