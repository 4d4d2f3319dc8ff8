"""Turn a raw corpus into clean, tokenised documents.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
returns the documents it keeps, with the columns of ``documents``; the last one
returns their encodings.  ``run`` stores what each stage returns and hands it to
the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import decontamination, language, secrets, simhash
from adstar.llm.queries import encoding_digests
from adstar.llm.staging import discarding
from adstar.sources.warehouse import job_folder, remove_folder


def _packed(docs: DataFrame) -> Column:
    """All columns of a document as one, so that no name clashes with a stage's own."""
    return F.struct(*[docs[c] for c in docs.columns]).alias("doc")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a letter.  A
    missing ``lang`` is filled in from the prediction, and stays null where no
    document has a language to learn from."""
    found = language.language_of(language.train(docs), F.col("text"))["language"]
    return (docs.where(F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce(F.col("lang"), F.nullif(found, F.lit(language.UNKNOWN)))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Ids may be null or repeated, so a document is known by its id and text; one
    without an id is kept only where its whole group has none.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.coalesce(F.md5("text"), F.lit("")).alias("digest"))
    keyed = docs.select(_packed(docs), "text", key.alias("key"))
    groups = simhash.near_duplicates(keyed, id_col="key")
    kept = groups.where(F.col("key") == F.col("component_id")).select("key")
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaked = decontamination.leaked_texts(docs, benchmark).select("text_key")
    keyed = docs.select(_packed(docs), F.md5("text").alias("key"))
    return keyed.join(leaked, F.col("key") == F.col("text_key"), "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document and replace the secrets in its text by a mark;
    ``n_chars`` follows the new text."""
    found = secrets.find_secrets(docs).where(F.size("spans") > 0).distinct()
    found = found.select(F.col("doc_id").alias("found_id"), "text_key", "spans")
    keyed = docs.select(_packed(docs), F.col("doc_id").alias("id"), F.md5("text").alias("key"))
    joined = keyed.join(found, [F.col("id").eqNullSafe(F.col("found_id")), F.col("key") == F.col("text_key")], "left")
    changed, text = F.col("spans").isNotNull(), secrets.redacted(F.col("doc.text"), F.col("spans"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*[F.when(changed, new[c]).otherwise(F.col("doc")[c]).alias(c) if c in new else F.col("doc")[c].alias(c)
                           for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining documents: their languages, token counts and checksums."""
    return encoding_digests(docs, "lang")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder.  Only the last result
    stays in the shared folder; the rest goes as soon as the next stage is stored."""
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for name, function in STAGES:
        path = job_folder(spark, f"pipeline/{name.replace(' ', '-')}")
        with discarding(spark):
            result = function(spark, docs, data_dir)
            result.write.parquet(path)
        if before:
            remove_folder(spark, before)
        docs, before = spark.read.schema(result.schema).parquet(path), path
    return docs
