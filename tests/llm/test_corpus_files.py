"""Manifest, phrases and SentencePiece encoding against plain versions and the
tokenizer library.  The texts are made up for these tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adstar.llm import manifest, phrases, pieces
from tests.llm import expected

DOC = "doc_id long, text string, lang string, row string, path int, rank int"


def frame(spark, rows):
    """The columns row, path and rank clash with names that the operators use."""
    return spark.createDataFrame([(*row, "x", 1, 2) for row in rows], DOC).repartition(3)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 1, "": 3}, {"a": 1300, "b": 513, "é": 9, None: 70}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rng = random.Random(1)
    ids = iter(rng.sample(range(-5000, 5000), 2000))
    rows = [(next(ids), "text", lang) for lang, size in sizes.items() for _ in range(size)]
    leaves = frame(spark, rows).withColumn("leaf", manifest.leaf(F.col("doc_id"), F.col("lang"), F.col("text")))
    want = expected.manifest([(i, lang, expected.sha256(expected.encoded(i, lang, t))) for i, t, lang in rows])
    got = manifest.build_manifest(leaves.select("doc_id", "lang", "leaf")).withColumn(
        "proved", manifest.folded(F.col("leaf"), F.col("path"))).withColumn(
        "forged", manifest.folded(F.sha2("leaf", 256), F.col("path"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["subroot"], r["root"], [tuple(step) for step in r["path"]]) == want[r["doc_id"]]
        assert r["proved"] == r["root"] != r["forged"]


def test_manifest_of_odd_rows(spark):
    rows = [(1, "a", "b", None), (1, "a", "b", None), (None, "c", None, "d"), (2, None, None, "e")]
    leaves = spark.createDataFrame(rows, "doc_id long, leaf string, lang string, root_of string")
    got = manifest.build_manifest(leaves)
    assert got.columns == [*leaves.columns, "subroot", "root", "path"]
    assert sorted(map(str, got.select(*leaves.columns).collect())) == sorted(map(str, leaves.collect()))
    assert manifest.build_manifest(leaves.limit(0)).count() == 0


def test_phrases_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SEGMENT", 20)
    monkeypatch.setattr(phrases, "HELD_ENTRIES", 500)
    monkeypatch.setattr(phrases, "BLOCK", 300)
    rng = random.Random(2)
    words = ["the", "The", "of", "New", "York", "city", "é", "a b", "x", "state-of-the-art", "of\tthe", "New York City"]
    texts = ["".join(rng.choice(words) + rng.choice(["  ", " ", " ", " ", " ", ", ", ".\n", "\r\n", "!"])
                     for _ in range(rng.randint(0, 90))) for _ in range(300)]
    rows = [(i, text, rng.choice(["en", "en", "de", None, "und"])) for i, text in enumerate(texts)]
    rows += [(900, None, "en"), (901, "", "en"), (902, " . ", "fr"), (903, "no dots " * 400, "en"), (903, "no dots " * 400, "en")]
    got = [tuple(r) for r in phrases.collocations(frame(spark, rows), top=30).collect()]
    want = expected.collocations([(lang, text) for _, text, lang in rows], top=30)
    assert len(want) > 60 and sorted(got) == sorted(want)
    assert phrases.collocations(frame(spark, rows).limit(0)).count() == 0


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_backtracking_equals_the_library(model_path):
    with open(model_path, "rb") as handle:
        words = pieces.WordPieces(handle.read())
    rng = random.Random(3)
    parts = ["a", "b", "e", "the", "ing", " ", "  ", "▁", "\n", "\t", "é", "語", "日本", "00", "=", "--", "'", "ﬁ", "①", "😀",
             "\x00", "A", "er", "th", "<s>", "<0x41>", "xx", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]
    texts += ["".join(rng.choices("abcdefghilmnorstu ", k=60)) for _ in range(2000)]
    texts += ["a" * 3000, " " * 5000, "aaab" * 2000, "=" * 3001, "語" * 2000]
    assert [words.encode(t) for t in texts] == words.library.encode(texts, add_bos=True, add_eos=True)


def test_encoded_columns(spark, model_path):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = [None, "", " ", "Some words,  twice", "Some words,  twice", "① ▁ x\n"]
    docs = frame(spark, [(i, t, "en") for i, t in enumerate(texts)])
    got = docs.select("doc_id", pieces.encode_pieces(model_path, docs["text"]).alias("e")).select("doc_id", "e.*").collect()
    for r in got:
        ids = library.encode(texts[r["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["decoded"] == library.decode(ids)
    assert len(got) == len(texts)


def test_jobs_return_checksums(spark, tmp_path):
    from adstar.llm import queries
    rows = [(i, t, "en", "s", 3) for i, t in [(0, "Abc"), (1, "abc"), (2, None), (3, ""), (7, "Abc"), (9, "abc")]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    encoded = {r["doc_id"]: r for r in queries.encode_document_pieces(spark, str(tmp_path)).collect()}
    assert encoded[2]["n_tokens"] == 2
    assert encoded[2]["ids_sha256"] == hashlib.sha256(np.array([1, 2], "<u4").tobytes()).hexdigest()
    assert encoded[0]["decoded_sha256"] == hashlib.sha256(b"Abc").hexdigest()
    proved = {r["doc_id"]: r for r in queries.prove_documents(spark, str(tmp_path)).collect()}
    # The received copy lost its capitals where 3 divides the CRC-32 of the id: of these, in document 7.
    assert {i for i, r in proved.items() if not r["verified"]} == {7}
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in proved.values())
    assert proved[1]["leaf"] == expected.sha256(expected.encoded(1, "s", "en", 3, "abc"))
    assert queries.mine_phrases(spark, str(tmp_path)).count() == 0
