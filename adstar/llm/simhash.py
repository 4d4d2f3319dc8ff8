"""Near-duplicate texts by SimHash, found with pivot distance tables.

Each text has a 64-bit fingerprint.  A table of Hamming distances from every
distinct fingerprint to many reference fingerprints replaces the comparison of
all pairs: distances are kept per quarter of the fingerprint, and two
fingerprints that differ in at most two bits agree in two quarters at least, so
they have equal distances there and meet under a common key.  Pairs whose whole
distance to any reference differs by more than the limit are discarded, and only
the rest are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.llm.components import connected_components
from adstar.llm.staging import stage

SHINGLE = 3
MAX_BITS = 2
SEED = 42
#: Shingle hashes turned into bits at once.
BLOCK = 1 << 16

QUARTERS = 4
REFERENCES = 12
#: Fingerprints under one key that are compared pair by pair.
MAX_COMPARED = 64


def fingerprint_of(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash over the word shingles of a text.

    Words are runs without ASCII white space, A to Z in lower case.  A bit is 1
    if it is set in over half of the shingles' XXH64 hashes, repeats included.
    Fewer words than a shingle make one shingle; without words all bits are 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*[words[k:] for k in range(size)]))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(gram, SEED) for gram in grams), dtype="<u8", count=len(words) - size + 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[start:start + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(text, shingle) for text in texts], dtype="int64")

    return compute(text)


def _with_distances(prints: DataFrame) -> DataFrame:
    """Add ``quarters``: per quarter, the distances of ``fp`` to the references."""
    draw = Random(SEED)
    references = [draw.getrandbits(64) - (1 << 63) for _ in range(REFERENCES)]
    width = 64 // QUARTERS
    masks = [((1 << width) - 1) << (width * q) for q in range(QUARTERS)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    return prints.withColumn("quarters", F.array(*[
        F.array(*[F.bit_count(F.col("fp").bitwiseXOR(F.lit(r)).bitwiseAND(F.lit(m))).cast("tinyint")
                  for r in references]) for m in masks]))


def _total(quarters: Column) -> list[Column]:
    return [sum((quarters[q][r].cast("int") for q in range(1, QUARTERS)), quarters[0][r].cast("int"))
            for r in range(REFERENCES)]


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints ``fp`` which
    differ in at most ``max_bits`` bits, 2 or fewer.

    Keys with many fingerprints are not compared in pairs.  There, each one
    names itself and its neighbours at one bit; two within two bits name a
    common value, and all that name a value are linked to the smallest of them.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("quarters of a fingerprint find differences of 0 to 2 bits")
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("quarters")[p], F.col("quarters")[q])
                     for n, (p, q) in enumerate(combinations(range(QUARTERS), 2))])
    keyed = _with_distances(prints).select("fp", "quarters", F.explode(keys).alias("key"))
    sizes = stage(keyed.groupBy("key").count().where("count > 1"), "pivot-keys")
    few = keyed.join(sizes.where(F.col("count") <= MAX_COMPARED), "key").drop("count")
    other = few.select("key", F.col("fp").alias("other"), F.col("quarters").alias("other_quarters"))
    pairs = few.join(other, "key").where("fp < other")
    for mine, theirs in zip(_total(F.col("quarters")), _total(F.col("other_quarters"))):
        pairs = pairs.where(F.abs(mine - theirs) <= max_bits)
    pairs = pairs.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits)
    links = pairs.select(F.col("fp").alias("a"), F.col("other").alias("b")).distinct()

    many = keyed.join(sizes.where(F.col("count") > MAX_COMPARED), "key", "left_semi").select("fp").distinct()
    if max_bits == 2:
        flips = [F.lit((1 << k) - (1 << 64) if k == 63 else 1 << k) for k in range(64)]
        near = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(bit) for bit in flips])
        named = many.select("fp", F.explode(near).alias("value"))
        common = named.groupBy("value").agg(F.min("fp").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
        dense = named.join(common, "value").where("fp != a").select("a", F.col("fp").alias("b"))
    else:
        flips = [F.lit((1 << k) - (1 << 64) if k == 63 else 1 << k) for k in range(64)] if max_bits else []
        near = many.select(F.col("fp").alias("a"), F.explode(F.array(F.col("fp"), *[
            F.col("fp").bitwiseXOR(bit) for bit in flips])).alias("b"))
        dense = near.join(many.select(F.col("fp").alias("b")), "b").where("a < b").select("a", "b")
    return links.union(dense.distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, its fingerprint as 16 hex digits, and
    ``component_id``, the smallest id it is linked to directly or through others.

    Texts without words all have fingerprint 0 and are linked like any others.
    Repeated rows stay; a null id is never a component's id unless no other is
    there.  Other columns are ignored.
    """
    prints = stage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")),
                   "fingerprints")
    smallest = stage(prints.groupBy("fp").agg(F.min("id").alias("least")), "fingerprint-classes")
    groups = connected_components(linked_fingerprints(smallest.select("fp"), max_bits))
    classes = smallest.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    classes = stage(classes, "fingerprint-components")
    ids = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(ids, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_col),
                                           F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
