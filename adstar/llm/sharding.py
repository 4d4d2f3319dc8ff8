"""Global shuffle of a corpus into equal shards, in two passes.

The first pass scatters records over buckets that fit in memory, by a seeded
hash.  The second shuffles each bucket (Spark's ``shuffle`` is a Fisher-Yates
permutation) and writes it.  The buckets one after the other are one random order
of the corpus; shards are equal runs of that order.

Every bucket has a task of its own, whose random numbers follow from the seed and the
bucket alone.  So the same seed gives the same order, however the input is split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar.llm.staging import stage

#: Text in one bucket; a task holds a few copies of it while it shuffles.
BUCKET_BYTES = 32 << 20
#: Offsets are sent to every executor for up to this many buckets, 16 MB.
MAX_BROADCAST_BUCKETS = 1_000_000
#: Copies of one record that a task writes out at a time.
COPIES = 10_000


def record_size(text: Column) -> Column:
    """Bytes of the text in UTF-8, plus 8 for the id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def _numbered_copies(rows: DataFrame, bucket_bytes: int) -> DataFrame:
    """Add ``copy``, by which repeated rows differ where all of them would fill a
    good part of a bucket; it is 0 for all others.

    Such rows are counted and written out anew, in parts, so their copies never meet
    in one task.
    """
    key = F.xxhash64("id", "text")
    many = stage(rows.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"), F.sum(record_size(F.col("text"))).alias("bytes"))
                 .where((F.col("n") > 1) & (F.col("bytes") > bucket_bytes // 4)).select("key"), "many-copies")
    keyed = rows.withColumn("key", key)
    counted = keyed.join(many, "key", "left_semi").groupBy("id", "text").agg(F.count(F.lit(1)).alias("n"))
    parts = (counted.withColumn("part", F.explode(F.expr(f"sequence(0, (n - 1) div {COPIES})"))).repartition("id", "part")
             .select("id", "text", F.explode(F.expr(f"sequence(part * {COPIES}, least(n, (part + 1) * {COPIES}) - 1)")).alias("copy")))
    return keyed.join(many, "key", "left_anti").select("id", "text", F.lit(0).cast("long").alias("copy")).union(parts)


def write_shards(docs: DataFrame, path: str, shards: int = 24, id_col: str = "doc_id",
                 text_col: str = "text", seed: int = 20, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``docs`` to ``path/shard=K``, K from 0 to ``shards`` - 1.

    Columns: the id, the text and ``slot``, the record's place in its shard from
    0 without gaps.  Shards differ by one row at most.  Null and empty texts and
    null ids stay as they are, and repeated rows are all kept.  An empty table writes
    no shard.  For very large corpora, pass buckets as large as tasks can hold, since
    each is one task.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(record_size(F.col("text"))).alias("bytes")).first()
    buckets = max(1, math.ceil((total["bytes"] or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "id", "text", "copy"), F.lit(buckets)).cast("int")
    rows = _numbered_copies(rows, bucket_bytes).select("id", "text", bucket.alias("bucket"))

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
               .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    if buckets <= MAX_BROADCAST_BUCKETS:  # shuffled buckets then stay where they are
        offsets = F.broadcast(offsets)
    # Sorting first makes the permutation independent of the order of arrival.
    shuffled = (rows.repartitionById(buckets, F.col("bucket")).groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("id", "text"))).alias("records"))
                .select("bucket", F.shuffle("records", seed).alias("records"))
                .select("bucket", F.posexplode("records").alias("place", "record"))
                .join(offsets, "bucket")
                .select("record.*", (F.col("offset") + F.col("place")).alias("position")))
    n = max(1, total["rows"])
    placed = (shuffled.withColumn("shard", F.expr(f"cast(position * {shards} div {n} as int)"))
              .withColumn("slot", F.expr(f"position - (shard * {n}L + {shards - 1}) div {shards}")))
    (placed.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "slot", "shard")
     .write.partitionBy("shard").parquet(path))
