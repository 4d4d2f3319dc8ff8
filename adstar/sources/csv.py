"""Read raw CSV exports into the raw landing shape.

Every field is read as text and every row is tagged with its ``source_file``
and 1-based ``line_no`` (the header is line 0), which the load uses to pick
winning rows and to report rejects.

Line numbers are assigned without gathering a file into one task: each row
knows the byte offset of the file split it was read from and its position
within that split (``monotonically_increasing_id`` counts rows within a
partition), so counting rows per split and summing the counts of the earlier
splits of the same file gives every row's line number.  Only the small
per-split table is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _number_lines(tagged: DataFrame, first_line: int) -> DataFrame:
    """``tagged`` has ``source_file``, ``_block`` and ``_id`` columns."""
    blocks = (tagged.groupBy("source_file", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = tagged.join(blocks, ["source_file", "_block"])
    line_no = F.col("_before") + (F.col("_id") - F.col("_first_id")) + F.lit(first_line)
    return numbered.withColumn("line_no", line_no.cast("bigint")).drop(
        "_block", "_id", "_n", "_first_id", "_before")


def _tag(df: DataFrame) -> DataFrame:
    return (df.withColumn("source_file", F.input_file_name())
            .withColumn("_block", F.input_file_block_start())
            .withColumn("_id", F.monotonically_increasing_id()))


def read_quoted_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Quoted CSV with a header (campaign and user exports).  ``columns`` are
    the header names expected; they are matched by name, not position."""
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("inferSchema", False).option("enforceSchema", False)
           .csv(path))
    present = [c for c in columns if c in raw.columns]
    missing = [F.lit(None).cast("string").alias(c) for c in columns if c not in raw.columns]
    typed = raw.select(*[F.col(c).cast("string").alias(c) for c in present], *missing)
    return _number_lines(_tag(typed), first_line=1).select(*columns, "source_file", "line_no")


def read_event_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Unquoted event CSV files as raw lines: ``file_name``, ``line_no``
    (0 for the header) and ``line``, the input of the header-driven parser."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    numbered = _number_lines(_tag(lines), first_line=0)
    return numbered.select(F.col("source_file").alias("file_name"), "line_no", "line")

