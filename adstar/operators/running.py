"""Running totals over keys of any size.

A plain window orders all rows of a key in one task.  Here rows are ordered within
slices of a key only, and each slice starts from the sum of the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, keys: list[str], slice_: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a key's rows up to each row.

    ``slice_`` must rise with ``order``, and ``order`` tell a slice's rows apart.
    """
    sliced = rows.withColumns({"_slice": slice_, "_value": value})
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy(*keys, "_slice").agg(F.sum("_value").alias("_sum"))
    starts = sums.select(*keys, "_slice", F.sum("_sum").over(before).alias("_start"))
    within = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_value").over(within)
    return (sliced.withColumn("_within", total).join(starts, [*keys, "_slice"])
            .withColumn(name, F.coalesce(F.col("_start") + F.col("_within"), F.col("_within")))
            .drop("_slice", "_value", "_start", "_within"))
