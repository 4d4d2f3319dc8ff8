"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Labels that take part, the most frequent ones first.
MAX_LABELS = 200


def drawn(rows: DataFrame, per_label: int, max_labels: int = MAX_LABELS) -> DataFrame:
    """Distinct rows of ``rows`` whose hash falls under a threshold for their
    ``label``: about twice ``per_label`` of each, or all where there are fewer.

    Every row is judged where it is read, so no task sees all rows of a label, and
    repeated rows count once.  Rows without a label are left out.
    """
    key = F.xxhash64(*[c for c in rows.columns if c != "label"])
    counts = (rows.where("label is not null").groupBy("label").agg(F.approx_count_distinct(key, 0.05).alias("n"))
              .orderBy(F.desc("n"), "label").limit(max_labels))
    share = F.pmod(key, F.lit(1 << 30)) / (1 << 30)
    return (rows.join(F.broadcast(counts), "label").where(share * F.col("n") < 2 * per_label + 50)
            .select(rows.columns).distinct())


def capped(rows: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, by a hash of the row."""
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64(*rows.columns), *rows.columns)
    return rows.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= per_label).drop("place")
