"""Case- and accent-insensitive grouping of free-text labels.

Names, locations, devices and interests arrive in several spellings
(``Acme``, ``ACME``, ``Acmé``).  Groups compare text under the ICU collation
``UNICODE_CI_AI`` (white space still counts) and are labelled with their
smallest spelling in binary order.

A collated grouping key plans as a sort aggregate, so the jobs never group the
fact table by it.  They aggregate on the exact spelling first (hash aggregate
with map-side partial aggregation, one row per distinct spelling), then group
those few rows by the collated key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def fold(c) -> Column:
    """The text under the case- and accent-insensitive collation."""
    c = F.col(c) if isinstance(c, str) else c
    return F.collate(c, COLLATION)


def label_map(spellings: DataFrame, column: str, label: str = "label") -> DataFrame:
    """Map every distinct exact spelling of ``column`` to its group label.

    ``spellings`` may hold repeats; the result has one row per spelling, so a
    join on the exact value never multiplies rows.  Null stays its own group.
    """
    distinct = spellings.select(column).distinct()
    groups = (distinct.groupBy(fold(column).alias("_fold"))
              .agg(F.min(column).alias(label)))
    return (distinct.withColumn("_fold", fold(column))
            .join(groups, "_fold", "left")
            .select(column, label))


def regroup(partials: DataFrame, column: str, sums: list[str],
            mins: list[str] | None = None, maxs: list[str] | None = None) -> DataFrame:
    """Merge per-spelling partial aggregates into case/accent groups.

    ``partials`` has one row per exact spelling of ``column`` (plus any other
    grouping columns, which must be listed in neither ``sums`` nor
    ``mins``/``maxs``).  Additive columns are summed, the rest take min/max,
    and ``column`` becomes the group's smallest spelling.
    """
    mins = mins or []
    maxs = maxs or []
    others = [c for c in partials.columns if c not in {column, *sums, *mins, *maxs}]
    aggs = ([F.min(column).alias(column)]
            + [F.sum(c).cast(partials.schema[c].dataType).alias(c) for c in sums]
            + [F.min(c).alias(c) for c in mins]
            + [F.max(c).alias(c) for c in maxs])
    out = partials.groupBy(*others, fold(column).alias("_fold")).agg(*aggs)
    return out.select(*others, column, *sums, *mins, *maxs)
