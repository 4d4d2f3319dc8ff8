"""The raw landing tables of a load.

Four tables, every data field kept as text:

* ``raw_campaigns`` — campaign master extracts, one row per campaign per
  monthly extract;
* ``raw_users`` — user exports;
* ``raw_ad_events`` — impression rows (the largest table);
* ``ad_event_lines`` — unparsed lines of a second event feed.

Each CSV-derived row carries the reader's ``source_file`` and 1-based
``line_no``; rows equal in both are copies of one landed line.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE_NAMES = ("raw_campaigns", "raw_users", "raw_ad_events", "ad_event_lines")


def raw_table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw landing table stored as Parquet under ``data_dir``."""
    return spark.read.parquet(raw_table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one dataset."""

    campaigns: DataFrame
    users: DataFrame
    events: DataFrame
    event_lines: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str,
                 with_lines: bool = False) -> "RawTables":
        return cls(
            campaigns=read_raw_table(spark, data_dir, "raw_campaigns"),
            users=read_raw_table(spark, data_dir, "raw_users"),
            events=read_raw_table(spark, data_dir, "raw_ad_events"),
            event_lines=(read_raw_table(spark, data_dir, "ad_event_lines")
                         if with_lines else None),
        )
