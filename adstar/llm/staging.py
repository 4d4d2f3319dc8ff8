"""Results that several later steps read are written once to the shared folder
named by ``spark.checkpoint.dir`` and read back.  That cuts the lineage, so an
executor lost later costs a re-read, not a recomputation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adstar.sources.warehouse import job_folder, remove_folder

_written: list[list[str]] = []


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    if _written:
        _written[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def discarding(spark: SparkSession) -> Iterator[None]:
    """Delete what ``stage`` wrote within the block when it ends.  Results that are
    still needed must have been written elsewhere by then."""
    _written.append([])
    try:
        yield
    finally:
        for path in _written.pop():
            remove_folder(spark, path)
