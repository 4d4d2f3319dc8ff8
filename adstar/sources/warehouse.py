"""Stored tables: where jobs write, and how a set of tables is published.

Jobs write under the shared folder that the session names in
``spark.checkpoint.dir``.  Only a session that runs on one machine may leave it
unset; its SQL warehouse directory is used then.

A load writes its tables into a run folder (``<root>/runs/<run_id>/<Table>``)
and publishes them by appending one row per table to ``<root>/_catalog``.
Spark commits each append as a whole, so readers see either the previous
published run or the new one, never a mix; a run that stops before
publishing is simply never read, and a rerun writes a fresh run folder.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and logs of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing is stored yet.  Any
    other failure to read is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the storage root."""
    return f"{storage_root(spark)}/adstar/{job}/{run_id or new_run_id()}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def stored_rows(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes rows and reads them back, for rows that are costly to
    compute and used more than once.  What it wrote is deleted when the block ends."""
    folder = job_folder(spark, "stored_rows")

    def store(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{new_run_id()}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield store
    finally:
        remove_folder(spark, folder)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite",
                  fmt: str = "parquet", **options) -> int:
    """Write ``df`` and return the number of rows written, counted by an
    observation on the write itself (no second pass over the data)."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    return int(obs.get["rows"])


class Warehouse:
    """Published star-schema tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/_catalog"

    def run_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def publish(self, run_id: str, rows: dict[str, int]) -> None:
        """Make the tables of ``run_id`` the current ones, in one commit.  Tables that
        it lacks stay as they are."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        self._enter([(run_id, name, int(n), now) for name, n in rows.items()])

    def withdraw(self, run_id: str) -> None:
        """Leave no table current, once those of ``run_id`` are dropped."""
        self._enter([(run_id, None, 0, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))])

    def _enter(self, entries: list[tuple]) -> None:
        (self.spark.createDataFrame(
            entries, "run_id string, table_name string, rows bigint, published_at timestamp_ntz")
         .coalesce(1).write.mode("append").parquet(self.catalog_path))

    def current_run(self, name: str | None = None) -> str | None:
        """Run that last published table ``name``, or any table (reads the small
        catalog)."""
        catalog = read_if_written(self.spark, self.catalog_path)
        if catalog is None:
            return None
        entries = catalog.where(F.lit(name is None) | (F.col("table_name") == name) | F.col("table_name").isNull())
        latest = entries.orderBy(F.desc("published_at"), F.desc("run_id")).select("run_id", "table_name").first()
        return latest["run_id"] if latest and latest["table_name"] else None

    def table(self, name: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.current_run(name)
        if run_id is None:
            raise LookupError(f"no published table {name} under {self.root}")
        return self.spark.read.parquet(self.run_path(run_id, name))
