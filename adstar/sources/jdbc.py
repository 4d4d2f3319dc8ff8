"""Copy tables to and from a relational database over JDBC.

Writes go in batches (``batchsize`` rows per round trip) from every task in
parallel, capped by ``num_partitions`` connections; reads are split into
ranges of a numeric key so each task reads one range.  The JDBC driver of the
target database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, num_partitions: int = 8, mode: str = "append") -> None:
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("numPartitions", str(num_partitions))
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_table(spark: SparkSession, url: str, table: str, key: str | None = None,
               num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table, split on the numeric ``key`` when one is given (the key
    range is looked up first, one small query)."""
    props = dict(properties or {})
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=props)


STAR_TABLE_KEYS = {"Campaigns": "CampaignID", "Users": "UserID", "UsersInterests": "UserID",
                   "AdEvents": None}


def export_star_schema(tables: dict[str, DataFrame], url: str,
                       properties: dict[str, str] | None = None, batch_size: int = 1000) -> dict[str, int]:
    """Copy the four tables, parents first, and return the rows read back."""
    spark = next(iter(tables.values())).sparkSession
    counts = {}
    for name in ("Campaigns", "Users", "UsersInterests", "AdEvents"):
        write_table(tables[name], url, name, properties, batch_size)
        back = read_table(spark, url, name, STAR_TABLE_KEYS[name], properties=properties)
        counts[name] = back.agg(F.count(F.lit(1))).first()[0]
    return counts
