"""The history of user profiles, kept as deliveries of user exports arrive.

Each delivery adds one folder with the users whose profile changed; what is
stored is never rewritten.  A ledger names the files applied, so a stopped run
goes on after its last recorded delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar.operators import normalize as N
from adstar.plans.incremental import Ledger
from adstar.schemas import RAW_USER_COLUMNS
from adstar.sources.csv_exports import split_exports

PROFILE = ["Age", "Gender", "Location"]
CHANGES = "UserID bigint, Age int, Gender string, Location string, valid_from date"


def _changes(spark: SparkSession, root: str, steps: list[int]) -> DataFrame:
    if not steps:
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(*[f"{root}/changes/{step:06d}" for step in steps])


def apply_user_deliveries(spark: SparkSession, exports: DataFrame, root: str) -> DataFrame:
    """Apply the user files of ``exports`` that are new to the history stored
    under ``root``, by date of delivery, and return the whole history.

    A delivery holds some of the users; the others keep their version.  Of a
    user's accepted records in one delivery the last by file and place counts.
    Files already applied change nothing.  A new file dated on or before the last
    applied delivery is an error: later versions were told apart without it.
    """
    ledger = Ledger(spark, f"{root}/_applied")
    applied = ledger.applied()
    date = F.split_part("file_name", F.lit("/"), F.lit(2))
    pending: dict[str, list[str]] = {}
    names = exports.where(F.startswith("file_name", F.lit("users/"))).select("file_name", date.alias("day")).distinct()
    for row in names.orderBy("day", "file_name").toLocalIterator():
        if row["file_name"] not in applied:
            pending.setdefault(row["day"], []).append(row["file_name"])
    last = max((name.split("/")[1] for name in applied), default="")
    steps = sorted(set(applied.values()))
    for day, files in pending.items():
        if day <= last:
            raise ValueError(f"{files[0]} arrived after the delivery of {last} was applied")
        raw, _ = split_exports(exports.where(date == day), "users", RAW_USER_COLUMNS)
        incoming = N.normalize_users(raw).table
        current = (_changes(spark, root, steps).groupBy("UserID")
                   .agg(F.max_by(F.struct(*PROFILE), "valid_from").alias("current")))
        changed = (incoming.join(current, "UserID", "left")
                   .where(~F.struct(*PROFILE).eqNullSafe(F.col("current")))
                   .select("UserID", *PROFILE, F.lit(day).cast("date").alias("valid_from")))
        step = steps[-1] + 1 if steps else 1
        changed.write.mode("overwrite").parquet(f"{root}/changes/{step:06d}")
        ledger.record(step, files)
        steps.append(step)
    return user_history(_changes(spark, root, steps))


def user_history(changes: DataFrame) -> DataFrame:
    """Versions with the period in which each was current; ``valid_to`` is the
    start of the next one and null for the current one."""
    following = F.lead("valid_from").over(Window.partitionBy("UserID").orderBy("valid_from"))
    return changes.select("UserID", "valid_from", following.alias("valid_to"), *PROFILE)


def events_with_user_at_impression(events: DataFrame, history: DataFrame) -> DataFrame:
    """Each impression with the profile its user had on that day; the profile is
    null where none was known yet."""
    day = F.to_date("Timestamp")
    versions = history.withColumnRenamed("UserID", "_user")
    current = ((F.col("UserID") == F.col("_user")) & (F.col("valid_from") <= day)
               & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))
    return events.join(versions, current, "left").select(
        "EventID", "UserID", "CampaignID", "Timestamp", "AdRevenue", *PROFILE, "valid_from")
