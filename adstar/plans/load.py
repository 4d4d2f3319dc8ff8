"""Load a raw dataset into the star schema, and rewrite it.

The load runs the four normalisation jobs parents first, quarantines every
rejected raw row with its reason, verifies the staged tables (unique keys, no
missing required value, every impression's parents present) and only then
publishes them together.  Users and campaigns are read back from their staged
files for the impressions' parent check, which cuts the lineage and avoids
normalising them twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.functions.parsing import canonical_event_id
from adstar.operators import normalize as N
from adstar.operators import reports as R
from adstar.schemas import PRIMARY_KEYS, RAW_CAMPAIGN_COLUMNS, RAW_USER_COLUMNS, TABLES
from adstar.sources.csv_exports import split_exports
from adstar.sources.raw import RawTables
from adstar.sources.warehouse import (Warehouse, folder_exists, job_folder, new_run_id, remove_folder,
                                      stored_rows, write_counted)

LOAD_ORDER = ("Campaigns", "Users", "UsersInterests", "AdEvents")


class LoadCheckFailed(RuntimeError):
    """A staged table broke a key, NOT NULL or parent rule; nothing was
    published."""


def verify_table(name: str, df: DataFrame) -> list[str]:
    """Problems found in one staged table (empty when it is sound)."""
    keys = PRIMARY_KEYS[name]
    required = [f.name for f in TABLES[name].fields if not f.nullable]
    row = df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("dup_keys"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required],
    ).first()
    problems = []
    if row["dup_keys"]:
        problems.append(f"{name}: {row['dup_keys']} repeated keys")
    problems += [f"{name}: {row[f'null_{c}']} nulls in {c}" for c in required if row[f"null_{c}"]]
    return problems


def verify_parents(events: DataFrame, users: DataFrame, campaigns: DataFrame,
                   interests: DataFrame) -> list[str]:
    orphans = (events.select("UserID").join(users.select("UserID"), "UserID", "left_anti").limit(1).count()
               + events.select("CampaignID").join(campaigns.select("CampaignID"), "CampaignID", "left_anti").limit(1).count()
               + interests.select("UserID").join(users.select("UserID"), "UserID", "left_anti").limit(1).count())
    return ["rows without a parent"] if orphans else []


@dataclass(frozen=True)
class LoadResult:
    run_id: str
    rows: dict[str, int]
    quarantined: dict[str, int]
    #: Folder that holds all that the load wrote, and nothing else.
    folder: str


def load_dataset(spark: SparkSession, raw: RawTables, root: str,
                 run_id: str | None = None) -> LoadResult:
    """Normalise ``raw`` into Campaigns, Users, UsersInterests and AdEvents
    under ``root``, parents first, and publish them if every check passes."""
    return _load(spark, N.normalize_campaigns(raw.campaigns), N.normalize_users(raw.users),
                 lambda *parents: N.normalize_ad_events(raw.events, *parents), root, run_id)


def load_exports(spark: SparkSession, exports: DataFrame, event_lines: DataFrame, root: str,
                 run_id: str | None = None) -> LoadResult:
    """As :func:`load_dataset`, from whole CSV files of campaigns and users and
    the lines of event text files."""
    with stored_rows(spark) as store:
        campaigns, odd_campaigns = split_exports(exports, "campaigns", RAW_CAMPAIGN_COLUMNS, store)
        users, odd_users = split_exports(exports, "users", RAW_USER_COLUMNS, store)
        return _load(spark, _with_rejects(N.normalize_campaigns(campaigns), odd_campaigns),
                     _with_rejects(N.normalize_users(users), odd_users),
                     lambda *parents: N.normalize_event_lines(event_lines, *parents), root, run_id)


def _with_rejects(result: N.Normalized, misshapen: DataFrame) -> N.Normalized:
    """Quarantine records that do not fit their header too, once per place."""
    once = misshapen.dropDuplicates(N.SOURCE)
    return replace(result, rejected=result.rejected.unionByName(once, allowMissingColumns=True))


def _load(spark: SparkSession, campaigns: N.Normalized, users: N.Normalized,
          events_of: Callable[[N.Normalized, N.Normalized, N.Store], N.Normalized], root: str,
          run_id: str | None) -> LoadResult:
    wh = Warehouse(spark, root)
    run_id = run_id or new_run_id()
    folder = wh.run_path(run_id, "").rstrip("/") if folder_exists(spark, wh.root) else wh.root
    rows: dict[str, int] = {}
    quarantined: dict[str, int] = {}

    def stage(name: str, result: N.Normalized) -> DataFrame:
        rows[name] = write_counted(result.table, wh.run_path(run_id, name))
        quarantined[name] = write_counted(result.rejected, wh.run_path(run_id, f"_quarantine/{name}"))
        return spark.read.parquet(wh.run_path(run_id, name))

    staged_campaigns = stage("Campaigns", campaigns)
    staged_users = stage("Users", users)
    staged_interests = stage("UsersInterests", N.normalize_user_interests(users))
    parents_users = N.Normalized(staged_users, users.rejected, N.USER_COLUMNS)
    parents_campaigns = N.Normalized(staged_campaigns, campaigns.rejected, N.CAMPAIGN_COLUMNS)
    with stored_rows(spark) as store:
        staged_events = stage("AdEvents", events_of(parents_users, parents_campaigns, store))

    staged = {"Campaigns": staged_campaigns, "Users": staged_users,
              "UsersInterests": staged_interests, "AdEvents": staged_events}
    problems = [p for name in LOAD_ORDER for p in verify_table(name, staged[name])]
    problems += verify_parents(staged_events, staged_users, staged_campaigns, staged_interests)
    if problems:
        raise LoadCheckFailed("; ".join(problems))
    wh.publish(run_id, {name: rows[name] for name in LOAD_ORDER})
    return LoadResult(run_id, rows, quarantined, folder)


def load_summary(spark: SparkSession, result: LoadResult) -> DataFrame:
    """One row per table with the rows written, in load order."""
    return spark.createDataFrame([(name, result.rows[name]) for name in LOAD_ORDER],
                                 "table_name string, rows_written bigint")


def stored_reports(spark: SparkSession, root: str, anchor: str = R.DEFAULT_ANCHOR,
                   months: int = R.DEFAULT_MONTHS) -> dict[str, DataFrame]:
    """The seven window reports over the tables published under ``root``, also by
    an earlier session."""
    wh = Warehouse(spark, root)
    return R.window_reports(R.latest_events(wh.table("AdEvents"), anchor, months),
                            wh.table("Campaigns"), wh.table("Users"))


def cascade_delete(spark: SparkSession, wh: Warehouse, user_ids, campaign_ids,
                   run_id: str | None = None) -> dict[str, int]:
    """Remove users and campaigns with every interest and impression that
    refers to them, writing the four tables as a new published run.

    The id sets are parameters, so their size is known; they are broadcast.
    """
    user_ids = sorted({int(u) for u in user_ids})
    campaign_ids = sorted({int(c) for c in campaign_ids})
    gone_users = F.broadcast(spark.createDataFrame([(u,) for u in user_ids], "UserID bigint"))
    gone_campaigns = F.broadcast(spark.createDataFrame([(c,) for c in campaign_ids], "CampaignID bigint"))
    current = {name: wh.table(name) for name in LOAD_ORDER}
    kept = {
        "Campaigns": current["Campaigns"].join(gone_campaigns, "CampaignID", "left_anti"),
        "Users": current["Users"].join(gone_users, "UserID", "left_anti"),
        "UsersInterests": current["UsersInterests"].join(gone_users, "UserID", "left_anti"),
        "AdEvents": (current["AdEvents"].join(gone_users, "UserID", "left_anti")
                     .join(gone_campaigns, "CampaignID", "left_anti")),
    }
    run_id = run_id or new_run_id()
    rows = {name: write_counted(kept[name], wh.run_path(run_id, name)) for name in LOAD_ORDER}
    wh.publish(run_id, rows)
    return rows


def create_tables(spark: SparkSession, database: str) -> bool:
    """Create the four tables in ``database``, empty, unless it has Users already;
    returns whether it did.  Users comes last, so a stopped run is made up for."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(f"{database}.Users"):
        return False
    for name in sorted(LOAD_ORDER, key="Users".__eq__):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLES[name].fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet")
    return True


def append_tables(spark: SparkSession, wh: Warehouse, database: str) -> None:
    """Append the published rows to the tables of ``database``, parents first."""
    for name in LOAD_ORDER:
        table = spark.table(f"{database}.{name}")
        wh.table(name).select(table.columns).write.insertInto(f"{database}.{name}")


def register_tables(spark: SparkSession, wh: Warehouse, database: str) -> bool:
    """Let ``database`` name the published tables, where they are, unless it has
    Users already; returns whether it did.  Nothing is copied."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(f"{database}.Users"):
        return False
    for name in sorted(LOAD_ORDER, key="Users".__eq__):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet "
                  f"LOCATION '{wh.run_path(wh.current_run(name), name)}'")
    return True


def drop_tables(spark: SparkSession, wh: Warehouse, load: LoadResult, database: str) -> list[tuple[str, int, bool]]:
    """Drop the four tables that ``load`` stored, children first: their entries in
    ``database``, their files, and whatever else the load wrote.

    Returns (table, rows it held, whether it can still be read).  ``load`` is the
    result of a load of this session, so only files that it made are deleted.
    """
    out = []
    for name in reversed(LOAD_ORDER):
        path = wh.run_path(load.run_id, name)
        rows = spark.read.parquet(path).count()
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        remove_folder(spark, path)
        out.append((name, rows, spark.catalog.tableExists(f"{database}.{name}") or folder_exists(spark, path)))
    remove_folder(spark, load.folder)
    if load.folder != wh.root:
        wh.withdraw(load.run_id)
    return out


def withdraw_delivery(spark: SparkSession, wh: Warehouse, raw_events: DataFrame, delivery_date: str) -> DataFrame:
    """Take the event files delivered on one day back out of the stored AdEvents.

    Only events that these files hold are judged anew: another delivery of the same
    event stands in, the smallest (file, line) first, and the rest go.  Days once
    withdrawn are remembered under the warehouse's root and never stand in.  The other
    tables stay as they are.
    """
    day = F.coalesce(F.regexp_extract("source_file", "(?:^|/)ad_events/([^/]+)/", 1), F.lit(""))
    record = f"{wh.root}/_withdrawn"
    spark.createDataFrame([(delivery_date,)], "day string").write.mode("append").parquet(record)
    gone = F.broadcast(spark.read.parquet(record).distinct())
    dated = raw_events.withColumn("day", day)
    run_id = new_run_id()
    with stored_rows(spark) as store:
        # Stored, so that both joins know how few they are and leave the other events in place.
        touched = store(dated.where(F.col("day") == delivery_date).select(canonical_event_id("EventID").alias("EventID"))
                        .where("EventID is not null").distinct())
        others = store(dated.join(gone, "day", "left_anti").withColumn("id", canonical_event_id("EventID"))
                       .join(touched.withColumnRenamed("EventID", "id"), "id", "left_semi"))
        accepted, _ = N.accept_events(N.parse_event_rows(others), wh.table("Users"), wh.table("Campaigns"))
        kept = wh.table("AdEvents").join(touched, "EventID", "left_anti").select(*N.EVENT_COLUMNS)
        rows = write_counted(kept.unionByName(accepted.select(*N.EVENT_COLUMNS)), wh.run_path(run_id, "AdEvents"))
    wh.publish(run_id, {"AdEvents": rows})
    return wh.table("AdEvents")


def write_events_by_day(events: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Store impressions partitioned by ``event_date`` with rows ordered by
    Timestamp within each file.

    Range partitioning on (event_date, Timestamp) spreads a busy day over
    several tasks instead of sending each day to one task; every task writes
    sorted files into the day folders it covers.
    """
    spark = events.sparkSession
    # Range partitioning reads its input twice, once to find the bounds.
    source = job_folder(spark, "events_to_partition")
    events.write.parquet(source)
    events = spark.read.parquet(source)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (events.withColumn("event_date", F.to_date("Timestamp"))
              .repartitionByRange(n, "event_date", "Timestamp")
              .sortWithinPartitions("event_date", "Timestamp"))
    (staged.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("event_date").parquet(path))
    return spark.read.parquet(path)


def read_window_by_day(spark: SparkSession, path: str, start) -> DataFrame:
    """Read impressions at or after ``start`` (a Column) from a day-partitioned
    table; the derived ``event_date`` bound prunes whole day folders."""
    return (spark.read.parquet(path)
            .where((F.col("event_date") >= F.to_date(start)) & (F.col("Timestamp") >= start)))
