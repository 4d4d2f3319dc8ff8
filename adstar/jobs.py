"""Runnable jobs: each takes a SparkSession and the folder holding the raw
landing tables (``raw_campaigns``, ``raw_users``, ``raw_ad_events``,
``ad_event_lines`` as Parquet) and returns its result as a DataFrame.

Jobs that report on the reporting window first normalise the raw tables into
the star schema and cut the window; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.operators import analytics as A
from adstar.operators import approx as AP
from adstar.operators import audience as AU
from adstar.operators import fields as FLD
from adstar.operators import modeling as M
from adstar.operators import normalize as N
from adstar.operators import quality as Q
from adstar.operators import reports as R
from adstar.plans import history as H
from adstar.plans import incremental as INC
from adstar.plans import load as L
from adstar.plans import suite as S
from adstar.sources import warehouse as W
from adstar.sources.raw import RawTables, read_raw_table


def star_schema(spark: SparkSession, data_dir: str, with_lines: bool = False) -> N.StarSchema:
    """Normalise the raw tables under ``data_dir``."""
    return N.normalize_all(RawTables.from_dir(spark, data_dir, with_lines))


def _window(spark, data_dir, anchor=R.DEFAULT_ANCHOR, months=R.DEFAULT_MONTHS):
    star = star_schema(spark, data_dir)
    return star, R.latest_events(star.events.table, anchor, months)


# --- Normalisation ------------------------------------------------------------

def _store(spark: SparkSession, name: str, result: N.Normalized) -> DataFrame:
    """Write a normalised table and its rejected rows; return the stored table."""
    folder = W.job_folder(spark, name)
    result.table.write.parquet(f"{folder}/table")
    result.rejected.write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/table")


def normalize_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir)
    return _store(spark, "Campaigns", N.normalize_campaigns(raw.campaigns))


def normalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir)
    return _store(spark, "Users", N.normalize_users(raw.users))


def normalize_user_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir)
    return _store(spark, "UsersInterests", N.normalize_user_interests(N.normalize_users(raw.users)))


def normalize_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, "AdEvents", star_schema(spark, data_dir).events)


# --- Reporting window and reports --------------------------------------------

def latest_events(spark: SparkSession, data_dir: str, anchor: str = R.DEFAULT_ANCHOR,
                  months: int = R.DEFAULT_MONTHS, table: str = S.WINDOW_TABLE) -> DataFrame:
    """Cut the reporting window and save it as table ``ad_events_latest``."""
    events = star_schema(spark, data_dir).events.table
    return S.save_window(spark, events, table, anchor, months)


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.campaign_performance(_window(spark, data_dir)[1])


def cost_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    star, window = _window(spark, data_dir)
    return R.cost_efficiency(window, star.campaigns.table)


def advertiser_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    star, window = _window(spark, data_dir)
    return R.advertiser_spending(window, star.campaigns.table)


def regional_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    star, window = _window(spark, data_dir)
    return R.regional_analysis(window, star.users.table)


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_engagement(_window(spark, data_dir)[1])


def budget_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    star, window = _window(spark, data_dir)
    return R.budget_consumption(window, star.campaigns.table)


def device_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.device_performance(_window(spark, data_dir)[1])


def per_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.per_campaign(_window(spark, data_dir)[1])


# --- Field parsers over the raw tables ------------------------------------------

def parse_targeting_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    return FLD.parse_targeting_criteria(RawTables.from_dir(spark, data_dir).campaigns)


def canonical_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return FLD.canonical_event_ids(RawTables.from_dir(spark, data_dir).events)


def parse_event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return FLD.parse_event_timestamps(RawTables.from_dir(spark, data_dir).events)


def campaign_id_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return FLD.campaign_ids_from_names(RawTables.from_dir(spark, data_dir).events)


def scan_event_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir, with_lines=True)
    users = N.normalize_users(raw.users)
    campaigns = N.normalize_campaigns(raw.campaigns)
    with W.stored_rows(spark) as store:
        return _store(spark, "scanned_events", N.normalize_event_lines(raw.event_lines, users, campaigns, store))


# --- Data quality -----------------------------------------------------------------

def _raw_dict(raw: RawTables) -> dict[str, DataFrame]:
    out = {"raw_campaigns": raw.campaigns, "raw_users": raw.users, "raw_ad_events": raw.events}
    if raw.event_lines is not None:
        out["ad_event_lines"] = raw.event_lines
    return out


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir)
    return Q.check_primary_keys(raw.campaigns, raw.users, raw.events)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir)
    return Q.check_foreign_keys(raw.events, N.normalize_users(raw.users),
                                N.normalize_campaigns(raw.campaigns))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_not_null(_raw_dict(RawTables.from_dir(spark, data_dir)))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir)
    return Q.check_domains(raw.campaigns, raw.users, raw.events)


def check_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir, with_lines=True)
    return Q.check_parse_errors(raw.campaigns, raw.users, raw.events, raw.event_lines)


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_event_report(RawTables.from_dir(spark, data_dir).events)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_arrival_report(star_schema(spark, data_dir).events)


def click_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.click_consistency_check(star_schema(spark, data_dir).events.table)


def out_of_flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_schema(spark, data_dir)
    return Q.out_of_flight_events(star.events.table, star.campaigns.table)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.raw_column_profile(_raw_dict(RawTables.from_dir(spark, data_dir, with_lines=True)))


def advertiser_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir)
    return Q.advertiser_name_variants(N.normalize_campaigns(raw.campaigns).table)


# --- Analytics ----------------------------------------------------------------------

def events_with_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    star, window = _window(spark, data_dir)
    return A.events_with_campaigns(window, star.campaigns.table)


def events_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    star, window = _window(spark, data_dir)
    return A.events_with_users(window, star.users.table)


def campaign_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_schema(spark, data_dir)
    return A.campaign_lifetime_stats(star.events.table, star.campaigns.table)


def interest_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir)
    users = N.normalize_users(raw.users)
    return A.interest_popularity(N.normalize_user_interests(users).table, users.table)


def targeting_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_schema(spark, data_dir)
    return A.targeting_compliance(star.events.table, star.users.table, star.interests.table,
                                  star.campaigns.table)


def interest_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    star, window = _window(spark, data_dir)
    return A.interest_ctr(window, star.interests.table)


def audience_demographics_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    star, window = _window(spark, data_dir)
    return A.audience_demographics_ctr(window, star.users.table)


def reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.reach_frequency(_window(spark, data_dir)[1])


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    return A.user_sessions(star_schema(spark, data_dir).events.table, gap_minutes)


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weekly_retention_cohorts(star_schema(spark, data_dir).events.table)


def impression_frequency_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.impression_frequency_per_day(star_schema(spark, data_dir).events.table)


def ctr_rollup_device_location(spark: SparkSession, data_dir: str) -> DataFrame:
    star, window = _window(spark, data_dir)
    return A.ctr_rollup_device_location(window, star.users.table)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.conversion_funnel(star_schema(spark, data_dir).events.table)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_schema(spark, data_dir)
    return A.user_activity_summary(star.events.table, star.users.table)


def daily_spend_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    return A.daily_spend_anomalies(star_schema(spark, data_dir).events.table, threshold)


def daily_campaign_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_campaign_stats(star_schema(spark, data_dir).events.table)


def hourly_device_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_device_ctr(star_schema(spark, data_dir).events.table)


def rolling_7day_campaign_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rolling_7day_campaign_ctr(star_schema(spark, data_dir).events.table)


def top_campaigns_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    star, window = _window(spark, data_dir)
    return A.top_campaigns_per_location(window, star.campaigns.table)


def advertiser_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_schema(spark, data_dir)
    return A.advertiser_monthly_spend(star.events.table, star.campaigns.table)


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.campaign_roi(star_schema(spark, data_dir).events.table)


def bid_cost_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.bid_cost_margin(star_schema(spark, data_dir).events.table)


def click_latency_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.click_latency_by_device(star_schema(spark, data_dir).events.table)


def budget_pacing(spark: SparkSession, data_dir: str, anchor: str = R.DEFAULT_ANCHOR) -> DataFrame:
    star = star_schema(spark, data_dir)
    return A.budget_pacing(star.events.table, star.campaigns.table, anchor)


def remaining_budget_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_schema(spark, data_dir)
    return A.remaining_budget_reconciliation(star.events.table, star.campaigns.table)


def campaign_frequency_cap_breaches(spark: SparkSession, data_dir: str, cap: int = 2) -> DataFrame:
    return A.frequency_cap_breaches(star_schema(spark, data_dir).events.table, cap)


def ctr_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.ctr_by_exposure(star_schema(spark, data_dir).events.table)


def ad_serving_candidates(spark: SparkSession, data_dir: str, day: str = "2024-12-30", k: int = 3) -> DataFrame:
    """For an ad server's cache: the campaigns each user may be shown on a day."""
    star = star_schema(spark, data_dir)
    return AU.serving_candidates(star.users.table, star.interests.table, star.campaigns.table, day, k)


def campaign_audience_overlap(spark: SparkSession, data_dir: str, share: float = 0.5) -> DataFrame:
    """An advertiser's campaigns that pay twice for one audience."""
    star = star_schema(spark, data_dir)
    return AU.campaign_overlap(star.events.table, star.campaigns.table, share)


def revenue_attribution(spark: SparkSession, data_dir: str, lookback_days: int = 7) -> DataFrame:
    """Revenue shared among all campaigns a user was shown before a paying click."""
    folder = W.job_folder(spark, "revenue_attribution")
    with W.stored_rows(spark) as store:
        AU.revenue_attribution(star_schema(spark, data_dir).events.table, lookback_days, store).write.parquet(folder)
    return spark.read.parquet(folder)


# --- Jobs that write ------------------------------------------------------------------
#
# Each run writes under a fresh folder below the session's storage root, unless
# it is told to continue an earlier one.


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw dataset into the four tables and report rows written."""
    root = W.job_folder(spark, "load_dataset")
    result = L.load_dataset(spark, RawTables.from_dir(spark, data_dir), root)
    return L.load_summary(spark, result)


def load_csv_exports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load CSV files of campaigns and users and event text files into the four
    tables; rows stored per table.  The tables stay under ``root``, where
    :func:`adstar.plans.load.stored_reports` reads them."""
    result = L.load_exports(spark, read_raw_table(spark, data_dir, "csv_exports"),
                            read_raw_table(spark, data_dir, "ad_event_lines"),
                            root or W.job_folder(spark, "load_csv_exports"))
    return L.load_summary(spark, result).withColumnRenamed("rows_written", "rows_stored")


def user_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every version of each user's profile, from all deliveries of user files.
    ``root`` adds new deliveries to the history kept there."""
    return H.apply_user_deliveries(spark, read_raw_table(spark, data_dir, "csv_exports"),
                                   root or W.job_folder(spark, "user_history"))


def events_with_user_at_impression(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Impressions with the profile each user had at the time."""
    return H.events_with_user_at_impression(star_schema(spark, data_dir).events.table,
                                            user_history(spark, data_dir, root))


def user_engagement_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON document per user and day, for a document store, and
    return the documents as stored."""
    star = star_schema(spark, data_dir)
    documents = A.user_engagement_documents(star.events.table, star.users.table, star.interests.table,
                                            star.campaigns.table)
    path = W.job_folder(spark, "user_engagement_documents")
    times = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    documents.write.options(**times).json(path)
    return spark.read.schema(documents.schema).options(**times).json(path)


def stream_late_event_audit(spark: SparkSession, data_dir: str, allowance: str = "2 hours") -> DataFrame:
    """Impressions per delivery file that the hourly stream drops as too late."""
    raw = RawTables.from_dir(spark, data_dir)
    return Q.late_event_audit(star_schema(spark, data_dir).events.accepted, raw.events, allowance)


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the window once, write the seven reports as CSV, drop the window."""
    star = star_schema(spark, data_dir)
    run_id = W.new_run_id()
    out_dir = W.job_folder(spark, "report_suite", run_id)
    # A per-run table name keeps concurrent suites (and a saved
    # ad_events_latest) from dropping each other's window.
    window_table = f"{S.WINDOW_TABLE}_{run_id.replace('-', '_')}"
    # Several reports join the parents, so those are stored once as well.
    parents = {}
    for name, result in (("Campaigns", star.campaigns), ("Users", star.users)):
        result.table.write.parquet(f"{out_dir}/_tables/{name}")
        parents[name] = spark.read.parquet(f"{out_dir}/_tables/{name}")
    events = N.accept_events(N.parse_event_rows(RawTables.from_dir(spark, data_dir).events),
                             parents["Users"], parents["Campaigns"])[0]
    rows = S.run_report_suite(spark, events.select(*N.EVENT_COLUMNS), parents["Campaigns"],
                              parents["Users"], out_dir, window_table)
    return S.suite_summary(spark, rows)


def adhoc_sql(spark: SparkSession, data_dir: str, sql: str = S.DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run analyst SQL over the star schema and the reporting window."""
    star = star_schema(spark, data_dir)
    tables = {"Campaigns": star.campaigns.table, "Users": star.users.table,
              "UsersInterests": star.interests.table, "AdEvents": star.events.table}
    return S.adhoc_sql(spark, tables, R.latest_events(star.events.table), sql)


def upsert_campaigns(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply every campaign extract in file-name order to a stored table.
    ``root`` continues an earlier run in that folder."""
    raw = RawTables.from_dir(spark, data_dir)
    return INC.upsert_campaigns(spark, raw.campaigns, root or W.job_folder(spark, "upsert_campaigns"))


def stored_parents(spark: SparkSession, raw: RawTables) -> tuple[DataFrame, DataFrame]:
    """Users and Campaigns, written once for the many steps that read them."""
    folder = W.job_folder(spark, "parents")
    N.normalize_users(raw.users).table.write.parquet(f"{folder}/Users")
    N.normalize_campaigns(raw.campaigns).table.write.parquet(f"{folder}/Campaigns")
    return spark.read.parquet(f"{folder}/Users"), spark.read.parquet(f"{folder}/Campaigns")


def incremental_event_load(spark: SparkSession, data_dir: str, files_per_step: int = 16,
                           root: str | None = None) -> DataFrame:
    """Append event deliveries in file-name order, skipping stored EventIDs.
    ``root`` continues an earlier run in that folder."""
    raw = RawTables.from_dir(spark, data_dir)
    return INC.incremental_event_load(spark, raw.events, *stored_parents(spark, raw),
                                      root or W.job_folder(spark, "incremental_event_load"), files_per_step)


def incremental_report_refresh(spark: SparkSession, data_dir: str, files_per_step: int = 16,
                               root: str | None = None) -> DataFrame:
    """Refresh the seven window reports as deliveries land, ``files_per_step`` at
    a time; one row per report with its final row count.  ``root`` continues an
    earlier run."""
    raw = RawTables.from_dir(spark, data_dir)
    reports = INC.incremental_report_refresh(
        spark, raw.events, *stored_parents(spark, raw),
        root or W.job_folder(spark, "incremental_report_refresh"), files_per_step)
    counts = [reports[name].agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("report"), "rows") for name in R.REPORT_ORDER if name in reports]
    return reduce(DataFrame.unionByName, counts,
                  spark.createDataFrame([], "report string, rows bigint"))


def events_by_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store AdEvents partitioned by event date; events stored per date."""
    events = star_schema(spark, data_dir).events.table
    stored = L.write_events_by_day(events, W.job_folder(spark, "events_by_day_table"))
    return stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))


def create_dataset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four tables in a new database, append the dataset to them, and
    create them again, which changes nothing; columns and rows per table."""
    root = W.job_folder(spark, "create_dataset_tables")
    database = f"tables_{W.new_run_id().replace('-', '_')}"
    L.create_tables(spark, database)
    L.load_dataset(spark, RawTables.from_dir(spark, data_dir), root)
    L.append_tables(spark, W.Warehouse(spark, root), database)
    L.create_tables(spark, database)
    tables = {name: spark.table(f"{database}.{name}") for name in L.LOAD_ORDER}
    return spark.createDataFrame([(name, table.columns, table.count()) for name, table in tables.items()],
                                 "table_name string, column_names array<string>, rows_stored bigint")


def drop_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset, name its tables in a new database, then drop them with
    their data; rows dropped per table."""
    wh = W.Warehouse(spark, W.job_folder(spark, "drop_dataset"))
    load = L.load_dataset(spark, RawTables.from_dir(spark, data_dir), wh.root)
    database = f"dataset_{W.new_run_id().replace('-', '_')}"
    L.register_tables(spark, wh, database)
    return spark.createDataFrame(L.drop_tables(spark, wh, load, database),
                                 "table_name string, rows_dropped bigint, remains boolean")


def withdraw_delivery(spark: SparkSession, data_dir: str, delivery_date: str = "2024-12-30") -> DataFrame:
    """Load the dataset, take one day's event files back out of it, and return the
    corrected AdEvents table."""
    raw, wh = RawTables.from_dir(spark, data_dir), W.Warehouse(spark, W.job_folder(spark, "withdraw_delivery"))
    L.load_dataset(spark, raw, wh.root)
    return L.withdraw_delivery(spark, wh, raw.events, delivery_date)


def cascade_delete(spark: SparkSession, data_dir: str, user_ids=(1,), campaign_ids=(1,)) -> DataFrame:
    """Load the dataset, delete the given users and campaigns with every row
    that refers to them, and report rows left per table.  By default it
    removes user 1 and campaign 1."""
    root = W.job_folder(spark, "cascade_delete")
    L.load_dataset(spark, RawTables.from_dir(spark, data_dir), root)
    rows = L.cascade_delete(spark, W.Warehouse(spark, root), user_ids, campaign_ids)
    return spark.createDataFrame([(name, rows[name]) for name in L.LOAD_ORDER],
                                 "table_name string, rows_left bigint")


# --- Approximate statistics -------------------------------------------------------------

def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_campaign_reach(_window(spark, data_dir)[1])


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_cost_quantiles(star_schema(spark, data_dir).events.table)


def approx_top_users_by_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.heavy_clickers(star_schema(spark, data_dir).events.table)


def sampled_events_by_campaign(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    return AP.sample_events(star_schema(spark, data_dir).events.table, fraction, seed)


# --- Models ----------------------------------------------------------------------------

def ctr_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ctr_smoothing(_window(spark, data_dir)[1])


def user_segments_kmeans(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return M.user_segments(star_schema(spark, data_dir).events.table, k)


def _click_features(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    star = star_schema(spark, data_dir)
    M.click_features(star.events.table, star.users.table, star.campaigns.table).write.parquet(f"{folder}/features")
    return spark.read.parquet(f"{folder}/features")


def click_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = W.job_folder(spark, "click_model")
    return M.train_click_model(_click_features(spark, data_dir, folder), f"{folder}/model")[1]


def click_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the click model on earlier impressions, save it, and score the
    impressions of the reporting window with the saved model."""
    folder = W.job_folder(spark, "click_model")
    features = _click_features(spark, data_dir, folder)
    M.train_click_model(features, f"{folder}/model")
    return M.score_clicks(M.load_click_model(f"{folder}/model"), R.latest_events(features))


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_schema(spark, data_dir)
    return M.spend_forecast(star.events.table, star.campaigns.table)
