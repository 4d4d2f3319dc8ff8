"""Jobs that write: loading and publishing, deletes, upserts, incremental
loads, the report suite and the day-partitioned table; and plan shapes."""

import os

import pytest

from adstar import jobs
from adstar.operators import normalize as N
from adstar.operators import reports as R
from adstar.plans import load as L
from adstar.plans import suite as S
from adstar.sources.raw import RawTables
from adstar.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_load_publishes_all_tables(spark, small, tmp_path):
    raw = RawTables.from_dir(spark, small)
    result = L.load_dataset(spark, raw, str(tmp_path))
    star = N.normalize_all(raw)
    wh = Warehouse(spark, str(tmp_path))
    assert wh.current_run() == result.run_id
    for name, table in (("Campaigns", star.campaigns.table), ("Users", star.users.table),
                        ("UsersInterests", star.interests.table), ("AdEvents", star.events.table)):
        assert result.rows[name] == table.count() == wh.table(name).count()
    assert result.quarantined["AdEvents"] > 0
    rows = L.cascade_delete(spark, wh, [1], [1])
    events = wh.table("AdEvents")
    assert events.where("UserID = 1 OR CampaignID = 1").count() == 0
    assert rows["AdEvents"] == events.count()
    assert wh.table("UsersInterests").where("UserID = 1").count() == 0


def test_load_checks_events_once(spark, small, tmp_path, monkeypatch):
    """Accepted and rejected rows come from the same pass."""
    passes, attach = [], N.attach_parent_flags
    monkeypatch.setattr(N, "attach_parent_flags", lambda *args: passes.append(1) or attach(*args))
    L.load_dataset(spark, RawTables.from_dir(spark, small), str(tmp_path))
    assert len(passes) == 1


def test_report_suite_writes_seven_reports(spark, small, tmp_path):
    star = N.normalize_all(RawTables.from_dir(spark, small))
    out = S.run_report_suite(spark, star.events.table, star.campaigns.table, star.users.table,
                             str(tmp_path / "reports"), window_table="ad_events_latest_test")
    window = R.latest_events(star.events.table)
    reports = R.window_reports(window, star.campaigns.table, star.users.table)
    assert [(name, seq) for name, seq, _ in out] == [(n, i + 1) for i, n in enumerate(R.REPORT_ORDER)]
    for name, _, rows in out:
        assert rows == reports[name].count()
        assert spark.read.option("header", True).csv(str(tmp_path / "reports" / name)).count() == rows
    assert not spark.catalog.tableExists("ad_events_latest_test")


def test_day_partitions_prune_the_window(spark, small, tmp_path):
    events = N.normalize_all(RawTables.from_dir(spark, small)).events.table
    L.write_events_by_day(events, str(tmp_path / "by_day"))
    window = L.read_window_by_day(spark, str(tmp_path / "by_day"), R.window_start())
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert sorted_rows(window.drop("event_date")) == sorted_rows(R.latest_events(events))


def test_window_cutoff_is_pushed_to_the_scan(spark, small, tmp_path):
    events = N.normalize_all(RawTables.from_dir(spark, small)).events.table
    events.write.parquet(str(tmp_path / "events"))
    window = R.latest_events(spark.read.parquet(str(tmp_path / "events")))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Timestamp), GreaterThanOrEqual(Timestamp," in plan


def test_reports_run_without_python(spark, small):
    for name in R.REPORT_ORDER:
        plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_user_engagement_moves_only_the_columns_it_needs(spark, small):
    plan = jobs.user_engagement(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    window = next(line for line in plan.split("\n") if "row_number" in line)
    for column in ("Device", "BidAmount", "AdRevenue", "_raw"):
        assert column not in window


def test_window_survives_views_and_other_sessions(spark, small):
    first = jobs.latest_events(spark, small).count()
    jobs.adhoc_sql(spark, small, "SELECT 1")
    assert jobs.latest_events(spark, small).count() == first
    spark.sql("DROP TABLE default.ad_events_latest")
    assert jobs.latest_events(spark.newSession(), small).count() == first


def test_click_model_scores_are_probabilities(spark, small):
    scores = jobs.click_model_score(spark, small)
    assert scores.count() == jobs.latest_events(spark, small).count()
    assert scores.where("click_probability < 0 OR click_probability > 1").count() == 0
