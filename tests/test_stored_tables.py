"""Stored tables: created, named, dropped and corrected; events loaded step by step."""

import os

import pytest
from pyspark.sql import functions as F

from adstar import jobs
from adstar.operators import normalize as N
from adstar.plans import load as L
from adstar.plans import suite as S
from adstar.sources.raw import RawTables
from adstar.sources.warehouse import Warehouse, folder_exists


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return RawTables.from_dir(spark, os.path.join(data_root, "sf0.001"))


def test_a_dropped_dataset_is_gone(spark, raw, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/root")
    load = L.load_dataset(spark, raw, wh.root)
    assert L.register_tables(spark, wh, "dropped") and not L.register_tables(spark, wh, "dropped")
    assert spark.table("dropped.AdEvents").count() == load.rows["AdEvents"] == wh.table("AdEvents").count()
    dropped = L.drop_tables(spark, wh, load, "dropped")
    assert dropped == [(name, load.rows[name], False) for name in reversed(L.LOAD_ORDER)]
    assert not folder_exists(spark, wh.root)
    with pytest.raises(LookupError):
        wh.table("Users")
    again = L.load_dataset(spark, raw, wh.root)
    later = L.load_dataset(spark, raw, wh.root)
    L.drop_tables(spark, wh, later, "dropped")
    assert folder_exists(spark, wh.run_path(again.run_id, "Users")) and not folder_exists(spark, later.folder)
    with pytest.raises(LookupError):
        wh.table("Users")


def test_tables_are_created_once(spark, data_root):
    rows = {r["table_name"]: r for r in jobs.create_dataset_tables(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert rows["AdEvents"]["column_names"] == list(N.EVENT_COLUMNS) and rows["Users"]["column_names"] == list(N.USER_COLUMNS)
    assert set(rows) == set(L.LOAD_ORDER) and all(r["rows_stored"] for r in rows.values())


def test_a_withdrawn_delivery_leaves_no_trace(spark, raw, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/root")
    L.load_dataset(spark, raw, wh.root)
    day = F.split("source_file", "/")[1]
    users, campaigns = N.normalize_users(raw.users), N.normalize_campaigns(raw.campaigns)
    gone = []
    # No file has the second date; the last one is withdrawn twice.
    for date in ("2024-12-30", "1999-01-01", "2024-12-29", "2024-12-29"):
        gone.append(date)
        got = L.withdraw_delivery(spark, wh, raw.events, date)
        want = N.normalize_ad_events(raw.events.where(~day.isin(gone)), users, campaigns).table
        assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()


def test_default_sql_over_hand_made_rows(spark):
    """The rows are made up."""
    rows = [("TV", "2024-12-30 10:00:00", True), ("TV", "2024-12-30 11:00:00", False), ("TV", "2024-12-31 00:00:00", False),
            ("Mobile", "2024-12-30 23:59:59", True)]
    window = spark.createDataFrame(rows, "Device string, t string, WasClicked boolean").withColumn("Timestamp", F.expr("cast(t as timestamp_ntz)"))
    got = sorted((r["Device"], str(r["day"]), r["impressions"], r["clicks"], float(r["ctr"])) for r in S.adhoc_sql(spark, {}, window).collect())
    assert got == [("Mobile", "2024-12-30", 1, 1, 100.0), ("TV", "2024-12-30", 2, 1, 50.0), ("TV", "2024-12-31", 1, 0, 0.0)]
