"""CSV exports, user history, late events and documents, against small inputs
and plain Python.  All rows are made up for the tests."""

import csv
import datetime as dt
import io
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from adstar import jobs
from adstar.operators import normalize as N
from adstar.plans import history as H
from adstar.plans import load as L
from adstar.schemas import RAW_CAMPAIGN_COLUMNS, RAW_USER_COLUMNS
from adstar.sources.csv_exports import split_exports
from adstar.sources.warehouse import stored_rows

HEADER = "UserID,Age,Gender,Location,Interests,SignupDate\n"


def exports(spark, files):
    return spark.createDataFrame(list(files.items()), "file_name string, content string")


def test_records_and_fields_follow_csv_quoting(spark):
    content = ('b,"a"\r\n"x, ""y""\nz",1\r\n\r\n"",2\r\n5" tall,\r\n"q"r,3\r\none\r\n1,2,3\r\nlast,"' + '""' * 20000 + "end")
    raw, misshapen = split_exports(exports(spark, {"t/1.csv": content, "t/2.csv": "", "u/3.csv": "a\n1"}),
                                   "t", ["a", "b", "c"])
    got = [(r["b"], r["a"], r["c"]) for r in raw.orderBy("line_no").collect()]
    assert got == [('x, "y"\nz', "1", None), ("", "2", None), ('5" tall', "", None), ("qr", "3", None),
                   ("last", '"' * 20000 + "end", None)]
    assert [(r["line_no"], r["line"]) for r in misshapen.orderBy("line_no").collect()] == [(5, "one\r\n"), (6, "1,2,3\r\n")]


def test_files_are_cut_once(spark, capsys):
    files = exports(spark, {"t/1.csv": "a\n1\n2,3\n"})
    split_exports(files, "t", ["a"])[0].explain()
    carried = re.search(r"Generate posexplode\(records#\d+\), \[(.*?)\]", capsys.readouterr().out)[1]
    assert "records" not in carried  # else every record holds its whole file
    with stored_rows(spark) as store:
        raw, misshapen = split_exports(files, "t", ["a"], store)
        raw.join(misshapen, "source_file").explain()
        assert "regexp_extract_all" not in capsys.readouterr().out
        assert [r["a"] for r in raw.collect()] == ["1"] and [r["line"] for r in misshapen.collect()] == ["2,3\n"]


def test_event_lines_are_split_once(spark, capsys):
    lines = spark.createDataFrame([("f", 0, "EventID,UserID"), ("f", 1, "x"), ("f", 2, "x,1")],
                                  "file_name string, line_no bigint, line string")
    users = N.normalize_users(split_exports(exports(spark, {"u/1.csv": HEADER}), "u", RAW_USER_COLUMNS)[0])
    campaigns = N.normalize_campaigns(split_exports(exports(spark, {"c/1.csv": "CampaignID\n"}), "c", RAW_CAMPAIGN_COLUMNS)[0])
    with stored_rows(spark) as store:
        rejected = N.normalize_event_lines(lines, users, campaigns, store).rejected
        rejected.explain()
        assert "ExistingRDD" not in capsys.readouterr().out
        assert sorted((r["line"], r["reason"]) for r in rejected.collect()) == [
            ("x", "field count differs from header"), ("x,1", "EventID is not a UUID")]


def test_exports_read_as_the_csv_module_reads_them(spark, data_root):
    files = spark.read.parquet(os.path.join(data_root, "sf0.01", "csv_exports.parquet"))
    columns = ["UserID", "Location", "Interests"]
    raw, misshapen = split_exports(files, "users", columns)
    expected, odd = [], 0
    for name, content in files.collect():
        if name.startswith("users/"):
            header, *records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
            expected += [tuple(r[header.index(c)] for c in columns) for r in records if len(r) == len(header)]
            odd += sum(len(r) != len(header) for r in records)
    assert sorted(tuple(r) for r in raw.select(columns).collect()) == sorted(expected)
    assert misshapen.count() == odd


def test_reports_run_from_tables_loaded_from_exports(spark, data_root, tmp_path):
    stored = jobs.load_csv_exports(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    rows = dict(map(tuple, stored.collect()))
    assert set(rows) == set(L.LOAD_ORDER) and all(rows.values())
    other = spark.newSession()
    reports = L.stored_reports(other, str(tmp_path))
    assert len(reports) == 7 and reports["device_performance"].count() > 0


def test_user_history_grows_by_delivery(spark, tmp_path):
    first = {"users/2024-01-01/a.csv": HEADER + "1,30,Male,Norvia,,\n2,40,Female,Tarsk,,\n1,30,Male,Estmark,,\n"}
    later = {"users/2024-02-01/a.csv": HEADER + "1,30,Male,estmark,,\n2,40,Female,Tarsk,,\nx,1,Male,Y,,\n",
             "users/2024-03-01/a.csv": HEADER + "1,30,Male,Estmark,,\n3,20,Male,Norvia,,\n"}
    H.apply_user_deliveries(spark, exports(spark, first), str(tmp_path))
    for _ in range(2):  # the second time changes nothing
        history = H.apply_user_deliveries(spark, exports(spark, first | later), str(tmp_path))
        jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
        assert sorted((r["UserID"], r["valid_from"], r["valid_to"] or dt.date.max, r["Location"])
                      for r in history.collect()) == [
            (1, jan, feb, "Estmark"), (1, feb, mar, "estmark"), (1, mar, dt.date.max, "Estmark"),
            (2, jan, dt.date.max, "Tarsk"), (3, mar, dt.date.max, "Norvia")]
    with pytest.raises(ValueError):
        H.apply_user_deliveries(spark, exports(spark, {"users/2024-02-15/a.csv": HEADER}), str(tmp_path))

    events = spark.sql("""SELECT * FROM VALUES ('a', 1L, 1L, timestamp_ntz'2024-01-31 23:59:59', 1.0),
        ('b', 1L, 1L, timestamp_ntz'2024-02-01 00:00:00', 1.0), ('c', 3L, 1L, timestamp_ntz'2024-02-28 00:00:00', 1.0),
        ('d', 9L, 1L, timestamp_ntz'2024-02-28 00:00:00', 1.0) AS t(EventID, UserID, CampaignID, Timestamp, AdRevenue)""")
    found = H.events_with_user_at_impression(events, history)
    assert {r["EventID"]: r["Location"] for r in found.collect()} == {"a": "Estmark", "b": "estmark", "c": None, "d": None}


def test_documents_hold_every_impression_once(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    documents = jobs.user_engagement_documents(spark, data_dir)
    flat = documents.select("UserID", F.explode("impressions").alias("i")).select(
        "i.EventID", "UserID", "i.Timestamp", "i.AdRevenue")
    events = jobs.star_schema(spark, data_dir).events.table.select(flat.columns)
    assert flat.exceptAll(events).count() == 0 and events.exceptAll(flat).count() == 0
    assert documents.groupBy("UserID", "day").count().where("count > 1").count() == 0
    first = json.loads(spark.read.text(documents.inputFiles()[0]).first()[0])
    order = [(i["Timestamp"], i["EventID"]) for i in first["impressions"]]
    assert order == sorted(order)
