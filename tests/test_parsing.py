"""Raw-text parsers on hand-made values, including malformed ones."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from adstar.functions import parsing as P
from adstar.operators.normalize import parse_event_rows


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def parse(spark, fn, values):
    df = one_column(spark, values)
    return [r[0] for r in df.select(fn("v")).collect()]


def test_timestamps(spark):
    got = parse(spark, P.timestamp_ntz, [
        "2024-12-05T08:00:00", "2024-12-05 08:00:00", "2024-12-05T08:00:00.5",
        "2024-12-05T08:00:00.499999", "2024-12-05T23:59:59.9", "2024-12-05T08:00:00+02:00",
        "2024-12-05T08:00:00Z", "20241205T080000", "2024-02-30T10:00:00", "", None,
        " 2024-12-05T08:00:00", "2024-12-05T08:00:00.1234567"])
    d = dt.datetime
    assert got == [d(2024, 12, 5, 8), d(2024, 12, 5, 8), d(2024, 12, 5, 8, 0, 1),
                   d(2024, 12, 5, 8), d(2024, 12, 6, 0, 0, 0), d(2024, 12, 5, 8),
                   d(2024, 12, 5, 8), None, None, None, None, None, None]


def test_event_ids(spark):
    got = parse(spark, P.canonical_event_id, [
        "00000000-0000-4000-8000-00000000000A", "{00000000-0000-4000-8000-00000000000a}",
        "urn:uuid:00000000-0000-4000-8000-00000000000a", "0000000000004000800000000000000A",
        "00000000-0000-4000-8000-0000000000", "xyz", None, "{{00000000-0000-4000-8000-00000000000a}}"])
    canon = "0000000000004000800000000000000a"
    assert got == [canon, canon, canon, canon, None, None, None, None]


def test_event_ids_need_no_regular_expression(spark, capsys):
    """It took most of the time of parsing an impression."""
    digits = "0000000000004000800000000000000a"
    assert parse(spark, P.canonical_event_id, [
        "urn:uuid:{" + digits + "}", "{" + digits, digits + "}", "urn:uuid:urn:uuid:" + digits, "{urn:uuid:" + digits + "}",
        digits[:-1] + "g", digits + "\n", "é" * 32, "{", "", "-"]) == [digits] + [None] * 10
    spark.range(1).select(P.canonical_event_id(F.col("id").cast("string"))).explain()
    assert "RLIKE" not in capsys.readouterr().out


def test_amounts(spark):
    got = parse(spark, P.amount, ["1.5e3", "abc", "1.0000005", "n/a", "Infinity", "-2",
                                  ".5", "5.", None, "1e40", "0.0000004"])
    assert got == [Decimal("1500.000000"), None, Decimal("1.000001"), None, None,
                   Decimal("-2.000000"), Decimal("0.500000"), Decimal("5.000000"), None, None,
                   Decimal("0E-6")]


def test_campaign_ids(spark):
    got = parse(spark, P.campaign_id_from_name, ["Campaign_17", "17", "campaign_17", "Campaign_",
                                                 "Campaign_Campaign_1", "Campaign_007", None])
    assert got == [17, 17, None, None, None, 7, None]


def test_targeting(spark):
    df = one_column(spark, ["Age 18-30,Gaming,India", " Age 18-30,a,b", "Age 18-30,a",
                            "Age 18-30x,a, b", "Age 99999999999-1,a,b", "18-30,a,b", None,
                            "Age 18-30,a,b,c"])
    got = [tuple(r[0]) for r in df.select(P.targeting_parts("v")).collect()]
    assert got == [
        (3, True, 18, 30, "Gaming", "India"),
        (3, False, None, None, None, None),
        (2, False, None, None, None, None),
        (3, True, 18, 30, "a", " b"),
        (3, True, None, 1, "a", "b"),
        (3, False, None, None, None, None),
        (1, False, None, None, None, None),
        (4, False, None, None, None, None),
    ]


def test_gender_and_clicks(spark):
    assert parse(spark, P.gender, ["Male", "Non-Binary", "Non_Binary", "male", "F", None]) == [
        "Male", "Non_Binary", "Non_Binary", None, None, None]
    assert parse(spark, P.was_clicked, ["True", "true", "1", None]) == [True, False, False, False]
