"""Streams that stop and go on, over deliveries made up for the tests."""

import datetime as dt
import random
import time
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from adstar.operators import analytics as A

START = dt.datetime(2024, 12, 1)


def delivery(rng, name, ids):
    """Raw impressions of two campaigns, the first being the busier one."""
    rows = []
    for line, event in enumerate(ids, 1):
        at = START + dt.timedelta(minutes=rng.randint(0, 4000))
        rows.append((f"{event:032x}", str(rng.choice([1, 1, 2])), f"Campaign_{rng.choice([1, 1, 1, 2])}", "TV", at.isoformat(),
                     "2", str(rng.randint(0, 3)), str(rng.random() < 0.5), None, "1", None, name, line))
    return rows


@pytest.fixture(scope="module")
def parents(spark):
    users = spark.createDataFrame([(1,), (2,)], "UserID bigint")
    campaigns = spark.createDataFrame([(1, Decimal(100)), (2, Decimal(90))], "CampaignID bigint, Budget decimal(18,6)")
    return users, campaigns


@pytest.fixture(scope="module")
def deliveries():
    """Three files; ids are repeated within and across them."""
    rng = random.Random(1)
    return [delivery(rng, f"ad_events/2024-12-0{k + 1}/a.csv", [*range(k * 60, k * 60 + 90), k * 60]) for k in range(3)]


def stored_rows(deliveries):
    first = {}
    for row in sorted((r for rows in deliveries for r in rows), key=lambda r: r[-2:]):
        first.setdefault(row[0], row)
    return list(first.values())


def test_exposures_and_caps_equal_plain_counting(spark):
    rng = random.Random(2)
    rows = [(f"{i:04}", rng.choice([1, 1, 1, 2]), 1, START + dt.timedelta(seconds=rng.choice([0, 1, 3600, 86400]) * rng.randint(0, 30)),
             rng.random() < 0.4) for i in range(400)]
    events = spark.createDataFrame(rows, "EventID string, UserID bigint, CampaignID bigint, Timestamp timestamp_ntz, WasClicked boolean")
    per, breaches = defaultdict(lambda: [0, 0]), {}
    for user in (1, 2):
        own = sorted((r[3], r[0], r[4]) for r in rows if r[1] == user)
        for k, (*_, clicked) in enumerate(own, 1):
            per[k][0] += 1
            per[k][1] += clicked
        counts = [(sum(dt.timedelta(0) <= at - other < dt.timedelta(days=1) for other, *_ in own), at) for at, *_ in own]
        over = [(n, at) for n, at in counts if n > 7]
        if over:
            breaches[user] = (max(over)[0], len(over), min(at for _, at in over), max(at for _, at in over))
    got = {r["exposure"]: [r["impressions"], r["clicks"]] for r in A.ctr_by_exposure(events).collect()}
    assert got == per
    assert {r["UserID"]: tuple(r)[2:] for r in A.frequency_cap_breaches(events, 7).collect()} == breaches and breaches
