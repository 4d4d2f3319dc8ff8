"""Audience jobs on small hand-made rows with their odd cases."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from adstar.operators import audience as AU
from adstar.sources.warehouse import stored_rows
from tests.test_brute_force import events_frame

NOON = dt.datetime(2024, 12, 20, 12)


def attribution(spark, rows):
    return {r.CampaignID: (r.conversions, r.direct_revenue, r.attributed_revenue)
            for r in AU.revenue_attribution(events_frame(spark, rows)).collect()}


def test_revenue_is_shared_within_the_lookback_only(spark):
    week = dt.timedelta(days=7)
    rows = [("a", 1, 1, NOON - week, "M", 1, False, None, 0),                              # exactly a week before: no share
            ("b", 1, 2, NOON - week + dt.timedelta(seconds=1), "M", 1, False, None, 0),
            ("c", 1, 3, NOON, "M", 1, True, NOON, 9),
            ("d", 1, 4, NOON, "M", 1, False, None, 5),                                     # same second; revenue without a click
            ("e", 1, 5, NOON + dt.timedelta(seconds=1), "M", 1, False, None, 0),           # after the click
            ("f", 2, 5, NOON, "M", 1, True, NOON, 0)]                                      # click that pays nothing
    got = attribution(spark, rows)
    assert got == {1: (0, 0, 0.0), 2: (0, 0, 3.0), 3: (1, 9, 3.0), 4: (0, 0, 3.0), 5: (0, 0, 0.0)}


def test_revenue_attribution_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        ts = NOON + dt.timedelta(hours=rng.randint(0, 600))
        clicked = rng.random() < 0.3
        user = 1 if rng.random() < 0.4 else rng.randint(2, 9)
        rows.append((f"{i:032x}", user, rng.randint(1, 6), ts, "M", 1, clicked, ts if clicked else None, rng.randint(0, 3)))
    expected = defaultdict(float)
    for _, user, _, ts, _, _, clicked, _, revenue in rows:
        if clicked and revenue:
            touches = [r[2] for r in rows if r[1] == user and ts - dt.timedelta(days=7) < r[3] <= ts]
            for campaign in touches:
                expected[campaign] += revenue / len(touches)
    got = attribution(spark, rows)
    assert {c: v[2] for c, v in got.items()} == pytest.approx(dict(expected))
    assert sum(v[2] for v in got.values()) == pytest.approx(float(sum(v[1] for v in got.values())))


def test_revenue_attribution_computes_its_steps_once(spark, capsys):
    events = events_frame(spark, [("a", 1, 1, NOON, "M", 1, False, None, 0), ("b", 1, 2, NOON, "M", 1, True, NOON, 8)])
    with stored_rows(spark) as store:
        result = AU.revenue_attribution(events, store=store)
        result.explain()
        assert "ExistingRDD" not in capsys.readouterr().out
        assert {r.CampaignID: r.attributed_revenue for r in result.collect()} == {1: 4.0, 2: 4.0}


def test_serving_candidates(spark):
    day = dt.date(2024, 12, 30)
    users = spark.createDataFrame([(1, 30, "india"), (2, 31, "India"), (3, 30, "UK"), (4, 30, None)],
                                  "UserID long, Age int, Location string")
    interests = spark.createDataFrame([(1, "Gaming"), (1, "GAMING"), (1, "Café"), (2, "gaming"), (4, "Gaming")],
                                      "UserID long, Interest string")
    campaign = lambda i, budget, interest="Gaming", start=day, end=day, top=30: (
        i, start, end, 18, top, interest, "India", Decimal(budget))
    campaigns = spark.createDataFrame(
        [campaign(1, 5), campaign(2, 9, "cafe"), campaign(3, 5), campaign(4, 7, top=31), campaign(5, 0),
         campaign(6, 99, end=day - dt.timedelta(days=1)), campaign(7, 99, start=day + dt.timedelta(days=1)),
         campaign(8, 99, " Gaming")],
        "CampaignID long, CampaignStartDate date, CampaignEndDate date, TargetAgeMin int, TargetAgeMax int, "
        "TargetInterest string, TargetLocation string, RemainingBudget decimal(18,6)")
    got = {r.UserID: (r.fitting, r.campaigns) for r in AU.serving_candidates(users, interests, campaigns, "2024-12-30").collect()}
    assert got == {1: (4, [2, 4, 1]), 2: (1, [4]), 3: (0, []), 4: (0, [])}


def test_campaign_overlap_at_the_share(spark):
    campaigns = spark.createDataFrame([(1, "Acme"), (2, "ACMÉ"), (3, "Acme "), (4, "acme")], "CampaignID long, AdvertiserName string")
    seen = {1: [1, 2, 3, 4], 2: [3, 9, 3], 3: [1, 2, 3, 4], 4: [4, 5, 6]}
    events = spark.createDataFrame([(c, u) for c, us in seen.items() for u in us], "CampaignID long, UserID long")
    got = [tuple(r) for r in AU.campaign_overlap(events, campaigns).collect()]
    assert got == [(1, 2, 4, 2, 1, 0.5)]
