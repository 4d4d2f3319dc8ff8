"""Jobs without reference SQL against brute-force versions on small rows
built here, including odd rows (ties, exact gaps, repeats)."""

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from adstar.operators import analytics as A
from adstar.operators import approx as AP
from adstar.schemas import AD_EVENTS


def events_frame(spark, rows):
    """rows: (event_id, user, campaign, ts, device, cost, clicked, click_ts, revenue)"""
    data = [(e, u, c, ts, d, Decimal(str(cost + 1)), Decimal(str(cost)), clicked, cts, Decimal(str(rev)))
            for e, u, c, ts, d, cost, clicked, cts, rev in rows]
    return spark.createDataFrame(data, AD_EVENTS)


def synthetic_events(n=3000, seed=3):
    rng = random.Random(seed)
    base = dt.datetime(2024, 12, 1)
    rows = []
    for i in range(n):
        user = 1 if rng.random() < 0.3 else rng.randint(2, 60)
        campaign = 1 if rng.random() < 0.3 else rng.randint(2, 12)
        ts = base + dt.timedelta(seconds=rng.randint(0, 20 * 86400))
        clicked = rng.random() < 0.05 + 0.01 * (campaign % 5)
        cts = ts + dt.timedelta(seconds=rng.randint(0, 300)) if clicked else None
        rows.append((f"{i:032x}", user, campaign, ts, rng.choice(["Mobile", "mobile", "Desktop", "Tablet"]),
                     round(rng.random() * 3, 2), clicked, cts, 0.0))
    return rows


def test_user_sessions_brute_force(spark):
    t = dt.datetime(2024, 12, 1, 23, 40)
    rows = [("a", 1, 1, t, "M", 1, False, None, 0),
            ("b", 1, 1, t + dt.timedelta(minutes=30), "M", 1, True, None, 0),   # exactly the gap
            ("c", 1, 1, t + dt.timedelta(minutes=60, seconds=1), "M", 1, False, None, 0),
            ("d", 2, 1, t, "M", 1, False, None, 0),
            ("e", 2, 1, t, "M", 1, False, None, 0)]
    rows += [(f"x{i}", 3, 1, t + dt.timedelta(minutes=29 * i), "M", 1, i % 2 == 0, None, 0) for i in range(10)]
    got = sorted(tuple(r) for r in A.user_sessions(events_frame(spark, rows)).collect())
    expected = []
    for user in sorted({r[1] for r in rows}):
        times = sorted((r[3], r[6]) for r in rows if r[1] == user)
        sessions = []
        for ts, clicked in times:
            if sessions and ts - sessions[-1][1] <= dt.timedelta(minutes=30):
                s = sessions[-1]
                sessions[-1] = (s[0], ts, s[2] + 1, s[3] + int(clicked))
            else:
                sessions.append((ts, ts, 1, int(clicked)))
        expected += [(user, *s) for s in sessions]
    assert got == sorted(expected)


def test_click_latency_lower_median(spark):
    rows = synthetic_events(800)
    got = {r["Device"]: r for r in A.click_latency_by_device(events_frame(spark, rows)).collect()}
    groups = {}
    for r in rows:
        if r[6] and r[7] is not None:
            groups.setdefault(r[4].lower(), []).append(int((r[7] - r[3]).total_seconds()))
    for key, values in groups.items():
        label = "Mobile" if key == "mobile" else key.capitalize()
        values.sort()
        row = got[label]
        assert row["clicks"] == len(values)
        assert row["median_s"] == values[math.ceil(len(values) / 2) - 1]
        assert abs(row["mean_s"] - sum(values) / len(values)) < 1e-9


def test_approximations_within_bounds(spark):
    rows = synthetic_events()
    events = events_frame(spark, rows)
    reach = {r["CampaignID"]: r for r in AP.approx_campaign_reach(events).collect()}
    for c in {r[2] for r in rows}:
        exact = len({r[1] for r in rows if r[2] == c})
        n = sum(1 for r in rows if r[2] == c)
        est = reach[c]["approx_reach"]
        assert 1 <= est <= n and abs(est - exact) <= 0.15 * exact
    quant = {r["CampaignID"]: r for r in AP.approx_cost_quantiles(events).collect()}
    for c in {r[2] for r in rows}:
        costs = sorted(r[5] for r in rows if r[2] == c)
        n = len(costs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = quant[c][col]
            ranks = [i + 1 for i, v in enumerate(costs) if abs(v - value) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
    clicks = [r for r in rows if r[6]]
    total = len(clicks)
    heavy = {r["UserID"]: r["est_clicks"] for r in AP.heavy_clickers(events).collect()}
    per_user = {}
    for r in clicks:
        per_user[r[1]] = per_user.get(r[1], 0) + 1
    for user, c in per_user.items():
        if c > 0.01 * total:
            assert user in heavy and abs(heavy[user] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert user not in heavy


def test_sample_is_reproducible_and_sized(spark):
    events = events_frame(spark, synthetic_events())
    a = sorted(r["EventID"] for r in AP.sample_events(events, 0.1, 5).collect())
    b = sorted(r["EventID"] for r in AP.sample_events(events.repartition(7), 0.1, 5).collect())
    assert a == b
    n = events.count()
    assert abs(len(a) - 0.1 * n) <= 3 * math.sqrt(n * 0.1 * 0.9) + 1


def test_daily_spend_anomaly_flat_week_has_zero_std(spark):
    base = dt.datetime(2024, 12, 1, 12)
    rows = [(f"f{i}", 1, 1, base + dt.timedelta(days=i), "M", 1.1, False, None, 0) for i in range(8)]
    rows.append(("spike", 1, 1, base + dt.timedelta(days=8), "M", 9.0, False, None, 0))
    got = A.daily_spend_anomalies(events_frame(spark, rows)).collect()
    assert [(r["day"], r["std_7d"]) for r in got] == []
    rows.append(("dip", 1, 1, base + dt.timedelta(days=3, hours=1), "M", 0.5, False, None, 0))
    got = A.daily_spend_anomalies(events_frame(spark, rows)).collect()
    assert [r["day"] for r in got] == [dt.date(2024, 12, 9)]


def test_exposure_and_caps_by_hand(spark):
    from adstar.operators import analytics as A
    at = "2024-12-0{} {}".format
    rows = [("a", 1, 1, at(1, "10:00:00"), True), ("b", 1, 1, at(1, "20:00:00"), False),
            ("c", 1, 1, at(2, "09:59:59"), False), ("d", 1, 1, at(2, "20:00:00"), True), ("e", 2, 1, at(1, "10:00:00"), False)]
    events = spark.createDataFrame(rows, "EventID string, UserID long, CampaignID long, t string, WasClicked boolean")
    events = events.withColumn("Timestamp", F.col("t").cast("timestamp_ntz"))
    breach = A.frequency_cap_breaches(events).collect()
    assert [(r["UserID"], r["peak"], r["events_over"], str(r["first_breach"])) for r in breach] == [
        (1, 3, 1, "2024-12-02 09:59:59")]
    exposure = {r["exposure"]: (r["impressions"], r["clicks"], r["ctr"]) for r in A.ctr_by_exposure(events).collect()}
    assert exposure == {1: (2, 1, 50.0), 2: (1, 0, 0.0), 3: (1, 0, 0.0), 4: (1, 1, 100.0)}


def test_a_final_line_break_is_not_a_number(spark):
    from adstar.functions import parsing as P
    row = spark.createDataFrame([("12\n", "1.5\n", "2024-12-01\n")], "a string, b string, c string").select(
        P.digits_to_long("a"), P.amount("b"), P.strict_date("c")).first()
    assert tuple(row) == (None, None, None)
