"""Analytics over the star schema: enrichment, per-campaign and per-user
profiles, time series, audience matching and distributions.

Common shape: aggregate the impressions on the narrowest key first (campaign,
user, campaign-day, ...), with map-side partial aggregation absorbing hot
campaigns and users, and join dimensions only to those aggregates.  Free-text
groups (devices, locations, interests, advertisers) are merged ignoring case
and accents on the aggregated rows, never on the raw impressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar.functions.text import fold, label_map, regroup
from adstar.operators.reports import DEFAULT_ANCHOR, TOTAL, rate
from adstar.operators.running import running_total

def _count() -> Column:
    return F.count(F.lit(1))


def _day(c: str = "Timestamp") -> Column:
    return F.to_date(F.col(c))


def _constant_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


# --- Enrichment ----------------------------------------------------------------

def events_with_campaigns(window: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each impression with its campaign's advertiser, budget, targeting and
    flight dates."""
    dim = campaigns.select("CampaignID", "AdvertiserName", "TargetLocation", "TargetInterest",
                           "Budget", "CampaignStartDate", "CampaignEndDate")
    return (window.join(dim, "CampaignID")
            .select("EventID", "CampaignID", "UserID", "Timestamp", "Device", "AdCost",
                    "WasClicked", "AdRevenue", "AdvertiserName", "TargetLocation",
                    "TargetInterest", "Budget", "CampaignStartDate", "CampaignEndDate"))


def events_with_users(window: DataFrame, users: DataFrame) -> DataFrame:
    """Each impression with its user's age, gender and location.  A skewed
    user is split by adaptive execution's skew-join handling."""
    return (window.join(users.select("UserID", "Age", "Gender", "Location"), "UserID")
            .select("EventID", "UserID", "CampaignID", "Timestamp", "Device", "WasClicked",
                    "AdRevenue", "Age", "Gender", "Location"))


# --- Per-campaign profiles ----------------------------------------------------

def campaign_lifetime_stats(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Whole-history totals of every campaign, including campaigns without
    impressions."""
    per = events.groupBy("CampaignID").agg(
        F.min("Timestamp").alias("first_seen"), F.max("Timestamp").alias("last_seen"),
        _count().alias("impressions"), F.count_if("WasClicked").alias("clicks"),
        F.sum("AdCost").alias("spend"))
    joined = campaigns.select("CampaignID").join(per, "CampaignID", "left")
    return joined.select(
        "CampaignID", "first_seen", "last_seen",
        F.coalesce("impressions", F.lit(0)).alias("impressions"),
        F.coalesce("clicks", F.lit(0)).alias("clicks"),
        F.coalesce("spend", F.lit(0).cast(TOTAL)).cast(TOTAL).alias("spend"),
        rate("clicks", "impressions").alias("ctr"))


def reach_frequency(window: DataFrame) -> DataFrame:
    """Exact distinct users, impressions and average frequency per campaign,
    counted per (campaign, user) first."""
    pairs = window.groupBy("CampaignID", "UserID").agg(_count().alias("n"))
    per = pairs.groupBy("CampaignID").agg(_count().alias("reach"), F.sum("n").alias("impressions"))
    return per.select("CampaignID", "reach", "impressions",
                      (F.col("impressions") / F.col("reach")).alias("frequency"))


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Impression to click to paying click, per campaign."""
    paid = F.col("AdRevenue") > 0
    per = events.groupBy("CampaignID").agg(
        _count().alias("impressions"), F.count_if("WasClicked").alias("clicks"),
        F.count_if(F.col("WasClicked") & paid).alias("paid_clicks"),
        F.count_if(paid).alias("revenue_events"))
    return per.select("*", rate("clicks", "impressions", 1.0).alias("click_rate"),
                      rate("paid_clicks", "clicks", 1.0).alias("pay_rate"))


def campaign_roi(events: DataFrame) -> DataFrame:
    """Return on ad spend per campaign; null when nothing was spent."""
    per = events.groupBy("CampaignID").agg(F.sum("AdCost").alias("spend"),
                                           F.sum("AdRevenue").alias("revenue"))
    return per.select("CampaignID", "spend", "revenue",
                      rate("revenue", "spend", 1.0).alias("roas"))


def bid_cost_margin(events: DataFrame) -> DataFrame:
    """Mean bid and cost, the share of the bid not paid, and how often the
    cost exceeded the bid, per campaign."""
    per = events.groupBy("CampaignID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("BidAmount").alias("bids"), F.sum("AdCost").alias("costs"),
        F.count_if(F.col("AdCost") > F.col("BidAmount")).alias("over_bid"))
    margin = F.try_divide((F.col("bids") - F.col("costs")).cast("double"), F.col("bids").cast("double"))
    return per.select("CampaignID", (F.col("bids").cast("double") / F.col("n")).alias("avg_bid"),
                      (F.col("costs").cast("double") / F.col("n")).alias("avg_cost"), margin.alias("margin_share"), "over_bid")


def remaining_budget_reconciliation(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Stated remaining budget against budget minus the recorded cost."""
    spend = events.groupBy("CampaignID").agg(F.sum("AdCost").alias("recorded_spend"))
    joined = campaigns.select("CampaignID", "Budget", "RemainingBudget").join(spend, "CampaignID", "left")
    recorded = F.coalesce("recorded_spend", F.lit(0).cast(TOTAL)).cast(TOTAL)
    return (joined.withColumn("recorded_spend", recorded)
            .withColumn("implied_remaining", F.col("Budget") - F.col("recorded_spend"))
            .withColumn("difference", F.col("RemainingBudget") - F.col("implied_remaining"))
            .select("CampaignID", "Budget", "RemainingBudget", "recorded_spend",
                    "implied_remaining", "difference"))


def budget_pacing(events: DataFrame, campaigns: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Share of budget spent up to the anchor against the share of the flight
    elapsed; campaigns whose end precedes their start are left out."""
    anchor_ts = F.to_timestamp_ntz(F.lit(anchor), F.lit("yyyy-MM-dd HH:mm:ss"))
    spent = (events.where(F.col("Timestamp") <= anchor_ts)
             .groupBy("CampaignID").agg(F.sum("AdCost").alias("spent")))
    flights = campaigns.where(F.col("CampaignEndDate") >= F.col("CampaignStartDate"))
    joined = flights.select("CampaignID", "Budget", "CampaignStartDate", "CampaignEndDate").join(
        spent, "CampaignID", "left")
    elapsed = (F.datediff(F.to_date(anchor_ts), F.col("CampaignStartDate")) + 1).cast("double")
    flight = (F.datediff(F.col("CampaignEndDate"), F.col("CampaignStartDate")) + 1).cast("double")
    share = F.least(F.greatest(elapsed / flight, F.lit(0.0)), F.lit(1.0))
    return (joined.withColumn("spent", F.coalesce("spent", F.lit(0).cast(TOTAL)).cast(TOTAL))
            .withColumn("spent_share", F.try_divide(F.col("spent").cast("double"),
                                                    F.col("Budget").cast("double")))
            .withColumn("elapsed_share", share)
            .withColumn("pace", F.col("spent_share") - F.col("elapsed_share"))
            .select("CampaignID", "spent", "spent_share", "elapsed_share", "pace"))


# --- Time series ----------------------------------------------------------------

def daily_campaign_stats(events: DataFrame) -> DataFrame:
    """Impressions, clicks, spend and revenue per campaign and event day."""
    return events.groupBy("CampaignID", _day().alias("day")).agg(
        _count().alias("impressions"), F.count_if("WasClicked").alias("clicks"),
        F.sum("AdCost").alias("spend"), F.sum("AdRevenue").alias("revenue"))


def _day_number(c: str = "day") -> Column:
    return F.unix_date(F.col(c))


def rolling_7day_campaign_ctr(events: DataFrame) -> DataFrame:
    """Trailing seven-day click-through rate for each campaign-day with
    impressions.  The window runs over daily aggregates, a few hundred rows
    per campaign however many impressions it has."""
    daily = events.groupBy("CampaignID", _day().alias("day")).agg(
        _count().alias("n"), F.count_if("WasClicked").alias("c"))
    w = Window.partitionBy("CampaignID").orderBy(_day_number()).rangeBetween(-6, 0)
    return (daily.select("CampaignID", "day",
                         F.sum("n").over(w).alias("impressions_7d"),
                         F.sum("c").over(w).alias("clicks_7d"))
            .withColumn("ctr_7d", rate("clicks_7d", "impressions_7d")))


def daily_spend_anomalies(events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Campaign days whose spend is more than ``threshold`` population
    standard deviations from the mean of the previous seven days (days
    without impressions count as zero spend).  Sums are exact counts of
    millionths, so a flat week has a standard deviation of exactly zero."""
    daily = events.groupBy("CampaignID", _day().alias("day")).agg(F.sum("AdCost").alias("spend"))
    by_day = Window.partitionBy("CampaignID").orderBy(_day_number())
    prior = by_day.rangeBetween(-7, -1)
    units = (F.col("spend") * 1_000_000).cast("decimal(18,0)")
    s1 = F.coalesce(F.sum(units).over(prior), F.lit(0))
    s2 = F.coalesce(F.sum(units * units).over(prior), F.lit(0))
    first_day = F.min(_day_number()).over(Window.partitionBy("CampaignID"))
    stats = daily.select("CampaignID", "day", "spend", s1.alias("s1"), s2.alias("s2"),
                         (_day_number() - first_day).alias("age"))
    var = ((F.col("s2") * 7 - F.col("s1") * F.col("s1")).cast("double") / 49e12)
    mean = F.col("s1").cast("double") / 7e6
    out = (stats.where(F.col("age") >= 7)
           .select("CampaignID", "day", F.col("spend").cast("double").alias("spend"),
                   mean.alias("mean_7d"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("std_7d")))
    out = out.withColumn("z", (F.col("spend") - F.col("mean_7d")) / F.col("std_7d"))
    return out.where((F.col("std_7d") > 0) & (F.abs("z") > threshold))


def hourly_device_ctr(events: DataFrame) -> DataFrame:
    """Click-through rate per clock hour and device; devices are merged
    ignoring case and accents with labels chosen over the whole history."""
    hour = F.window("Timestamp", "1 hour").start
    per = events.groupBy(hour.alias("hour_start"), "Device").agg(
        _count().alias("impressions"), F.count_if("WasClicked").alias("clicks"))
    labels = label_map(per, "Device")
    grouped = (per.join(labels, "Device").groupBy("hour_start", F.col("label").alias("Device"))
               .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    return grouped.withColumn("ctr", rate("clicks", "impressions"))


def advertiser_monthly_spend(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Monthly spend, revenue and impressions per advertiser (names merged
    ignoring case and accents, labelled over all campaigns)."""
    month = F.trunc(_day(), "month")
    per = events.groupBy("CampaignID", month.alias("month")).agg(
        F.sum("AdCost").alias("spend"), F.sum("AdRevenue").alias("revenue"),
        _count().alias("impressions"))
    labels = label_map(campaigns, "AdvertiserName")
    dim = campaigns.select("CampaignID", "AdvertiserName").join(labels, "AdvertiserName")
    return (per.join(dim, "CampaignID")
            .groupBy(F.col("label").alias("AdvertiserName"), "month")
            .agg(F.sum("spend").cast(TOTAL).alias("spend"),
                 F.sum("revenue").cast(TOTAL).alias("revenue"),
                 F.sum("impressions").alias("impressions")))


# --- Users ----------------------------------------------------------------------

def user_activity_summary(events: DataFrame, users: DataFrame) -> DataFrame:
    """One activity profile per user, including users without impressions.
    Distinct campaigns are counted per (user, campaign) first."""
    pairs = events.groupBy("UserID", "CampaignID").agg(
        _count().alias("n"), F.count_if("WasClicked").alias("c"),
        F.sum("AdRevenue").alias("r"), F.min("Timestamp").alias("f"), F.max("Timestamp").alias("l"))
    per = pairs.groupBy("UserID").agg(
        F.sum("n").alias("impressions"), F.sum("c").alias("clicks"),
        F.sum("r").cast(TOTAL).alias("revenue"), _count().alias("campaigns"),
        F.min("f").alias("first_seen"), F.max("l").alias("last_seen"))
    joined = users.select("UserID").join(per, "UserID", "left")
    return joined.select(
        "UserID",
        F.coalesce("impressions", F.lit(0).cast("bigint")).alias("impressions"),
        F.coalesce("clicks", F.lit(0).cast("bigint")).alias("clicks"),
        F.coalesce("revenue", F.lit(0).cast(TOTAL)).alias("revenue"),
        F.coalesce("campaigns", F.lit(0).cast("bigint")).alias("campaigns"),
        "first_seen", "last_seen")


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each user's impressions into sessions separated by more than
    ``gap_minutes`` of inactivity (a gap of exactly that length continues the
    session).

    Sessionising by user alone would put a very active user in one task, so
    sessions are first built per (user, day) and then stitched across day
    boundaries: the second pass sees a few partial sessions per user-day
    instead of every impression.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    window = F.session_window("Timestamp", f"{gap_us + 1} microseconds")
    partial = (events.groupBy("UserID", _day().alias("_d"), window.alias("_s"))
               .agg(F.min("Timestamp").alias("start"), F.max("Timestamp").alias("end"),
                    _count().alias("events"), F.count_if("WasClicked").alias("clicks")))
    by_user = Window.partitionBy("UserID").orderBy("start")
    gap = F.timestamp_diff("MICROSECOND", F.lag("end").over(by_user), F.col("start"))
    flagged = partial.withColumn("_new", F.when(gap.isNull() | (gap > gap_us), 1).otherwise(0))
    numbered = flagged.withColumn("_sid", F.sum("_new").over(
        by_user.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("UserID", "_sid")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("events").alias("events"), F.sum("clicks").alias("clicks"))
            .drop("_sid"))


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Of users first seen in a week (weeks start on Monday), how many are
    active in each later week."""
    week = F.trunc(_day(), "week")
    active = events.groupBy("UserID", week.alias("week")).agg(F.lit(1).alias("_x")).drop("_x")
    cohorts = active.groupBy("UserID").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(_count().alias("cohort_size"))
    offsets = (active.join(cohorts, "UserID")
               .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
               .groupBy("cohort_week", "week_offset").agg(_count().alias("active_users")))
    return offsets.join(sizes, "cohort_week").select("cohort_week", "week_offset",
                                                     "active_users", "cohort_size")


def impression_frequency_per_day(events: DataFrame) -> DataFrame:
    """How many user-campaign-days saw each number of impressions."""
    per = events.groupBy("UserID", "CampaignID", _day().alias("day")).agg(_count().alias("n"))
    return (per.groupBy(F.col("n").alias("impressions_per_day"))
            .agg(_count().alias("pairs")))


def audience_demographics_ctr(window: DataFrame, users: DataFrame) -> DataFrame:
    """Click-through rate and revenue by age band (floor to tens) and gender."""
    per_user = window.groupBy("UserID").agg(
        _count().alias("n"), F.count_if("WasClicked").alias("c"), F.sum("AdRevenue").alias("r"))
    band = (F.floor(F.col("Age") / 10) * 10).cast("int")
    joined = per_user.join(users.select("UserID", "Age", "Gender"), "UserID")
    return (joined.groupBy(band.alias("age_band"), "Gender")
            .agg(F.sum("n").alias("impressions"), F.sum("c").alias("clicks"),
                 F.sum("r").cast(TOTAL).alias("revenue"))
            .select("age_band", "Gender", "impressions", "clicks",
                    rate("clicks", "impressions").alias("ctr"), "revenue"))


def interest_popularity(interests: DataFrame, users: DataFrame) -> DataFrame:
    """Users per declared interest (spellings merged ignoring case and
    accents) and their share of all users."""
    per_spelling = interests.groupBy("Interest").agg(_count().alias("users"))
    grouped = regroup(per_spelling, "Interest", ["users"])
    total = _constant_key(users.agg(_count().alias("_total")))
    return (_constant_key(grouped).join(F.broadcast(total), "_one")
            .select("Interest", "users", (F.col("users") / F.col("_total")).alias("share")))


def interest_ctr(window: DataFrame, interests: DataFrame) -> DataFrame:
    """Click-through rate of impressions by the interests of their users;
    an impression counts once for each interest of its user."""
    per_user = window.groupBy("UserID").agg(_count().alias("n"), F.count_if("WasClicked").alias("c"))
    per_spelling = (per_user.join(interests, "UserID").groupBy("Interest")
                    .agg(F.sum("n").alias("impressions"), F.sum("c").alias("clicks")))
    grouped = regroup(per_spelling, "Interest", ["impressions", "clicks"])
    return grouped.withColumn("ctr", rate("clicks", "impressions"))


def ctr_rollup_device_location(window: DataFrame, users: DataFrame) -> DataFrame:
    """Click-through rate per (device, user location), per device and overall.
    Both texts are merged ignoring case and accents before the roll-up."""
    per = window.groupBy("Device", "UserID").agg(_count().alias("n"), F.count_if("WasClicked").alias("c"))
    pairs = (per.join(users.select("UserID", "Location"), "UserID")
             .groupBy("Device", "Location").agg(F.sum("n").alias("n"), F.sum("c").alias("c")))
    devices = label_map(pairs, "Device", "_dl")
    locations = label_map(pairs, "Location", "_ll")
    labelled = pairs.join(devices, "Device").join(locations, "Location")
    rolled = (labelled.rollup(F.col("_dl").alias("Device"), F.col("_ll").alias("Location"))
              .agg(F.sum("n").alias("impressions"), F.sum("c").alias("clicks")))
    return rolled.withColumn("ctr", rate("clicks", "impressions"))


# --- Audience matching -----------------------------------------------------------

def targeting_compliance(events: DataFrame, users: DataFrame, interests: DataFrame,
                         campaigns: DataFrame) -> DataFrame:
    """Per campaign, impressions reaching users who match its target age,
    location and interest.

    Impressions are first counted per (campaign, user); the matching runs on
    those pairs.  The interest test is an equi-join on (user, interest
    label), where labels merge spellings that differ in case or accents
    across both user interests and campaign targets.
    """
    pairs = events.groupBy("CampaignID", "UserID").agg(_count().alias("n"))
    spellings = (interests.select(F.col("Interest").alias("_text"))
                 .unionByName(campaigns.select(F.col("TargetInterest").alias("_text"))))
    labels = label_map(spellings, "_text", "_label")
    user_labels = (interests.join(labels, interests["Interest"] == labels["_text"])
                   .select("UserID", "_label").distinct()
                   .withColumn("_interest_match", F.lit(True)))
    target = (campaigns.join(labels, campaigns["TargetInterest"] == labels["_text"])
              .select("CampaignID", "TargetAgeMin", "TargetAgeMax", "TargetLocation", "_label"))
    joined = (pairs.join(target, "CampaignID")
              .join(users.select("UserID", "Age", "Location"), "UserID")
              .join(user_labels, ["UserID", "_label"], "left"))
    age = F.col("Age").between(F.col("TargetAgeMin"), F.col("TargetAgeMax"))
    loc = fold("Location") == fold("TargetLocation")
    interest = F.coalesce("_interest_match", F.lit(False))
    n = F.col("n")
    return joined.groupBy("CampaignID").agg(
        F.sum(n).alias("impressions"),
        F.sum(F.when(age, n).otherwise(0)).alias("age_matches"),
        F.sum(F.when(loc, n).otherwise(0)).alias("location_matches"),
        F.sum(F.when(interest, n).otherwise(0)).alias("interest_matches"),
        F.sum(F.when(age & loc & interest, n).otherwise(0)).alias("full_matches"))


def top_campaigns_per_location(window: DataFrame, campaigns: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` campaigns by clicks in each target location (merged
    ignoring case and accents); ties go to the lower CampaignID.  The ranking
    window runs over per-campaign aggregates."""
    per = window.groupBy("CampaignID").agg(F.count_if("WasClicked").alias("clicks"),
                                           _count().alias("impressions"))
    joined = per.join(campaigns.select("CampaignID", "TargetLocation"), "CampaignID")
    labels = label_map(joined, "TargetLocation")
    ranked = (joined.join(labels, "TargetLocation").where(F.col("clicks") > 0)
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("label").orderBy(F.desc("clicks"), F.asc("CampaignID")))))
    return (ranked.where(F.col("rank") <= top)
            .select(F.col("label").alias("TargetLocation"), F.col("rank").cast("int").alias("rank"),
                    "CampaignID", "clicks", "impressions"))


def click_latency_by_device(events: DataFrame) -> DataFrame:
    """Seconds from impression to click per device: count, min, lower median,
    max and mean.

    The exact median is found from a histogram of (device, seconds) counts,
    so no device's latencies are ever gathered into one task.
    """
    clicks = events.where(F.col("WasClicked") & (F.col("ClickTimestamp") >= F.col("Timestamp")))
    hist = (clicks.groupBy("Device", F.timestamp_diff("SECOND", F.col("Timestamp"),
                                                      F.col("ClickTimestamp")).alias("s"))
            .agg(_count().alias("n")))
    labels = label_map(hist, "Device")
    merged = (hist.join(labels, "Device").groupBy("label", "s").agg(F.sum("n").alias("n")))
    by_device = Window.partitionBy("label")
    cum = F.sum("n").over(by_device.orderBy("s").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("n").over(by_device)
    positioned = merged.select("label", "s", "n", cum.alias("cum"), total.alias("total"))
    half = F.ceil(F.col("total") / 2)
    return (positioned.groupBy(F.col("label").alias("Device"))
            .agg(F.sum("n").alias("clicks"), F.min("s").alias("min_s"),
                 F.min(F.when(F.col("cum") >= half, F.col("s"))).alias("median_s"),
                 F.max("s").alias("max_s"),
                 (F.sum(F.col("s") * F.col("n")) / F.sum("n")).alias("mean_s"))
            .select("Device", "clicks", "min_s", "median_s", "max_s", "mean_s"))


def frequency_cap_breaches(events: DataFrame, cap: int = 2) -> DataFrame:
    """Users shown one campaign more than ``cap`` times within a rolling day.

    An impression counts those of the last 24 hours up to its own second, the
    one exactly 24 hours earlier excluded.  So every impression adds one at its
    second and takes it back a day later, and the running total is the count.
    """
    pair = ["UserID", "CampaignID"]
    second = F.expr("timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', Timestamp)")
    shown = events.groupBy(*pair, "Timestamp", second.alias("second")).agg(_count().alias("n"))
    none = F.lit(None).cast("timestamp_ntz")
    steps = shown.select(*pair, F.explode(F.array(
        F.struct("second", F.col("n").alias("step"), "n", "Timestamp"),
        F.struct((F.col("second") + 86_400).alias("second"), (-F.col("n")).alias("step"), F.lit(0).cast("long").alias("n"),
                 none.alias("Timestamp")))).alias("s")).select(*pair, "s.*")
    seconds = steps.groupBy(*pair, "second").agg(
        F.sum("step").alias("step"), F.sum("n").alias("n"), F.max("Timestamp").alias("Timestamp"))
    day = F.expr("second div 86400")
    counted = running_total(seconds, pair, day, ["second"], F.col("step"), "shown")
    return counted.where((F.col("shown") > cap) & (F.col("n") > 0)).groupBy(*pair).agg(
        F.max("shown").alias("peak"), F.sum("n").alias("events_over"),
        F.min("Timestamp").alias("first_breach"), F.max("Timestamp").alias("last_breach"))


def ctr_by_exposure(events: DataFrame) -> DataFrame:
    """Click-through rate of the first, second, ... impression of a campaign to
    the same user, over all users and campaigns."""
    shown = events.select("UserID", "CampaignID", "Timestamp", "EventID", "WasClicked")
    numbered = running_total(shown, ["UserID", "CampaignID"], F.expr("date_format(Timestamp, 'yyyy-MM-dd HH')"),
                             ["Timestamp", "EventID"], F.lit(1).cast("long"), "exposure")
    per = numbered.groupBy("exposure").agg(_count().alias("impressions"), F.count_if("WasClicked").alias("clicks"))
    return per.withColumn("ctr", rate("clicks", "impressions"))


def user_engagement_documents(events: DataFrame, users: DataFrame, interests: DataFrame,
                              campaigns: DataFrame) -> DataFrame:
    """One nested document per user and day: profile, interests in order, and
    every impression by time."""
    impression = F.struct("Timestamp", "EventID", "CampaignID", "AdvertiserName", "Device", "WasClicked", "AdRevenue")
    days = (events.join(campaigns.select("CampaignID", "AdvertiserName"), "CampaignID")
            .groupBy("UserID", F.to_date("Timestamp").alias("day"))
            .agg(F.sort_array(F.collect_list(impression)).alias("impressions")))
    listed = interests.groupBy("UserID").agg(F.sort_array(F.collect_list("Interest")).alias("interests"))
    profiles = users.join(listed, "UserID", "left")
    ordered = F.transform("impressions", lambda i: F.struct(*[i[c].alias(c) for c in (
        "EventID", "Timestamp", "CampaignID", "AdvertiserName", "Device", "WasClicked", "AdRevenue")]))
    return days.join(profiles, "UserID").select(
        "UserID", "day", "Age", "Gender", "Location",
        F.coalesce("interests", F.array().cast("array<string>")).alias("interests"), ordered.alias("impressions"))
