"""Audiences: what a user may be shown next, which campaigns of an advertiser
reach the same people, and which campaigns share in a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstar.functions.text import label_map
from adstar.operators.normalize import Store
from adstar.operators.running import running_total

DAY_SECONDS = 86_400


def serving_candidates(users: DataFrame, interests: DataFrame, campaigns: DataFrame, day: str, k: int = 3) -> DataFrame:
    """Per user, how many campaigns fit on ``day`` and the ``k`` with the most
    budget left; ties go to the lower CampaignID.

    Users alike in place, age and interest get the same campaigns, so campaigns are
    matched with those few profiles and not with every user.  A campaign targets one
    interest, so the profiles of one user never share a campaign.
    """
    running = campaigns.where((F.col("RemainingBudget") > 0)
                              & F.lit(day).cast("date").between(F.col("CampaignStartDate"), F.col("CampaignEndDate")))
    places = label_map(users.select("Location").union(running.select("TargetLocation")), "Location", "place")
    topics = label_map(interests.select("Interest").union(running.select("TargetInterest")), "Interest", "topic")
    profile = ["place", "topic", "Age"]
    likes = interests.join(topics, "Interest").select("UserID", "topic").distinct()
    profiled = users.select("UserID", "Age", "Location").join(places, "Location").join(likes, "UserID").select("UserID", *profile)
    targets = (running.withColumnsRenamed({"TargetLocation": "Location", "TargetInterest": "Interest"})
               .join(places, "Location").join(topics, "Interest")
               .select("place", "topic", "TargetAgeMin", "TargetAgeMax", "CampaignID", "RemainingBudget"))
    fits = (profiled.select(*profile).distinct().join(targets, ["place", "topic"])
            .where(F.col("Age").between(F.col("TargetAgeMin"), F.col("TargetAgeMax"))))
    richest = Window.partitionBy(*profile).orderBy(F.desc("RemainingBudget"), "CampaignID")
    best = (fits.withColumn("rank", F.row_number().over(richest)).where(F.col("rank") <= k).groupBy(*profile)
            .agg(F.collect_list(F.struct((-F.col("RemainingBudget")).alias("order"), "CampaignID")).alias("best")))
    counts = fits.groupBy(*profile).agg(F.count("*").alias("fitting"))
    per_user = profiled.join(counts.join(best, profile), profile).groupBy("UserID").agg(
        F.sum("fitting").alias("fitting"),
        F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)["CampaignID"].alias("campaigns"))
    return users.select("UserID").join(per_user, "UserID", "left").select(
        "UserID", F.coalesce("fitting", F.lit(0).cast("long")).alias("fitting"),
        F.coalesce("campaigns", F.array().cast("array<bigint>")).alias("campaigns"))


def campaign_overlap(events: DataFrame, campaigns: DataFrame, share: float = 0.5) -> DataFrame:
    """Pairs of one advertiser's campaigns where at least ``share`` of the users of
    the smaller one also saw the other.

    Campaigns meet only at a user whom both reached, so the work follows what users
    saw and not the number of campaigns.
    """
    seen = events.select("CampaignID", "UserID").distinct()
    reach = seen.groupBy("CampaignID").agg(F.count("*").alias("reach"))
    owners = (campaigns.select("CampaignID", "AdvertiserName").join(label_map(campaigns, "AdvertiserName", "advertiser"), "AdvertiserName")
              .join(reach, "CampaignID").select("CampaignID", "advertiser", "reach"))
    shown = seen.join(owners, "CampaignID")
    first = shown.withColumnsRenamed({"CampaignID": "CampaignA", "reach": "reach_a"})
    second = shown.withColumnsRenamed({"CampaignID": "CampaignB", "reach": "reach_b"})
    common = (first.join(second, ["UserID", "advertiser"]).where(F.col("CampaignA") < F.col("CampaignB"))
              .groupBy("CampaignA", "CampaignB", "reach_a", "reach_b").agg(F.count("*").alias("common_users")))
    return (common.withColumn("overlap", F.col("common_users") / F.least("reach_a", "reach_b"))
            .where(F.col("overlap") >= share))


def revenue_attribution(events: DataFrame, lookback_days: int = 7, store: Store = lambda rows: rows) -> DataFrame:
    """Per campaign, the revenue of its own paying clicks and its part of all revenue
    when each paying click is shared equally among the impressions that its user saw
    in the ``lookback_days`` before, itself included.

    Both the impressions behind a click and the shares that an impression receives are
    running totals: each adds at one second and is taken back at another.  Shares are
    decimals, so what was added and taken back leaves exactly nothing.

    Impressions and changes are used several times.  ``store`` writes rows and reads
    them back, which saves computing them again and keeps the sorts and sums of all
    steps from sharing one task's memory.
    """
    span = lookback_days * DAY_SECONDS
    day = F.expr(f"second div {DAY_SECONDS}")
    paying = F.col("WasClicked") & (F.col("AdRevenue") > 0)
    shown = store(events.groupBy(
        "UserID", "CampaignID", F.expr("timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', Timestamp)").alias("second")).agg(
        F.count("*").alias("n"), F.count_if(paying).alias("conversions"),
        F.sum(F.when(paying, F.col("AdRevenue")).otherwise(0)).cast("decimal(28,6)").alias("revenue")))

    def steps(rows: DataFrame, *changes) -> DataFrame:
        """One row per change (second, step, revenue) of each row, summed per user and second."""
        each = F.explode(F.array(*[F.struct(at.alias("second"), step.alias("step"), earned.cast("decimal(28,6)").alias("revenue"))
                                   for at, step, earned in changes])).alias("change")
        return store(rows.select("UserID", each).select("UserID", "change.*").groupBy("UserID", "second")
                     .agg(F.sum("step").alias("step"), F.sum("revenue").alias("revenue")))

    second, none = F.col("second"), F.lit(0)
    touches = steps(shown, (second, F.col("n"), F.col("revenue")), (second + span, -F.col("n"), none))
    sales = store(running_total(touches, ["UserID"], day, ["second"], F.col("step"), "touches").where(F.col("revenue") > 0)
                  .select("UserID", "second", (F.col("revenue").cast("double") / F.col("touches")).cast("decimal(38,16)").alias("share")))
    shares = steps(sales.unionByName(shown.select("UserID", "second", none.cast("decimal(38,16)").alias("share"))),
                   (F.when(F.col("share") > 0, second - span + 1).otherwise(second), F.col("share"), none),
                   (second + 1, -F.col("share"), none))
    received = (running_total(shares, ["UserID"], day, ["second"], F.col("step"), "share").where(F.col("share") > 0)
                .select("UserID", "second", F.col("share").cast("double").alias("share")))
    return shown.join(received, ["UserID", "second"], "left").groupBy("CampaignID").agg(
        F.sum("conversions").alias("conversions"), F.sum("revenue").cast("decimal(28,6)").alias("direct_revenue"),
        F.coalesce(F.sum(F.col("n") * F.col("share")), F.lit(0.0)).alias("attributed_revenue"))
