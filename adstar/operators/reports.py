"""The reporting window and the seven window reports.

Every report aggregates the impressions first and joins a dimension only to
the aggregate: one pass over the window per report, map-side partial
aggregation absorbs hot campaigns and users, and the joins see one row per
campaign or user instead of one per impression.  Reports that rank or filter
on clicks use one conditional aggregation (``count_if``) rather than joining a
click aggregate to an impression aggregate.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.functions.text import regroup

# Fixed anchor of the reporting window: the window ends here (open-ended) and
# starts the given number of calendar months before it.
DEFAULT_ANCHOR = "2024-12-30 23:47:12"
DEFAULT_MONTHS = 1


def window_start(anchor: str = DEFAULT_ANCHOR, months: int = DEFAULT_MONTHS) -> Column:
    """``anchor`` moved back ``months`` calendar months, same clock time; a
    missing day becomes the month's last day.  Folds to a constant."""
    anchor_ts = F.to_timestamp_ntz(F.lit(anchor), F.lit("yyyy-MM-dd HH:mm:ss"))
    return anchor_ts - F.make_ym_interval(F.lit(0), F.lit(months))


def latest_events(events: DataFrame, anchor: str = DEFAULT_ANCHOR,
                  months: int = DEFAULT_MONTHS) -> DataFrame:
    """Impressions at or after the window start, with no upper bound.

    The bound is a constant, so on a stored table it reaches the Parquet scan
    as a pushed filter (and prunes date partitions when the table has them).
    """
    return events.where(F.col("Timestamp") >= window_start(anchor, months))


# Exact money totals: a sum of decimal(18,6) amounts.
TOTAL = "decimal(28,6)"


def rate(numerator, denominator, scale: float = 100.0) -> Column:
    """numerator / denominator × scale as a double; null for a zero
    denominator."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator)) * F.lit(scale)


def per_campaign(window: DataFrame) -> DataFrame:
    """Impressions, clicks, spend and revenue of every campaign with rows."""
    return window.groupBy("CampaignID").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if("WasClicked").alias("clicks"),
        F.sum("AdCost").alias("spend"),
        F.sum("AdRevenue").alias("revenue"),
    )


def per_user(window: DataFrame) -> DataFrame:
    """Clicks and revenue of every user with rows."""
    return window.groupBy("UserID").agg(
        F.count_if("WasClicked").alias("clicks"),
        F.sum("AdRevenue").alias("revenue"))


def per_device(window: DataFrame) -> DataFrame:
    """Impressions and clicks per exact device spelling."""
    return window.groupBy("Device").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if("WasClicked").alias("clicks"))


def per_location(user_totals: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue per exact user-location spelling, from per-user totals."""
    return (user_totals.join(users.select("UserID", "Location"), "UserID")
            .groupBy("Location").agg(F.sum("revenue").cast(TOTAL).alias("revenue")))


# Each report below is finished from partial totals (per campaign, user,
# location or device).  The window reports compute those totals from the
# window; an incremental refresh keeps them up to date instead.

def campaign_performance_from(campaign_totals: DataFrame, top: int = 5) -> DataFrame:
    ranked = (campaign_totals.where(F.col("clicks") > 0)
              .select("CampaignID",
                      F.round(rate("clicks", "impressions"), 4).alias("ClickThroughRate")))
    return ranked.orderBy(F.desc("ClickThroughRate"), F.asc("CampaignID")).limit(top)


def cost_efficiency_from(campaign_totals: DataFrame, campaigns: DataFrame) -> DataFrame:
    per = (campaign_totals.where(F.col("clicks") > 0)
           .select("CampaignID",
                   rate("spend", "clicks", 1.0).alias("CPC"),
                   rate("spend", "impressions", 1000.0).alias("CPM")))
    by_spelling = (per.join(campaigns.select("CampaignID", "TargetLocation"), "CampaignID")
                   .groupBy("TargetLocation")
                   .agg(F.sum("CPC").alias("cpc_sum"), F.sum("CPM").alias("cpm_sum"),
                        F.count(F.lit(1)).alias("n")))
    grouped = regroup(by_spelling, "TargetLocation", ["cpc_sum", "cpm_sum", "n"])
    return (grouped.select("TargetLocation",
                           (F.col("cpc_sum") / F.col("n")).alias("AVG_CPC"),
                           (F.col("cpm_sum") / F.col("n")).alias("AVG_CPM"))
            .orderBy(F.asc("AVG_CPC"), F.desc("AVG_CPM"), F.asc("TargetLocation")))


def advertiser_spending_from(campaign_totals: DataFrame, campaigns: DataFrame,
                             top: int = 5) -> DataFrame:
    by_spelling = (campaign_totals.select("CampaignID", "spend")
                   .join(campaigns.select("CampaignID", "AdvertiserName"), "CampaignID")
                   .groupBy("AdvertiserName")
                   .agg(F.sum("spend").cast(TOTAL).alias("TotalSpending")))
    grouped = regroup(by_spelling, "AdvertiserName", ["TotalSpending"])
    return grouped.orderBy(F.desc("TotalSpending"), F.asc("AdvertiserName")).limit(top)


def regional_analysis_from(location_totals: DataFrame) -> DataFrame:
    by_spelling = location_totals.select("Location", F.col("revenue").cast(TOTAL).alias("TotalRevenue"))
    grouped = regroup(by_spelling, "Location", ["TotalRevenue"])
    return grouped.orderBy(F.desc("TotalRevenue"), F.asc("Location"))


def user_engagement_from(user_totals: DataFrame, top: int = 10) -> DataFrame:
    clicks = (user_totals.where(F.col("clicks") > 0)
              .select("UserID", F.col("clicks").alias("TotalClicks")))
    return clicks.orderBy(F.desc("TotalClicks"), F.asc("UserID")).limit(top)


def budget_consumption_from(campaign_totals: DataFrame, campaigns: DataFrame,
                            share: str = "0.8") -> DataFrame:
    joined = (campaign_totals.select("CampaignID", F.col("spend").cast(TOTAL).alias("TotalSpending"))
              .join(campaigns.select("CampaignID", "Budget"), "CampaignID"))
    return (joined.where(F.col("TotalSpending") > F.col("Budget") * F.lit(Decimal(share)))
            .select("CampaignID", "TotalSpending", "Budget"))


def device_performance_from(device_totals: DataFrame) -> DataFrame:
    grouped = regroup(device_totals.select("Device", "impressions", "clicks"), "Device",
                      ["impressions", "clicks"])
    return (grouped.where(F.col("clicks") > 0)
            .select("Device", F.round(rate("clicks", "impressions"), 4).alias("ClickThroughRate")))


def campaign_performance(window: DataFrame, top: int = 5) -> DataFrame:
    """Top campaigns by click-through rate (clicks / impressions × 100,
    rounded half up to 4 places); campaigns without clicks are left out and
    ties go to the lower CampaignID."""
    totals = (window.groupBy("CampaignID")
              .agg(F.count(F.lit(1)).alias("impressions"),
                   F.count_if("WasClicked").alias("clicks")))
    return campaign_performance_from(totals, top)


def cost_efficiency(window: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Unweighted means of per-campaign CPC (spend / clicks) and CPM
    (spend / impressions × 1000) by target location, over campaigns with at
    least one click.  Locations group ignoring case and accents."""
    totals = (window.groupBy("CampaignID")
              .agg(F.count(F.lit(1)).alias("impressions"),
                   F.count_if("WasClicked").alias("clicks"),
                   F.sum("AdCost").alias("spend")))
    return cost_efficiency_from(totals, campaigns)


def advertiser_spending(window: DataFrame, campaigns: DataFrame, top: int = 5) -> DataFrame:
    """Top advertisers by exact total ad cost; names group ignoring case and
    accents and ties go to the smaller label."""
    totals = window.groupBy("CampaignID").agg(F.sum("AdCost").alias("spend"))
    return advertiser_spending_from(totals, campaigns, top)


def regional_analysis(window: DataFrame, users: DataFrame) -> DataFrame:
    """Exact ad revenue (clicked or not) per user location, highest first.
    Revenue is summed per user before the join to users."""
    totals = window.groupBy("UserID").agg(F.sum("AdRevenue").alias("revenue"))
    return regional_analysis_from(per_location(totals, users))


def user_engagement(window: DataFrame, top: int = 10) -> DataFrame:
    """Users with the most clicks; ties go to the lower UserID."""
    totals = (window.where(F.col("WasClicked"))
              .groupBy("UserID").agg(F.count(F.lit(1)).alias("clicks")))
    return user_engagement_from(totals, top)


def budget_consumption(window: DataFrame, campaigns: DataFrame,
                       share: str = "0.8") -> DataFrame:
    """Campaigns whose exact spend in the window is strictly above ``share``
    of their whole budget."""
    totals = window.groupBy("CampaignID").agg(F.sum("AdCost").alias("spend"))
    return budget_consumption_from(totals, campaigns, share)


def device_performance(window: DataFrame) -> DataFrame:
    """Click-through rate per device (grouped ignoring case and accents),
    rounded half up to 4 places; devices without clicks are absent."""
    return device_performance_from(per_device(window))


# The seven window reports, in the order the report suite runs them.
REPORT_ORDER = (
    "campaign_performance", "cost_efficiency", "advertiser_spending",
    "regional_analysis", "user_engagement", "budget_consumption",
    "device_performance",
)


def reports_from_totals(campaign_totals: DataFrame, user_totals: DataFrame,
                        location_totals: DataFrame, device_totals: DataFrame,
                        campaigns: DataFrame) -> dict[str, DataFrame]:
    """All seven reports finished from partial totals, in suite order."""
    return {
        "campaign_performance": campaign_performance_from(campaign_totals),
        "cost_efficiency": cost_efficiency_from(campaign_totals, campaigns),
        "advertiser_spending": advertiser_spending_from(campaign_totals, campaigns),
        "regional_analysis": regional_analysis_from(location_totals),
        "user_engagement": user_engagement_from(user_totals),
        "budget_consumption": budget_consumption_from(campaign_totals, campaigns),
        "device_performance": device_performance_from(device_totals),
    }


def window_reports(window: DataFrame, campaigns: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """All seven reports over one window, keyed by name in suite order."""
    return {
        "campaign_performance": campaign_performance(window),
        "cost_efficiency": cost_efficiency(window, campaigns),
        "advertiser_spending": advertiser_spending(window, campaigns),
        "regional_analysis": regional_analysis(window, users),
        "user_engagement": user_engagement(window),
        "budget_consumption": budget_consumption(window, campaigns),
        "device_performance": device_performance(window),
    }
