"""Approximate statistics and sampling over impressions.

All of them are single aggregations with bounded per-group state (a
HyperLogLog++ sketch, a quantile summary) merged across partitions, so a
campaign holding a large share of all impressions costs no more memory than a
small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_campaign_reach(window: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct users per campaign estimated with HyperLogLog++ (relative
    standard deviation ``relative_sd``), kept within [1, impressions]."""
    per = window.groupBy("CampaignID").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.approx_count_distinct("UserID", relative_sd).alias("_estimate"))
    bounded = F.least(F.greatest(F.col("_estimate"), F.lit(1)), F.col("impressions"))
    return per.select("CampaignID", "impressions", bounded.cast("bigint").alias("approx_reach"))


def approx_cost_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of ad cost per campaign from a
    mergeable quantile summary; rank error about n / ``accuracy``.  Each
    reported value is an actual cost of the campaign."""
    q = F.percentile_approx(F.col("AdCost").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = events.groupBy("CampaignID").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("CampaignID", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_clickers(events: DataFrame, include_share: float = 0.01,
                   exclude_share: float = 0.005) -> DataFrame:
    """Users whose clicks exceed a share of all clicks.

    Counts per user are exact (combined map-side, so a heavy user never
    gathers into one task) and compared with a cut halfway between the share
    that must be listed and the share that must not be, so every user above
    ``include_share`` is listed, none below ``exclude_share`` is, and the
    estimate has no error.  The total is one global aggregate joined back by
    a constant key (one row, broadcast)."""
    clicks = events.where(F.col("WasClicked"))
    per_user = clicks.groupBy("UserID").agg(F.count(F.lit(1)).alias("est_clicks"))
    total = F.broadcast(clicks.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1)))
    cut = (include_share + exclude_share) / 2.0
    return (per_user.withColumn("_one", F.lit(1)).join(total, "_one")
            .where(F.col("est_clicks") >= F.col("_total") * F.lit(cut))
            .select("UserID", "est_clicks"))


def sample_events(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each impression independently with probability ``fraction``.

    The decision is a hash of (seed, EventID) mapped to [0, 1), so the same
    seed and input give the same sample however the data is partitioned or
    re-read (``DataFrame.sample`` depends on partitioning)."""
    u = (F.xxhash64(F.lit(seed), F.col("EventID")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
         .cast("double") / F.lit(float(2 ** 63)))
    return events.where(u < F.lit(fraction))
