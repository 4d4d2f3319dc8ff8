"""Field-level views of the raw parsers: how every distinct raw spelling of
an id, time, campaign name or targeting string is read.  They make the
parsing rules inspectable on the data itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.functions.parsing import (
    canonical_event_id, campaign_id_from_name, targeting_parts, timestamp_ntz,
)


def parse_targeting_criteria(raw_campaigns: DataFrame) -> DataFrame:
    """Unpack every raw targeting string, one row per landed line, flagging
    those that do not fit ``Age <min>-<max>,<interest>,<location>``."""
    t = targeting_parts("TargetingCriteria")
    return (raw_campaigns.dropDuplicates(["source_file", "line_no"])
            .select("source_file", "line_no", t.alias("t"))
            .select("source_file", "line_no",
                    F.col("t.parts").alias("parts"),
                    F.col("t.age_min").alias("TargetAgeMin"),
                    F.col("t.age_max").alias("TargetAgeMax"),
                    F.col("t.interest").alias("TargetInterest"),
                    F.col("t.location").alias("TargetLocation"),
                    F.col("t.shape_ok").alias("valid")))


def canonical_event_ids(raw_events: DataFrame) -> DataFrame:
    """Every distinct raw impression id and its canonical form (null when
    invalid)."""
    ids = raw_events.select(F.col("EventID").alias("raw_id")).where(F.col("raw_id").isNotNull()).distinct()
    return ids.select("raw_id", canonical_event_id("raw_id").alias("canonical"))


def parse_event_timestamps(raw_events: DataFrame) -> DataFrame:
    """Every distinct raw impression time and its zone-less parse."""
    values = (raw_events.select(F.col("Timestamp").alias("raw_value"))
              .where(F.col("raw_value").isNotNull()).distinct())
    return values.select("raw_value", timestamp_ntz("raw_value").alias("parsed"))


def campaign_ids_from_names(raw_events: DataFrame) -> DataFrame:
    """Every distinct raw campaign name and the id its text gives (1 to 18
    digits after one leading ``Campaign_``)."""
    names = (raw_events.select("CampaignName").where(F.col("CampaignName").isNotNull())
             .distinct())
    return names.select("CampaignName",
                        campaign_id_from_name("CampaignName", max_digits=18).alias("CampaignID"))
