"""Raw landing tables to the typed star schema.

Every rule is a column expression, so normalising a table is one narrow
``select`` per raw row; only picking one winning row per key and checking the
parents of an impression need a shuffle.  Winning rows are the first of their
key by rank.  Spark drops the others before the shuffle, so a key carried by
millions of copies never lands in one task as a whole, and only the columns that
a caller goes on to read are moved.

Each job returns the typed table and a quarantine frame holding every rejected
raw row with the first rule it broke.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar.functions.parsing import (
    amount, as_text, canonical_event_id, campaign_id_from_name, digits_to_long,
    gender, pipe_to_semicolon, signed_int, strict_date, targeting_parts,
    timestamp_ntz, was_clicked,
)
from adstar.functions.text import fold
from adstar.schemas import (
    AD_EVENTS, CAMPAIGNS, LENGTH_LIMITS, RAW_CAMPAIGN_COLUMNS, RAW_EVENT_COLUMNS,
    RAW_USER_COLUMNS, USERS, USERS_INTERESTS,
)

SOURCE = ["source_file", "line_no"]


@dataclass(frozen=True)
class Normalized:
    """Result of a normalisation job.

    ``accepted`` holds one winning row per key with the typed columns plus the
    ``source_file`` and ``line_no`` of the raw row it came from; ``table`` is
    the same rows in the stored schema; ``rejected`` holds the quarantined raw
    rows with a ``reason``.
    """

    accepted: DataFrame
    rejected: DataFrame
    columns: tuple[str, ...]

    @property
    def table(self) -> DataFrame:
        return self.accepted.select(*self.columns)


def first_failure(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule whose failure condition holds, else null."""
    expr = None
    for failed, reason in rules:
        expr = (F.when(failed, F.lit(reason)) if expr is None
                else expr.when(failed, F.lit(reason)))
    return expr


def too_long(c: Column, column_name: str) -> Column:
    return F.length(c) > LENGTH_LIMITS[column_name]


def pick_rows(df: DataFrame, keys: list[str], order: list[str], values: list[str],
              largest: bool) -> DataFrame:
    """One row per key: the row with the greatest (or smallest) ``order``."""
    first = [F.desc(c) if largest else F.asc(c) for c in order]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*first))
    return df.withColumn("_rank", rank).where("_rank = 1").select(*keys, *values)


def raw_text(raw: DataFrame, columns: list[str]) -> Column:
    """The raw fields of a row as one struct, kept for its quarantine record."""
    return F.struct(*[F.col(c) for c in columns if c in raw.columns]).alias("_raw")


def quarantine(rejected: DataFrame) -> DataFrame:
    """Raw text and reason of each rejected row; copies of one landed line
    (same source_file and line_no) appear once."""
    return pick_rows(rejected, SOURCE, ["reason"], ["_raw", "reason"], largest=False).select(
        *SOURCE, "_raw.*", "reason")


# --- Campaigns ---------------------------------------------------------------

CAMPAIGN_COLUMNS = tuple(f.name for f in CAMPAIGNS.fields)
CAMPAIGNS_SCHEMA = CAMPAIGNS


def parse_campaign_rows(raw: DataFrame) -> DataFrame:
    """Typed campaign columns and a ``reason`` per raw campaign row."""
    t = targeting_parts("TargetingCriteria")
    typed = raw.select(
        *SOURCE,
        digits_to_long("CampaignID").alias("CampaignID"),
        as_text("AdvertiserName").alias("AdvertiserName"),
        as_text("CampaignName").alias("CampaignName"),
        strict_date("CampaignStartDate").alias("CampaignStartDate"),
        strict_date("CampaignEndDate").alias("CampaignEndDate"),
        as_text("AdSlotSize").alias("AdSlotSize"),
        amount("Budget").alias("Budget"),
        amount("RemainingBudget").alias("RemainingBudget"),
        t.alias("_t"), raw_text(raw, RAW_CAMPAIGN_COLUMNS),
    )
    reason = first_failure(
        (F.col("CampaignID").isNull(), "CampaignID is not a bigint"),
        (too_long(F.col("AdvertiserName"), "AdvertiserName"), "AdvertiserName too long"),
        (too_long(F.col("CampaignName"), "CampaignName"), "CampaignName too long"),
        (too_long(F.col("AdSlotSize"), "AdSlotSize"), "AdSlotSize too long"),
        (F.col("CampaignStartDate").isNull(), "CampaignStartDate is not yyyy-MM-dd"),
        (F.col("CampaignEndDate").isNull(), "CampaignEndDate is not yyyy-MM-dd"),
        (F.col("Budget").isNull(), "Budget is not a number"),
        (F.col("RemainingBudget").isNull(), "RemainingBudget is not a number"),
        (~F.col("_t.shape_ok"), "TargetingCriteria is not 'Age <min>-<max>,<interest>,<location>'"),
        (F.col("_t.age_min").isNull() | F.col("_t.age_max").isNull(), "target age out of int range"),
        (too_long(F.col("_t.interest"), "TargetInterest"), "TargetInterest too long"),
        (too_long(F.col("_t.location"), "TargetLocation"), "TargetLocation too long"),
    )
    return typed.select(
        *SOURCE, "CampaignID", "AdvertiserName", "CampaignName",
        "CampaignStartDate", "CampaignEndDate", "AdSlotSize", "Budget",
        "RemainingBudget",
        F.col("_t.age_min").alias("TargetAgeMin"),
        F.col("_t.age_max").alias("TargetAgeMax"),
        F.col("_t.interest").alias("TargetInterest"),
        F.col("_t.location").alias("TargetLocation"),
        "_raw", reason.alias("reason"),
    )


def normalize_campaigns(raw_campaigns: DataFrame) -> Normalized:
    """Raw extracts to ``Campaigns``: one row per CampaignID from its accepted
    raw row with the greatest (source_file, line_no)."""
    parsed = parse_campaign_rows(raw_campaigns)
    ok = parsed.where(F.col("reason").isNull())
    values = [c for c in CAMPAIGN_COLUMNS if c != "CampaignID"] + SOURCE
    accepted = pick_rows(ok, ["CampaignID"], SOURCE, values, largest=True)
    rejected = parsed.where(F.col("reason").isNotNull())
    return Normalized(accepted, quarantine(rejected), CAMPAIGN_COLUMNS)


# --- Users and interests -----------------------------------------------------

USER_COLUMNS = tuple(f.name for f in USERS.fields)
INTEREST_COLUMNS = tuple(f.name for f in USERS_INTERESTS.fields)


def parse_user_rows(raw: DataFrame) -> DataFrame:
    """Typed user columns, the raw ``Interests`` and a ``reason`` per row."""
    typed = raw.select(
        *SOURCE,
        digits_to_long("UserID").alias("UserID"),
        signed_int("Age").alias("Age"),
        gender("Gender").alias("Gender"),
        as_text("Location").alias("Location"),
        as_text("Interests").alias("Interests"), raw_text(raw, RAW_USER_COLUMNS),
    )
    reason = first_failure(
        (F.col("UserID").isNull(), "UserID is not a bigint"),
        (F.col("Age").isNull(), "Age is not an int"),
        (F.col("Gender").isNull(), "Gender outside Male, Female, Non-Binary, Non_Binary"),
        (too_long(F.col("Location"), "Location"), "Location too long"),
    )
    return typed.withColumn("reason", reason)


def normalize_users(raw_users: DataFrame) -> Normalized:
    """Raw exports to ``Users``: one row per UserID from its accepted raw row
    with the greatest (source_file, line_no); interests and signup dates are
    dropped, gender is encoded."""
    parsed = parse_user_rows(raw_users)
    ok = parsed.where(F.col("reason").isNull())
    values = ["Age", "Gender", "Location", "Interests"] + SOURCE
    accepted = pick_rows(ok, ["UserID"], SOURCE, values, largest=True)
    rejected = parsed.where(F.col("reason").isNotNull())
    return Normalized(accepted, quarantine(rejected), USER_COLUMNS)


def normalize_user_interests(users: Normalized) -> Normalized:
    """``UsersInterests`` from the winning raw row of every accepted user.

    Interests split on every comma and stay untrimmed, so an empty field gives
    one row holding ''.  Parts over 20 characters are rejected; parts of one
    user equal ignoring case and accents give one row, spelled as the first of
    them in the list.
    """
    parts = users.accepted.select(
        "UserID", *SOURCE,
        F.posexplode(F.split(F.col("Interests"), ",", -1)).alias("pos", "Interest"))
    too_long_part = too_long(F.col("Interest"), "Interest")
    kept = parts.where(~too_long_part)
    accepted = (kept.groupBy("UserID", fold("Interest").alias("_fold"))
                .agg(F.min_by(F.struct("Interest", *SOURCE), F.col("pos")).alias("_row"))
                .select("UserID", "_row.*"))
    rejected = (parts.where(too_long_part)
                .withColumn("reason", F.lit("Interest too long")))
    return Normalized(accepted, rejected, INTEREST_COLUMNS)


# --- Impressions -------------------------------------------------------------

EVENT_COLUMNS = tuple(f.name for f in AD_EVENTS.fields)
AD_EVENTS_SCHEMA = AD_EVENTS


def parse_event_rows(raw: DataFrame) -> DataFrame:
    """Typed impression columns and a ``reason`` per raw row.

    ``raw`` holds the text columns of an event export plus ``source_file``
    and ``line_no``; extra columns such as ``PageRef`` are ignored.
    """
    click_text = as_text("ClickTimestamp")
    groups = [
        [canonical_event_id("EventID").alias("EventID")],
        [digits_to_long("UserID").alias("UserID"),
         campaign_id_from_name(as_text("CampaignName")).alias("CampaignID"),
         pipe_to_semicolon(as_text("Device")).alias("Device"),
         was_clicked("WasClicked").alias("WasClicked")],
        [timestamp_ntz("Timestamp").alias("Timestamp")],
        [F.when(click_text != "", timestamp_ntz(click_text)).alias("ClickTimestamp"),
         (click_text != "").alias("_has_click_time")],
        [amount(name).alias(name) for name in ("BidAmount", "AdCost", "AdRevenue")],
    ]
    # Exploded, so that a filter on the reason does not parse every field again.  In
    # groups, as all parsers in one generated method run at half the speed.
    typed = raw
    for i, group in enumerate(groups):
        typed = typed.select("*", F.explode(F.array(F.struct(*group))).alias(f"_fields{i}"))
    typed = typed.select(*SOURCE, *[f"_fields{i}.*" for i in range(len(groups))],
                         raw_text(raw, [*RAW_EVENT_COLUMNS, "PageRef", "line"]))
    reason = first_failure(
        (F.col("EventID").isNull(), "EventID is not a UUID"),
        (F.col("UserID").isNull(), "UserID is not a bigint"),
        (F.col("CampaignID").isNull(), "CampaignName does not give a campaign id"),
        (F.col("Timestamp").isNull(), "Timestamp does not parse"),
        (too_long(F.col("Device"), "Device"), "Device too long"),
        (F.col("BidAmount").isNull(), "BidAmount is not a number"),
        (F.col("AdCost").isNull(), "AdCost is not a number"),
        (F.col("_has_click_time") & F.col("ClickTimestamp").isNull(),
         "ClickTimestamp does not parse"),
        (F.col("AdRevenue").isNull(), "AdRevenue is not a number"),
    )
    return typed.select(*SOURCE, *EVENT_COLUMNS, "_raw", reason.alias("reason"))


def attach_parent_flags(events: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add ``_user_ok`` and ``_campaign_ok`` by left-joining the parents' keys.

    The parent key sets are unique, so the joins never multiply rows.  Neither
    side is hinted: adaptive execution broadcasts a key set only when its
    measured size is small, and splits a skewed user partition otherwise.
    """
    user_keys = users.select("UserID", F.lit(True).alias("_user_ok"))
    campaign_keys = campaigns.select("CampaignID", F.lit(True).alias("_campaign_ok"))
    return (events.join(user_keys, "UserID", "left")
            .join(campaign_keys, "CampaignID", "left")
            .withColumn("_user_ok", F.coalesce("_user_ok", F.lit(False)))
            .withColumn("_campaign_ok", F.coalesce("_campaign_ok", F.lit(False))))


def parent_reason() -> Column:
    return first_failure(
        (~F.col("_user_ok") & ~F.col("_campaign_ok"), "unknown user and campaign"),
        (~F.col("_user_ok"), "unknown user"),
        (~F.col("_campaign_ok"), "unknown campaign"),
    )


#: Writes rows and reads them back.
Store = Callable[[DataFrame], DataFrame]


def accept_events(parsed: DataFrame, users: DataFrame, campaigns: DataFrame,
                  store: Store | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply the parent check to parsed events and keep, per EventID, the
    accepted row with the smallest (source_file, line_no).

    Returns (accepted rows with source, rejected rows with source, ``_raw`` and
    reason).  Each of the two parses and checks all rows when it is used; callers
    that use both give ``store``, and the checked rows are kept for both.
    """
    values = [c for c in EVENT_COLUMNS if c != "EventID"] + SOURCE
    if store is not None:
        reason = F.coalesce("reason", parent_reason())
        checked = store(attach_parent_flags(parsed, users, campaigns).select(
            *SOURCE, *EVENT_COLUMNS, F.when(reason.isNotNull(), F.col("_raw")).alias("_raw"), reason.alias("reason")))
        return (pick_rows(checked.where(F.col("reason").isNull()), ["EventID"], SOURCE, values, largest=False),
                checked.where(F.col("reason").isNotNull()).select(*SOURCE, "_raw", "reason"))
    field_ok = parsed.where(F.col("reason").isNull()).drop("reason")
    checked = attach_parent_flags(field_ok, users, campaigns)
    with_parents = checked.where(F.col("_user_ok") & F.col("_campaign_ok"))
    accepted = pick_rows(with_parents, ["EventID"], SOURCE, values, largest=False)
    rejected = (attach_parent_flags(parsed, users, campaigns).withColumn("reason", F.coalesce("reason", parent_reason()))
                .where(F.col("reason").isNotNull()).select(*SOURCE, "_raw", "reason"))
    return accepted, rejected


def normalize_ad_events(raw_events: DataFrame, users: Normalized, campaigns: Normalized,
                        store: Store | None = None) -> Normalized:
    """Raw impressions to ``AdEvents``: every field validated, both parents
    required, and one row per EventID from the accepted raw row with the
    smallest (source_file, line_no)."""
    parsed = parse_event_rows(raw_events)
    accepted, rejected = accept_events(parsed, users.table, campaigns.table, store)
    return Normalized(accepted, quarantine(rejected), EVENT_COLUMNS)


@dataclass(frozen=True)
class StarSchema:
    """The four normalised tables of one dataset."""

    campaigns: Normalized
    users: Normalized
    interests: Normalized
    events: Normalized


def normalize_all(raw) -> StarSchema:
    """Normalise a :class:`~adstar.sources.raw.RawTables` into the star schema."""
    campaigns = normalize_campaigns(raw.campaigns)
    users = normalize_users(raw.users)
    interests = normalize_user_interests(users)
    events = normalize_ad_events(raw.events, users, campaigns)
    return StarSchema(campaigns, users, interests, events)


def normalize_event_lines(lines: DataFrame, users: Normalized, campaigns: Normalized,
                          store: Store | None = None) -> Normalized:
    """Unparsed event lines to ``AdEvents`` rows, found by each file's header.

    A line whose field count differs from its header's is rejected; the other
    fields follow the rules of :func:`normalize_ad_events`, including the
    parent check, with (file, line number) as the order among copies.
    """
    from adstar.sources.event_lines import split_event_lines

    split = split_event_lines(lines)
    shape = first_failure(
        (F.col("n_header").isNull(), "file has no header line"),
        (F.col("repeated_name"), "file header repeats a column"),
        (F.col("n_fields") != F.col("n_header"), "field count differs from header"),
    )
    checked = split.withColumn("_shape", shape)
    if store is not None:
        checked = store(checked)
    parsed = parse_event_rows(checked.where(F.col("_shape").isNull()))
    accepted, field_rejects = accept_events(parsed, users.table, campaigns.table, store)
    rejected = (checked.where(F.col("_shape").isNotNull())
                .select(*SOURCE, "line", F.col("_shape").alias("reason"))
                .unionByName(quarantine(field_rejects).select(*SOURCE, "line", "reason")))
    return Normalized(accepted, rejected, EVENT_COLUMNS)
