"""Parsers from raw text to typed columns.

Each parser is a plain Column expression, so it runs inside whole-stage code
generation; a value that does not parse becomes null, and callers turn a null
from non-null input into a rejection reason.  ANSI mode stays on: every cast
is a ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adstar.schemas import GENDERS

# Patterns end in \z: $ would also match before a final line break.
# Finite decimal or exponent number, as accepted for amounts.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional 1-6 digit fraction,
# optional offset (Z or +HH:MM / -HH:MM) which is dropped.
TIMESTAMP_PATTERN = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
                     r"(\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The first targeting part must start with this; anything may follow it.
AGE_RANGE_PATTERN = r"^Age ([0-9]+)-([0-9]+)"
CAMPAIGN_PREFIX = "Campaign_"
EVENT_ID_PREFIX = "urn:uuid:"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c) -> Column:
    """Null text counts as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def digits_to_long(c, max_digits: int | None = None) -> Column:
    """Decimal digits only (no sign, no spaces) as a bigint, else null."""
    c = _col(c)
    pattern = r"^[0-9]+\z" if max_digits is None else rf"^[0-9]{{1,{max_digits}}}\z"
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


def signed_int(c) -> Column:
    """An integer with an optional sign, as int; null when it does not fit."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def amount(c) -> Column:
    """A finite decimal or exponent number, rounded half up to 6 places."""
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast("decimal(18,6)"))


def strict_date(c) -> Column:
    """A ``yyyy-MM-dd`` date that exists in the calendar, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def timestamp_ntz(c) -> Column:
    """Zone-less timestamp in whole seconds, or null when it does not parse.

    One regular expression validates the shape; the date and clock are then
    at fixed positions.  The offset is dropped (wall-clock time kept) and the
    fraction rounds half up, which depends only on its first digit.
    """
    c = _col(c)
    base = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8)).try_cast("timestamp_ntz")
    round_up = (F.substring(c, 20, 1) == ".") & (F.substring(c, 21, 1) >= F.lit("5"))
    rounded = F.when(round_up, base + F.expr("INTERVAL 1 SECOND")).otherwise(base)
    return F.when(c.rlike(TIMESTAMP_PATTERN), rounded)


def canonical_event_id(c) -> Column:
    """Canonical 32-hex-digit impression id, or null when it is not valid.

    Removes one leading ``urn:uuid:``, then one pair of surrounding braces,
    then every hyphen, and lower-cases the rest, which must be 32 digits.
    Every impression passes here, and a regular expression takes three times as long.
    """
    c = _col(c)
    rest = F.when(c.startswith(EVENT_ID_PREFIX), F.substring(c, len(EVENT_ID_PREFIX) + 1, 1 << 30)).otherwise(c)
    bare = F.when(rest.startswith("{") & rest.endswith("}"), F.substring(rest, 2, F.length(rest) - 2)).otherwise(rest)
    digits = F.replace(bare, F.lit("-"), F.lit(""))
    return F.when((F.length(digits) == 32) & F.unhex(digits).isNotNull(), F.lower(digits))


def campaign_id_from_name(c, max_digits: int | None = None) -> Column:
    """Campaign id from a name by its text alone: one leading, case-sensitive
    ``Campaign_`` is removed and the rest must be decimal digits."""
    c = _col(c)
    rest = F.when(c.startswith(CAMPAIGN_PREFIX),
                  F.substring(c, len(CAMPAIGN_PREFIX) + 1, 1 << 30)).otherwise(c)
    return digits_to_long(rest, max_digits)


def pipe_to_semicolon(c) -> Column:
    """Every pipe stands for a semicolon in the exported text."""
    return F.replace(_col(c), F.lit("|"), F.lit(";"))


def was_clicked(c) -> Column:
    """Only the exact text ``True`` is a click."""
    return _col(c).eqNullSafe("True")


def gender(c) -> Column:
    """Stored gender label, or null when outside the domain."""
    c = _col(c)
    return (F.when(c.isin("Non-Binary", "Non_Binary"), F.lit("Non_Binary"))
            .when(c.isin(*GENDERS), c))


def targeting_parts(c) -> Column:
    """Unpack packed ``Age <min>-<max>,<interest>,<location>`` text.

    Returns a struct of ``parts`` (pieces when split on every comma),
    ``shape_ok`` (three pieces and the first starts with the age range),
    the two ages as int (null when over int range) and the untrimmed
    interest and location.
    """
    text = as_text(c)
    pieces = F.split(text, ",", -1)
    n = F.size(pieces)
    first = F.get(pieces, 0)
    shape_ok = (n == 3) & first.rlike(AGE_RANGE_PATTERN)
    age_min = F.regexp_extract(first, AGE_RANGE_PATTERN, 1)
    age_max = F.regexp_extract(first, AGE_RANGE_PATTERN, 2)
    return F.struct(
        n.alias("parts"),
        shape_ok.alias("shape_ok"),
        F.when(shape_ok, age_min.try_cast("int")).alias("age_min"),
        F.when(shape_ok, age_max.try_cast("int")).alias("age_max"),
        F.when(shape_ok, F.get(pieces, 1)).alias("interest"),
        F.when(shape_ok, F.get(pieces, 2)).alias("location"),
    )
