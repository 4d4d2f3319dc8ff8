"""Column expressions shared by the jobs: parsers for raw text and the
case- and accent-insensitive grouping of free-text labels."""

from adstar.functions.parsing import (
    amount, as_text, canonical_event_id, campaign_id_from_name, digits_to_long,
    gender, pipe_to_semicolon, signed_int, strict_date, targeting_parts,
    timestamp_ntz, was_clicked,
)
from adstar.functions.text import fold, label_map, regroup
