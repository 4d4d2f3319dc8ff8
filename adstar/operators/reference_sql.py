"""Reference SQL for the jobs, in DuckDB's dialect.

``sql/star_schema.sql`` normalises the raw landing tables with plain
window-function SQL; each ``sql/<job>.sql`` states what one job returns on top
of it.  Tests run them in DuckDB over the same Parquet tables and compare the
rows with the Spark job's, so the two implementations check each other.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()


def _strip_comments(text: str) -> str:
    return re.sub(r"(?m)^\s*--.*$", "", text).strip()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR)
                  if f.endswith(".sql") and f != "star_schema.sql")


def compose(body: str) -> str:
    """Prefix a query body (CTEs and a final SELECT, or a bare SELECT) with
    the star-schema CTEs."""
    star = _strip_comments(_read("star_schema"))
    body = _strip_comments(body)
    if body.upper().startswith("SELECT"):
        return f"WITH {star}\n{body}"
    return f"WITH {star},\n{body}"


def reference_sql(name: str) -> str:
    """Complete DuckDB query for job ``name`` over views named after the raw
    tables (raw_campaigns, raw_users, raw_ad_events, ad_event_lines)."""
    return compose(_read(name))
