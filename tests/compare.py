"""Compare a Spark DataFrame with a DuckDB reference query as multisets."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

RAW_VIEWS = ("raw_campaigns", "raw_users", "raw_ad_events", "ad_event_lines")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_VIEWS:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0)
                 for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalized(got), normalized(expected)
    if g != e:
        missing = [r for r in e if r not in g][:5]
        extra = [r for r in g if r not in e][:5]
        raise AssertionError(f"rows differ: {len(g)} vs {len(e)}; missing {missing}; extra {extra}")
