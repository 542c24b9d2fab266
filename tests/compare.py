"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ("visit_hits", "site_visits", "booking_requests", "appointments", "appointment_changes",
          "delivery_results", "test_push_requests", "push_subscriptions", "chat_recipients",
          "busy_dates", "busy_date_additions")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _parse_nested(v):
    """Parse JSON text, and JSON text held in string members, recursively."""
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return _parse_nested(json.loads(v))
        except ValueError:
            return v
    if isinstance(v, dict):
        return {k: _parse_nested(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_parse_nested(x) for x in v]
    return v


def _norm(v, json_cols=False):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, str) and json_cols and v[:1] in "{[":
        return json.dumps(_parse_nested(v), sort_keys=True)
    return v


def rows_of_spark(df, json_cols=False):
    return [tuple(_norm(v, json_cols) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, json_cols=False):
    return [tuple(_norm(v, json_cols) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(a, b, ordered=False):
    if ordered:
        return a == b
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    return sorted(a, key=key) == sorted(b, key=key)
