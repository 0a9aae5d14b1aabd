"""Helpers to compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

LINE_TABLES = [
    "access_log",
    "clean_log",
    "geo_lines",
    "ip_ranges",
    "visitor_day_lines",
    "referer_count_lines",
    "action_log",
    "device_labels",
]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LINE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def diff(spark_rows, duck_rows, digits: int = 9):
    a = normalise(spark_rows, digits)
    b = normalise(duck_rows, digits)
    return a - b, b - a
