"""Cleaning: raw access lines to typed clean records.

The job is map-only on the log side: split, drop short lines, look up the
location of the exact ip text (a broadcast hash join when the location table
is small enough, see :mod:`loglens.operators.joins`), parse numbers, cut the
request target and classify the user agent.  No step shuffles the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import request_target, strict_int
from loglens.functions.useragent import browser_struct, platform_struct
from loglens.operators.joins import DEFAULT_BROADCAST_ROWS
from loglens.schemas import CLEAN_FIELDS
from loglens.sources.access import parse_usable_access, with_path_date

# Placeholder written for a request that is not ``METHOD target PROTOCOL``.
NO_REQUEST = " "


def kept_access_lines(lines: DataFrame, strict_day: bool = False) -> DataFrame:
    """Raw access rows with at least ten fields, their day taken from the path."""
    return with_path_date(parse_usable_access(lines), strict=strict_day)


def coerce_numeric_fields(df: DataFrame) -> DataFrame:
    """Parse login type, status and time; defaults 0, -1 and -1; rows are kept."""
    return (
        df.withColumn("login_type", F.coalesce(strict_int("login_type", "int"), F.lit(0)))
        .withColumn("status", F.coalesce(strict_int("status", "int"), F.lit(-1)))
        .withColumn("timestamp_ms", F.coalesce(strict_int("time", "bigint"), F.lit(-1).cast("bigint")))
    )


def extract_request_target(df: DataFrame) -> DataFrame:
    """Add ``http_request``: the target of ``METHOD target PROTOCOL`` or one space."""
    return df.withColumn("http_request", request_target("request"))


def classify_platform(df: DataFrame, col: str = "user_agent") -> DataFrame:
    """Add ``platform_type``, ``platform_series`` and ``platform_version``."""
    return df.withColumn("_platform", platform_struct(col)).select("*", "_platform.*").drop("_platform")


def classify_browser(df: DataFrame, col: str = "user_agent") -> DataFrame:
    """Add ``browser_type`` and ``browser_version`` (only for recognised platforms)."""
    return df.withColumn("_browser", browser_struct(col)).select("*", "_browser.*").drop("_browser")


def enrich_geo(
    df: DataFrame,
    geo: DataFrame,
    ip_col: str = "ip",
    geo_rows_bound: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left join on the exact ip text; a miss keeps the row with NULL place.

    ``geo`` must be unique on ``ip`` so rows are never multiplied.  It is
    broadcast only when its size is bounded: by ``geo_rows_bound`` when the
    caller knows one (such as the number of location lines), else by a
    count; otherwise both sides shuffle and adaptive execution splits hot
    addresses.  Callers that join the same table many times lower
    ``max_broadcast_rows``, as every join sends it anew.
    """
    lookup = geo.select(F.col("ip").alias(ip_col), "province", "city")
    if geo_rows_bound is not None and geo_rows_bound <= max_broadcast_rows:
        lookup = F.broadcast(lookup)
    else:
        few = lookup.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
        lookup = F.broadcast(lookup) if few else lookup.hint("merge")
    return df.join(lookup, ip_col, "left")


def project_clean_record(df: DataFrame) -> DataFrame:
    """Select the clean record columns in file order, with path, line and day."""
    keep = [c for c in ("path", "line_no", "log_date") if c in df.columns]
    return df.select(*keep, *CLEAN_FIELDS)


def clean_records(
    kept: DataFrame, geo: DataFrame | None, geo_rows_bound: int | None = None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Clean kept raw rows; ``geo`` None leaves province and city to the caller."""
    df = kept
    if geo is not None:
        df = enrich_geo(df, geo, geo_rows_bound=geo_rows_bound, max_broadcast_rows=max_broadcast_rows)
    df = coerce_numeric_fields(extract_request_target(df))
    df = classify_browser(df)
    return project_clean_record(df)


def clean_access_logs(lines: DataFrame, geo: DataFrame) -> DataFrame:
    """Raw access lines to clean records, one per line of at least ten fields.

    Repeated lines are kept; the day comes from the file's folder.
    """
    return clean_records(kept_access_lines(lines), geo)
