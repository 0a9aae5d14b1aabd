"""Versioned state tables: visitor day sets and the exact-IP location table.

A state table lives in a folder of immutable versions::

    <root>/v=000001-<id>/part-*.parquet
    <root>/_commits/000001        (names the version folder)

A run reads the latest committed version, writes the new state to a fresh
folder and commits it by creating the next marker.  Readers only follow
markers, so a failed run leaves the previous state in force, and a new state
replaces the old one in one step.  Old versions are kept for audit and
rollback.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens import storage
from loglens.functions.text import folder_date
from loglens.operators.bitmaps import day_bitmaps, merge_bitmaps
from loglens.operators.retention import visitor_days
from loglens.operators.visitors import merge_day_sets, upsert_day_sets
from loglens.session import saved_table
from loglens.sources.access import parse_clean_access
from loglens.sources.geo import parse_geo_lines
from loglens.sources.lines import expand_inputs, read_lines
from loglens.sources.saved import parse_visitor_days

COMMITS = "_commits"

BASE_MARKER = "/geo/base/"
UPDATE_MARKER = "/geo/updates/"


def latest_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the latest committed version (0, None when empty)."""
    commits = [n for n in storage.list_names(spark, os.path.join(root, COMMITS)) if n.isdigit()]
    if not commits:
        return 0, None
    last = max(commits, key=int)
    folder = storage.read_small_text(spark, os.path.join(root, COMMITS, last))
    return int(last), os.path.join(root, folder.strip())


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    _, folder = latest_version(spark, root)
    return spark.read.parquet(folder) if folder else None


def commit_state(spark: SparkSession, df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the state in ``root`` and commit it."""
    version, _ = latest_version(spark, root)
    nxt = version + 1
    folder = f"v={nxt:06d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(os.path.join(root, folder))
    storage.write_marker(spark, os.path.join(root, COMMITS, f"{nxt:06d}"), folder)
    return nxt


# ---------------------------------------------------------------- visitor day sets


def upsert_visitor_days_job(
    spark: SparkSession, state_root: str, clean_inputs: str | Iterable[str], fmt: str = "parquet"
) -> DataFrame:
    """Extend the stored visitor day sets with newly cleaned log files.

    Returns every visitor with its merged days and whether it is new.  The
    merged sets become the next committed version; rerunning with the same
    files leaves the sets unchanged.
    """
    new_days = visitor_days(parse_clean_access(read_lines(spark, expand_inputs(clean_inputs), fmt)))
    stored = read_state(spark, state_root)
    if stored is None:
        stored = new_days.limit(0)
    merged = upsert_day_sets(stored.select("mid", "user_id", "active_dates"), new_days)
    commit_state(spark, merged.select("mid", "user_id", "active_dates"), state_root)
    committed = read_state(spark, state_root)
    old_keys = stored.select("mid", "user_id", F.lit(False).alias("is_new"))
    return committed.join(old_keys, ["mid", "user_id"], "left").select(
        "mid", "user_id", "active_dates", F.coalesce("is_new", F.lit(True)).alias("is_new")
    )


def seed_visitor_days(spark: SparkSession, state_root: str, day_inputs: str | Iterable[str], fmt: str = "text") -> int:
    """Start a visitor day-set state from saved day-set files (runs merged)."""
    merged = merge_day_sets(parse_visitor_days(read_lines(spark, expand_inputs(day_inputs), fmt)))
    return commit_state(spark, merged.select("mid", "user_id", "active_dates"), state_root)


def update_day_bitmaps(spark: SparkSession, state_root: str, kept: DataFrame) -> DataFrame:
    """Add the visitors and days of a log to the stored day bitmaps; adding them again changes nothing."""
    fresh, stored = day_bitmaps(kept), read_state(spark, state_root)
    commit_state(spark, fresh if stored is None else merge_bitmaps(stored, fresh), state_root)
    return read_state(spark, state_root)


# ---------------------------------------------------------------- exact-IP location table


def location_lines(lines: DataFrame) -> DataFrame:
    """Valid location lines tagged as base or update, with their ordering key."""
    geo = parse_geo_lines(lines)
    is_base = F.col("path").contains(BASE_MARKER)
    is_update = F.col("path").contains(UPDATE_MARKER)
    return geo.filter(is_base | is_update).select(
        "ip",
        "province",
        "city",
        F.when(is_update, folder_date("path")).alias("file_date"),
        F.when(is_base, F.lit(0)).otherwise(F.lit(1)).alias("stage"),
        "path",
        "line_no",
    )


def apply_geo_updates(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply update lines, in date, path and line order, to a location state.

    ``state`` is ``(ip, province, city, updated_on)``; each state row is the
    starting value of its ip.  An update line inserts a new ip or replaces a
    known ip's place.  ``updated_on`` becomes the date of the last update
    line that changed the place (or inserted the ip); otherwise it is kept.
    The ordering runs per ip over its own update lines, so no group grows
    beyond the number of updates of one address.  Applying the same update
    file twice gives the same state.
    """
    start = state.select(
        "ip",
        "province",
        "city",
        F.col("updated_on").alias("file_date"),
        F.lit(0).alias("stage"),
        F.lit("").alias("path"),
        F.lit(0).cast("bigint").alias("line_no"),
        F.lit(True).alias("from_state"),
    )
    upd = updates.select(
        "ip", "province", "city", "file_date", "stage", "path", "line_no", F.lit(False).alias("from_state")
    )
    events = start.unionByName(upd)
    order = Window.partitionBy("ip").orderBy("stage", "file_date", "path", "line_no")
    prev = F.lag(F.struct("province", "city")).over(order)
    events = events.withColumn("changed", prev.isNull() | (prev != F.struct("province", "city")))
    key = F.struct("stage", "file_date", "path", "line_no")
    change_date = F.when(~F.col("from_state") & F.col("changed"), F.col("file_date"))
    per_ip = events.groupBy("ip").agg(
        F.max_by(F.struct("province", "city"), key).alias("last"),
        F.max(change_date).alias("changed_on"),
        F.max(F.when(F.col("from_state"), F.col("file_date"))).alias("state_date"),
    )
    return per_ip.select(
        "ip", "last.province", "last.city", F.coalesce("changed_on", "state_date").alias("updated_on")
    )


def merge_geo_updates(lines: DataFrame) -> DataFrame:
    """The location table after applying every update file to the base files.

    Base lines give the starting place (last line per ip wins, no date);
    update files then apply in date, path and line order.
    """
    return merged_places(location_lines(lines))


def merged_places(events: DataFrame) -> DataFrame:
    base_last = (
        events.filter(F.col("stage") == 0)
        .groupBy("ip")
        .agg(F.max_by(F.struct("province", "city"), F.struct("path", "line_no")).alias("w"))
        .select("ip", "w.province", "w.city", F.lit(None).cast("date").alias("updated_on"))
    )
    return apply_geo_updates(base_last, events.filter(F.col("stage") == 1))


def geo_updates_job(
    spark: SparkSession, state_root: str, geo_inputs: str | Iterable[str], fmt: str = "parquet"
) -> DataFrame:
    """Apply location files to the stored exact-IP table and commit the result.

    The lines applied so far are kept beside the table.  Addresses named by a
    new file are computed anew from all their lines in date order, so a file
    that arrives late never overrules a newer one.  Files already applied are
    known by their path and skipped.
    """
    table_root, applied_root = os.path.join(state_root, "table"), os.path.join(state_root, "applied")
    events = location_lines(read_lines(spark, expand_inputs(geo_inputs), fmt))
    stored, applied = read_state(spark, table_root), read_state(spark, applied_root)
    if stored is None or applied is None:
        commit_state(spark, events, applied_root)
        commit_state(spark, merged_places(read_state(spark, applied_root)), table_root)
        return read_state(spark, table_root)
    new = saved_table(events.join(applied.select("path").distinct(), "path", "left_anti"), "new-geo-lines")
    touched = new.select("ip").distinct()
    again = merged_places(applied.join(touched, "ip", "left_semi").unionByName(new))
    # The table goes first: if the run stops before the lines are recorded,
    # the next one finds the same new files and computes the same places.
    commit_state(spark, stored.join(touched, "ip", "left_anti").unionByName(again), table_root)
    commit_state(spark, applied.unionByName(new), applied_root)
    return read_state(spark, table_root)
