"""Resumable day-by-day cleaning of a range of log days.

Each day is cleaned by its own distributed job into a fresh attempt folder;
the day is published only afterwards, by creating the marker
``<output>/_done/<yyyy-MM-dd>`` that names the attempt.  Readers follow the
markers, so a stopped run never exposes a partly written day, a restart
skips published days and redoes the others from scratch, and no row is
published twice.  Abandoned attempt folders are never read.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import storage
from loglens.functions.text import path_day
from loglens.operators import cleaning
from loglens.operators.joins import DEFAULT_BROADCAST_ROWS
from loglens.session import checkpoint_root
from loglens.sources.geo import geo_table
from loglens.sources.lines import expand_inputs, read_lines

DONE = "_done"
DAYS = "days"


def published_days(spark: SparkSession, output: str) -> dict[str, str]:
    """Published day -> attempt folder."""
    done_dir = os.path.join(output, DONE)
    out = {}
    for name in storage.list_names(spark, done_dir):
        if name.startswith("."):
            continue
        folder = storage.read_small_text(spark, os.path.join(done_dir, name))
        out[name] = os.path.join(output, DAYS, name, folder.strip())
    return out


def read_backfill(spark: SparkSession, output: str) -> DataFrame | None:
    """The published clean records of a backfill output (None when nothing is published)."""
    folders = list(published_days(spark, output).values())
    return spark.read.parquet(*folders) if folders else None


def paths_by_day(lines: DataFrame) -> dict[dt.date, tuple[str, str]]:
    """The first and last log file path of each day: one row per day, however many files there are."""
    days = lines.groupBy(path_day("path").alias("day")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    return {row["day"]: (row["first"], row["last"]) for row in days.filter("day IS NOT NULL").collect()}


def backfill_clean(
    spark: SparkSession,
    raw_inputs: str | Iterable[str],
    geo_inputs: str | Iterable[str],
    output: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    fmt: str = "parquet",
    after_day: Callable[[dt.date], None] | None = None,
    geo_fmt: str | None = None,
    parallel_days: int = 4,
) -> DataFrame | None:
    """Clean the days from ``first_day`` to ``last_day`` one at a time, resumably.

    Each day reads the range of paths its files lie in, which Parquet applies
    to row-group statistics of line tables, and of these its own files.  ``after_day`` is called after each day
    is published (for progress reporting; raising from it stops the run like
    a crash would).  ``geo_fmt`` is the format of the location files when it
    differs from the logs'; ``parallel_days`` days are cleaned at once.
    """
    raw_paths = expand_inputs(raw_inputs)
    storage.refuse_output_over_inputs(spark, output, raw_paths + expand_inputs(geo_inputs))
    lines = read_lines(spark, raw_paths, fmt)
    checkpoint_root(spark)
    geo = geo_table(read_lines(spark, geo_inputs, geo_fmt or fmt)).checkpoint(eager=True)
    done = published_days(spark, output)
    by_day = paths_by_day(lines)
    todo = [
        day
        for day in sorted(by_day)
        if (first_day is None or day >= first_day) and (last_day is None or day <= last_day) and day.isoformat() not in done
    ]

    # Each day's job sends the location table anew, so the days share the limit on what is sent.
    geo_rows = DEFAULT_BROADCAST_ROWS // max(1, len(todo))

    def clean_day(day: dt.date) -> dt.date:
        key = day.isoformat()
        folder = f"attempt-{uuid.uuid4().hex[:12]}"
        day_lines = lines.filter(F.col("path").between(*by_day[day]) & (path_day("path") == day))
        clean = cleaning.clean_records(cleaning.kept_access_lines(day_lines, strict_day=True), geo, max_broadcast_rows=geo_rows)
        clean.write.parquet(os.path.join(output, DAYS, key, folder))
        storage.write_marker(spark, os.path.join(output, DONE, key), folder)
        return day

    # Days are independent and each is published on its own, so a few run
    # at once as concurrent Spark jobs; a failure stops the run after the
    # days in flight, each of which is either published whole or not at all.
    if parallel_days <= 1:
        for day in todo:
            clean_day(day)
            if after_day is not None:
                after_day(day)
        return read_backfill(spark, output)
    with ThreadPoolExecutor(max_workers=parallel_days) as pool:
        pending = [pool.submit(clean_day, day) for day in todo]
        try:
            for fut in as_completed(pending):
                day = fut.result()
                if after_day is not None:
                    after_day(day)
        except BaseException:
            for fut in pending:
                fut.cancel()
            raise
    return read_backfill(spark, output)
