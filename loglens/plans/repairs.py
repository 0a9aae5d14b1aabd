"""Saved referer counts checked against the raw log, and put right where they are wrong.

The repaired copy has one folder per day::

    <output>/referer_counts/yyyy-MM-dd/part-*    referer TAB hits
    <output>/referer_counts/unknown/part-*       lines of files without a day

A day whose saved counts differ from the log is counted anew; every other day
keeps its lines.  Each day is moved into place once all of it is written.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import storage
from loglens.operators.cleaning import kept_access_lines
from loglens.plans.jobs import write_text_by_day
from loglens.session import saved_table
from loglens.sources.lines import expand_inputs, read_lines
from loglens.sources.saved import parse_referer_counts
from loglens.sources.writers import tab_line

COUNTS_FOLDER = "referer_counts"


def counts_day(path: Column | str = "path") -> Column:
    """The day of a saved count file: the ``yyyy-MM-dd`` folder after ``referer_counts/``, or NULL."""
    return F.try_to_date(F.regexp_extract(path, COUNTS_FOLDER + r"/([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)", 1), "yyyy-MM-dd")


def logged_counts(kept: DataFrame) -> DataFrame:
    """Hits per day and referer of usable raw lines; copies of a file position count once."""
    once = kept.filter(F.col("log_date").isNotNull()).select("path", "line_no", "log_date", "http_referer").distinct()
    return once.groupBy("log_date", "http_referer").agg(F.count(F.lit(1)).alias("hits"))


def count_differences(logged: DataFrame, saved: DataFrame) -> DataFrame:
    """``(log_date, http_referer, saved_hits, logged_hits)`` where the two tables of hits disagree.

    Days without logged hits are not compared.  A side that lacks the referer
    that day has NULL.  Both sides are stacked and added up per referer, so
    they shuffle once and hot referers are summed up before.
    """
    none = F.lit(None).cast("bigint")
    known = saved.filter(F.col("hits").isNotNull()).join(logged.select("log_date").distinct(), "log_date", "left_semi")
    stacked = known.select("log_date", "http_referer", F.col("hits").alias("saved_hits"), none.alias("logged_hits")).unionByName(
        logged.select("log_date", "http_referer", none.alias("saved_hits"), F.col("hits").alias("logged_hits"))
    )
    sums = stacked.groupBy("log_date", "http_referer").agg(*(F.sum(c).alias(c) for c in ("saved_hits", "logged_hits")))
    return sums.filter(~F.col("saved_hits").eqNullSafe(F.col("logged_hits")))


def repair_referer_counts_job(
    spark: SparkSession, raw_inputs: str | Iterable[str], count_inputs: str | Iterable[str], output: str,
    fmt: str = "parquet", counts_fmt: str = "parquet",
) -> DataFrame:
    """Write a repaired copy of the saved counts to ``output`` and return what was wrong.

    Run on the copy (``counts_fmt="text"``), the job finds nothing.
    """
    raw_paths, count_paths = expand_inputs(raw_inputs), expand_inputs(count_inputs)
    storage.refuse_output_over_inputs(spark, output, raw_paths + count_paths)
    lines = read_lines(spark, count_paths, counts_fmt).withColumn("log_date", counts_day())
    saved = parse_referer_counts(lines).withColumn("log_date", counts_day())
    logged = saved_table(logged_counts(kept_access_lines(read_lines(spark, raw_paths, fmt))), "logged-referers")
    wrong = saved_table(count_differences(logged, saved), "referer-differences")

    days = wrong.select("log_date").distinct()
    unchanged = lines.join(days, "log_date", "left_anti").select("log_date", "path", "line_no", "line")
    again = logged.join(days, "log_date", "left_semi").select(
        "log_date", F.lit("").alias("path"), F.lit(0).cast("bigint").alias("line_no"), tab_line(["http_referer", "hits"]).alias("line")
    )
    day_path = lambda root, day: os.path.join(root, COUNTS_FOLDER, day)
    write_text_by_day(spark, unchanged.unionByName(again), output, day_path=day_path, order_by=["path", "line_no", "line"])
    return wrong
