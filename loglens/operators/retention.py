"""Visitor activity and retention.

A *visitor* is the pair ``(mid, user_id)`` as exact text: one account on two
devices is two visitors, and so is one device with two accounts.

Most reports start from :func:`visitor_days`, one row per visitor with the
sorted array of its distinct active days.  The array is bounded by the
number of days in the input, and ``collect_set`` aggregates partially, so a
very active device (a monitoring probe sending a tenth of all lines) costs
one small set per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import safe_ratio
from loglens.session import saved_table

VISITOR = ["mid", "user_id"]


def visitor_days(df: DataFrame, day_col: str = "log_date") -> DataFrame:
    """``(mid, user_id, active_dates)`` with the distinct days ascending."""
    return (
        df.filter(F.col(day_col).isNotNull())
        .groupBy(*VISITOR)
        .agg(F.array_sort(F.collect_set(day_col)).alias("active_dates"))
    )


def visitor_day_pairs(days: DataFrame) -> DataFrame:
    """One row per visitor and active day: ``(mid, user_id, log_date)``."""
    return days.select(*VISITOR, F.explode("active_dates").alias("log_date"))


def daily_active_visitors(df: DataFrame, day_col: str = "log_date") -> DataFrame:
    """Exact distinct visitors per day: ``(log_date, visitors)``.

    Planned as a distinct on ``(day, mid, user_id)`` followed by a count per
    day, both with partial aggregation.
    """
    distinct_pairs = df.select(F.col(day_col).alias("log_date"), *VISITOR).filter(F.col("log_date").isNotNull())
    return distinct_pairs.distinct().groupBy("log_date").agg(F.count(F.lit(1)).alias("visitors"))


def daily_visitors_from_days(days: DataFrame) -> DataFrame:
    """Distinct visitors per day from visitor day sets."""
    return visitor_day_pairs(days).groupBy("log_date").agg(F.count(F.lit(1)).alias("visitors"))


def retention_report(days: DataFrame) -> DataFrame:
    """Day rows ``yyyy-MM-dd`` and pair rows ``d1_d2`` in one ``(period, visitors)`` table.

    One pass: every visitor emits a key per active day plus, when it has
    exactly two days, the pair key; the keys are then counted.
    """
    day_keys = F.transform("active_dates", lambda d: F.date_format(d, "yyyy-MM-dd"))
    pair_key = F.concat_ws(
        "_",
        F.date_format(F.array_min("active_dates"), "yyyy-MM-dd"),
        F.date_format(F.array_max("active_dates"), "yyyy-MM-dd"),
    )
    keys = F.when(F.size("active_dates") == 2, F.concat(day_keys, F.array(pair_key))).otherwise(day_keys)
    return days.select(F.explode(keys).alias("period")).groupBy("period").agg(F.count(F.lit(1)).alias("visitors"))


def retained_visitors(days: DataFrame) -> DataFrame:
    """Visitors seen on exactly two days, per pair of days: ``(first_date, second_date, visitors)``."""
    pair = days.filter(F.size("active_dates") == 2).select(
        F.array_min("active_dates").alias("first_date"), F.array_max("active_dates").alias("second_date"))
    return pair.groupBy("first_date", "second_date").agg(F.count(F.lit(1)).alias("visitors"))


def weekly_growth(days: DataFrame) -> DataFrame:
    """Per week from Monday, how many visitors are new, stayed, came back after a pause or were lost.

    ``days`` holds day sets; a visitor may have several.  Every visitor counts
    in each week it is active in and, unless it stays, as lost in the next.
    Weeks without any visitor are listed too, up to the last one with some.
    """
    active = visitor_day_pairs(days).select(*VISITOR, F.trunc("log_date", "week").alias("week"))
    weeks = active.groupBy(*VISITOR).agg(F.collect_set("week").alias("weeks"))
    first = F.array_min("weeks")
    seen = weeks.select("weeks", first.alias("first"), F.explode("weeks").alias("week"))
    has = lambda shift: F.array_contains("weeks", F.date_add("week", shift))
    kind = F.when(F.col("week") == F.col("first"), "new").when(has(-7), "stayed").otherwise("back")
    present = seen.select(F.col("week").alias("week_start"), kind.alias("kind"))
    lost = seen.filter(~has(7)).select(F.date_add("week", 7).alias("week_start"), F.lit("lost").alias("kind"))
    counts = present.unionByName(lost).groupBy("week_start").pivot("kind", ["new", "stayed", "back", "lost"]).count()
    counts = saved_table(counts, "visitor-weeks")
    busy = F.coalesce("new", F.lit(0)) + F.coalesce("stayed", F.lit(0)) + F.coalesce("back", F.lit(0))
    span = counts.filter(busy > 0).agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).filter("first IS NOT NULL")
    every = span.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    none = F.lit(0).cast("bigint")
    return every.join(counts, "week_start", "left").select(
        "week_start", busy.cast("bigint").alias("visitors"), F.coalesce("new", none).alias("new_visitors"), F.coalesce("stayed", none).alias("stayed"),
        F.coalesce("back", none).alias("came_back"), F.coalesce("lost", none).alias("lost"))


def n_day_later_retention(days: DataFrame, k: int = 1, last_day: F.Column | None = None) -> DataFrame:
    """For each day: visitors, those also active ``k`` days later, and the rate.

    With ``last_day`` given, only days ``d`` with ``d + k <= last_day`` are
    reported.  The later day is looked up in the visitor's own day array, so
    no join is needed.
    """
    per_day = days.select(
        F.explode("active_dates").alias("log_date"),
        "active_dates",
    ).select(
        "log_date",
        F.array_contains("active_dates", F.date_add("log_date", k)).alias("came_back"),
    )
    if last_day is not None:
        per_day = per_day.filter(F.date_add("log_date", k) <= last_day)
    agg = per_day.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if("came_back").alias("retained"),
    )
    return agg.select("log_date", "visitors", "retained", safe_ratio("retained", "visitors").alias("retention_rate"))


def next_day_retention(days: DataFrame) -> DataFrame:
    """Visitors per day, how many return the next calendar day, and the rate."""
    return n_day_later_retention(days, 1)


def two_day_retention(days: DataFrame, day1: dt.date | None = None, day2: dt.date | None = None) -> DataFrame:
    """Visitors on each of two days and visitors seen on both, in one row.

    ``days`` holds each visitor's day set; without ``day1`` or ``day2`` its
    earliest day and the next one with any visitor are taken.
    """
    if day1 is None or day2 is None:
        first = [row["day"] for row in days.select(F.explode("active_dates").alias("day")).distinct().orderBy("day").limit(2).collect()]
        day1 = day1 or (first[0] if first else None)
        day2 = day2 or (first[1] if len(first) > 1 else None)
    d1, d2 = F.lit(day1).cast("date"), F.lit(day2).cast("date")
    on1, on2 = F.array_contains("active_dates", d1), F.array_contains("active_dates", d2)
    totals = days.agg(F.count_if(on1).alias("visitors_day1"), F.count_if(on2).alias("visitors_day2"), F.count_if(on1 & on2).alias("both"))
    return totals.select(
        d1.alias("day1"), d2.alias("day2"), "visitors_day1", "visitors_day2", "both",
        safe_ratio("both", "visitors_day1").alias("retention_rate"),
    )


def cohort_matrix(days: DataFrame) -> DataFrame:
    """Visitors by first active day, counted on each later day offset.

    The aggregated result has at most (days x days) rows, so the window that
    attaches each cohort's size runs over a bounded table.
    """
    pairs = days.select(
        F.array_min("active_dates").alias("cohort_date"),
        F.explode("active_dates").alias("log_date"),
    )
    counts = pairs.groupBy("cohort_date", F.datediff("log_date", "cohort_date").cast("int").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("active_visitors")
    )
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active_visitors"))).over(Window.partitionBy("cohort_date"))
    with_size = counts.withColumn("cohort_size", size)
    return with_size.select(
        "cohort_date",
        "day_offset",
        "active_visitors",
        "cohort_size",
        safe_ratio("active_visitors", "cohort_size").alias("active_rate"),
    )


def new_vs_returning(days: DataFrame) -> DataFrame:
    """Per day: visitors, first-time visitors, and returning ones."""
    pairs = days.select(F.array_min("active_dates").alias("first_date"), F.explode("active_dates").alias("log_date"))
    agg = pairs.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("log_date") == F.col("first_date")).alias("new_visitors"),
    )
    return agg.withColumn("returning_visitors", F.col("visitors") - F.col("new_visitors"))


def activity_histogram(days: DataFrame) -> DataFrame:
    """Visitors by number of active days: ``(active_days, visitors)``."""
    return days.groupBy(F.size("active_dates").cast("int").alias("active_days")).agg(
        F.count(F.lit(1)).alias("visitors")
    )


def rolling_active_visitors(days: DataFrame, window_days: int = 7) -> DataFrame:
    """Per day with data: daily visitors and distinct visitors of the last ``window_days`` days.

    Each visitor lists the days its activity covers (every active day and
    the ``window_days - 1`` days after it), so the distinct count per day is
    a plain count; the list is bounded by ``window_days`` times the days in
    the input.
    """
    covered = F.array_distinct(
        F.flatten(F.transform("active_dates", lambda d: F.sequence(d, F.date_add(d, window_days - 1))))
    )
    rolling = days.select(F.explode(covered).alias("log_date")).groupBy("log_date").agg(
        F.count(F.lit(1)).alias(f"visitors_{window_days}d")
    )
    daily = daily_visitors_from_days(days).withColumnRenamed("visitors", "daily_visitors")
    return daily.join(rolling, "log_date", "left").select("log_date", "daily_visitors", f"visitors_{window_days}d")


def lapsed_visitors(kept: DataFrame, quiet_days: int = 7) -> DataFrame:
    """Visitors with no activity in the last ``quiet_days`` days of the input.

    The log is read once, into one saved row per visitor, which also gives the
    last day.
    """
    per_visitor = saved_table(
        kept.filter(F.col("log_date").isNotNull()).groupBy(*VISITOR).agg(
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
            F.count_distinct("log_date").cast("int").alias("active_days"),
            F.count(F.lit(1)).alias("hits"),
        ),
        "visitor-activity",
    )
    last_day = per_visitor.select(F.max("last_date")).scalar()
    return per_visitor.filter(F.col("last_date") <= F.date_sub(last_day, quiet_days))


def account_days(kept: DataFrame, day_col: str = "log_date") -> DataFrame:
    """Day sets keyed by logged account (user id other than ``0``), whatever the device."""
    accounts = kept.filter(F.col("user_id") != "0").filter(F.col(day_col).isNotNull())
    return accounts.groupBy("user_id").agg(F.array_sort(F.collect_set(day_col)).alias("active_dates"))


def next_day_retention_by_app(kept: DataFrame) -> DataFrame:
    """Next-day retention per day and the app used that day.

    A visitor counts for every app it used on ``d``; it is retained when it
    has any line, in any app, on ``d + 1``.  One aggregation gathers the days
    and apps of a visitor, at most days times apps.
    """
    used = kept.filter(F.col("log_date").isNotNull()).groupBy(*VISITOR).agg(F.collect_set(F.struct("log_date", "app_id")).alias("used"))
    flagged = used.select(F.explode("used").alias("u"), F.col("used.log_date").alias("active_dates")).select(
        "u.log_date", "u.app_id", F.array_contains("active_dates", F.date_add("u.log_date", 1)).alias("came_back")
    )
    agg = flagged.groupBy("log_date", "app_id").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if("came_back").alias("retained")
    )
    return agg.select(
        "log_date", "app_id", "visitors", "retained", safe_ratio("retained", "visitors").alias("retention_rate")
    )


def retention_job_report(clean: DataFrame) -> DataFrame:
    """Visitor day sets of clean records turned into the day and day-pair report."""
    return retention_report(visitor_days(clean))
