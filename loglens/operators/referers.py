"""Referer counting and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import saved_table

# Number of sub-groups a group is split into before ranking it, so one hot
# group never sorts in a single task (see :func:`top_n_per_group`).
RANK_SALT_BUCKETS = 64


def referer_counts(df: DataFrame, col: str = "http_referer") -> DataFrame:
    """Rows per exact referer text: ``(http_referer, hits)``.

    No normalisation and no status filter; the empty text is a referer too.
    Partial aggregation absorbs hot referers before the shuffle.
    """
    return df.groupBy(F.col(col).alias("http_referer")).agg(F.count(F.lit(1)).alias("hits"))


def top_referers(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` referers with most hits, ties by referer in binary order.

    Planned as a two-phase ``TakeOrderedAndProject``: each task keeps its own
    top ``n`` and only those reach the final merge.
    """
    return counts.orderBy(F.desc("hits"), F.asc("http_referer")).limit(max(n, 0)).select("http_referer", "hits")


def top_referers_legacy(counts: DataFrame, n: int = 10) -> DataFrame:
    """The legacy ranking kept for compatibility with older reports.

    Counts are compared as decimal text (so 9 outranks 61) and each distinct
    count keeps only its smallest referer.
    """
    per_count = counts.groupBy("hits").agg(F.min("http_referer").alias("http_referer"))
    ranked = per_count.orderBy(F.desc(F.col("hits").cast("string")))
    return ranked.limit(max(n, 0)).select("http_referer", "hits")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    n: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = RANK_SALT_BUCKETS,
) -> DataFrame:
    """Exact top ``n`` rows of each group with a gapless rank 1, 2, 3, ...

    Ranking a group with one window would sort the whole group in one task,
    so the group is first split into ``salt_buckets`` sub-groups by a hash of
    ``salt_col``; each keeps its own top ``n`` and the final rank runs over at
    most ``salt_buckets * n`` rows per group.  ``order_cols`` must make the
    order total for the result to be deterministic.
    """
    if n <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    group_cols = list(group_cols)
    stage = df
    if salt_col is not None and salt_buckets > 1:
        salt = F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets))
        stage = stage.withColumn("_salt", salt)
        local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
        stage = stage.withColumn("_local_rank", F.row_number().over(local)).filter(F.col("_local_rank") <= n)
        stage = stage.drop("_salt", "_local_rank")
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = stage.withColumn(rank_col, F.row_number().over(final).cast("int"))
    return ranked.filter(F.col(rank_col) <= n)


def top_referer_report(clean: DataFrame, n: int = 10, legacy: bool = False) -> DataFrame:
    """Count referers of clean records and rank them: numeric, or the legacy text ranking."""
    counts = referer_counts(clean)
    return top_referers_legacy(counts, n) if legacy else top_referers(counts, n)


# A referer is rising if its change scores at least this much and its share at least doubled.
RISING_SCORE, RISING_FACTOR = 25, 2


def rising_referers(kept: DataFrame) -> DataFrame:
    """Since when each referer has another share of the traffic, and whether it is rising.

    For every day but the first, a likelihood-ratio test asks whether the
    referer's share is the same before that day and from it on.  The day with
    the highest score is the change.  Copies of a line delivered again count
    once.  One row per referer with its hits of each day, and the totals per
    day known to all, are enough to test every day without a join.
    """
    once = kept.filter(F.col("log_date").isNotNull()).select("path", "line_no", "log_date", "http_referer").distinct()
    daily = saved_table(once.groupBy("http_referer", "log_date").agg(F.count(F.lit(1)).alias("hits")), "daily-referers")
    totals = daily.groupBy("log_date").agg(F.sum("hits").alias("hits")).orderBy("log_date").collect()  # one row per day
    before, days = 0, []
    every = sum(row["hits"] for row in totals)
    for row in totals:
        if before:
            days.append((row["log_date"], before, every - before))
        before += row["hits"]
    if not days:
        return kept.sparkSession.createDataFrame([], RISING_SCHEMA)
    splits = F.array(*(F.struct(F.lit(d).alias("day"), F.lit(float(a)).alias("before"), F.lit(float(b)).alias("after")) for d, a, b in days))
    per_referer = daily.groupBy("http_referer").agg(F.collect_list(F.struct("log_date", "hits")).alias("hits"), F.sum("hits").cast("double").alias("all"))

    def term(seen: Column, expected: Column) -> Column:
        return F.when(seen == 0, 0.0).otherwise(seen * F.log(seen / expected))

    def test(split: Column) -> Column:
        earlier = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + F.when(h["log_date"] < split["day"], h["hits"]).otherwise(0)).cast("double")
        return F.transform(F.array(earlier), lambda a: F.struct(
            split["day"].alias("day"),
            (2 * (term(a, F.col("all") * split["before"] / every) + term(F.col("all") - a, F.col("all") * split["after"] / every))).alias("score"),
            (a / split["before"]).alias("share_before"), ((F.col("all") - a) / split["after"]).alias("share_after")))[0]

    tested = per_referer.select("http_referer", F.transform(splits, test).alias("tests"))
    best = tested.withColumn("greatest", F.array_max(F.transform("tests", lambda t: t["score"])))
    first = best.select("http_referer", F.filter("tests", lambda t: t["score"] >= F.col("greatest") - 0.000001)[0].alias("t"))
    rising = (F.col("t.score") >= RISING_SCORE) & (F.col("t.share_after") >= RISING_FACTOR * F.col("t.share_before"))
    return first.select("http_referer", F.col("t.day").alias("changed_on"), "t.score", "t.share_before", "t.share_after", rising.alias("rising"))


RISING_SCHEMA = "http_referer string, changed_on date, score double, share_before double, share_after double, rising boolean"
