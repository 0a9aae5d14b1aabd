"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed
  register array per group, merged exactly, so the estimate does not depend
  on how the input is split.
* Quantiles use ``percentile_approx``, which returns a value of the data
  whose rank is within ``1 / accuracy`` of the requested one.
* Heavy hitters use ``approx_top_k``, a sketch of fixed size per task that is
  merged, so no long tail of rare values is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import address_part

# Relative standard deviation of the HyperLogLog++ estimates (1%; a 5%
# error bound is five standard deviations away).
DISTINCT_RSD = 0.01

# Accuracy of percentile_approx: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10000

# Items a heavy-hitter sketch keeps: counts are at most 1/10,000 of the lines off.
TRACKED_ITEMS = 10_000


def approx_daily_visitors(kept: DataFrame) -> DataFrame:
    """Estimated distinct visitors ``(mid, user_id)`` per log day."""
    return kept.groupBy("log_date").agg(
        F.approx_count_distinct(F.struct("mid", "user_id"), DISTINCT_RSD).cast("double").alias("visitors_estimate")
    )


def approx_daily_addresses(kept: DataFrame) -> DataFrame:
    """Estimated distinct client addresses (port removed) per log day."""
    return kept.groupBy("log_date").agg(
        F.approx_count_distinct(address_part("ip"), DISTINCT_RSD).cast("double").alias("addresses_estimate")
    )


def visitor_hits_quantiles(kept: DataFrame) -> DataFrame:
    """Per day: exact visitors and approximate p50, p90, p99 of hits per visitor."""
    per_visitor = kept.groupBy("log_date", "mid", "user_id").agg(F.count(F.lit(1)).alias("hits"))
    q = F.percentile_approx("hits", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = per_visitor.groupBy("log_date").agg(F.count(F.lit(1)).alias("visitors"), q.alias("q"))
    return agg.select(
        "log_date",
        "visitors",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_heavy_referers(kept: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Referers carrying at least ``min_share`` of all kept lines, with their estimated hits.

    One pass: a frequent-items sketch per task, merged.  A referer's estimate
    is at most the lines divided by the sketch's size too high.
    """
    top = F.expr(f"approx_top_k(http_referer, {int(1 / min_share) + 1}, {TRACKED_ITEMS})")
    found = kept.agg(top.alias("top"), F.count(F.lit(1)).alias("total")).select("total", F.explode("top").alias("t"))
    heavy = found.filter(F.col("t.count") >= min_share * F.col("total"))
    return heavy.select(F.col("t.item").alias("http_referer"), F.col("t.count").cast("double").alias("hits_estimate"))
