"""Visitors that days have in common, estimated from one small sketch per day.

A theta sketch keeps the smallest hashes of a day's visitors.  Its size is
bounded whatever the traffic, and two sketches give the number of visitors on
both days or on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hashes kept per sketch, as a power of two.  The standard error is one in 2^8
# of the visitors on either day: 0.4%.
SKETCH_LG = 16


def visitor_sketches(kept: DataFrame, lg: int = SKETCH_LG) -> DataFrame:
    """One sketch of the visitors of each log day: ``(log_date, sketch)``."""
    visitor = F.concat_ws("\t", "mid", "user_id")  # fields hold no tabs
    return kept.filter(F.col("log_date").isNotNull()).groupBy("log_date").agg(F.theta_sketch_agg(visitor, lg).alias("sketch"))


def save_visitor_sketches(kept: DataFrame, folder: str) -> None:
    """Save the sketches of the days in ``kept``, each in its own partition; other days are not touched."""
    sketches = visitor_sketches(kept)
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(folder)


def visitor_overlap(spark: SparkSession, folder: str, lg: int = SKETCH_LG) -> DataFrame:
    """Estimated visitors on both and on either of any two saved days."""
    saved = spark.read.schema("sketch binary, log_date date").parquet(folder)
    days = sorted(row["log_date"] for row in saved.select("log_date").distinct().collect())
    # Every day names the later ones, so that sketches meet by an equi-join.
    later = F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda day: day > F.col("log_date"))
    first = saved.select(F.col("log_date").alias("first_date"), F.col("sketch").alias("first_sketch"), F.explode(later).alias("log_date"))
    return first.join(saved, "log_date").select(
        "first_date", F.col("log_date").alias("second_date"),
        F.theta_sketch_estimate(F.theta_intersection("first_sketch", "sketch")).cast("double").alias("both_estimate"),
        F.theta_sketch_estimate(F.theta_union("first_sketch", "sketch", lg)).cast("double").alias("either_estimate"),
    )
