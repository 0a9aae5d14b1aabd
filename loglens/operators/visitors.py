"""Saved visitor day sets: merging runs and bringing them up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISITOR = ["mid", "user_id"]


def merge_day_sets(days: DataFrame) -> DataFrame:
    """One day set per visitor from overlapping saved lines.

    Lines without a valid date are ignored.  ``source_lines`` counts the
    lines that contributed a date.  Days are unioned with ``flatten`` of the
    collected arrays; the union per visitor is bounded by the days covered.
    """
    useful = days.filter(F.size("active_dates") > 0)
    return useful.groupBy(*VISITOR).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("active_dates")))).alias("active_dates"),
        F.count(F.lit(1)).alias("source_lines"),
    )


def upsert_day_sets(stored: DataFrame, new_days: DataFrame) -> DataFrame:
    """Union stored and new day sets per visitor; ``is_new`` marks visitors without stored days.

    A full outer join on the visitor key; running it again with the same new
    days gives the same result, since the union is idempotent.
    """
    s = stored.select(*VISITOR, F.col("active_dates").alias("_stored"))
    n = new_days.select(*VISITOR, F.col("active_dates").alias("_new"))
    joined = s.join(n, VISITOR, "full_outer")
    merged = F.array_sort(F.array_union(F.coalesce("_stored", F.array()), F.coalesce("_new", F.array())))
    return joined.select(*VISITOR, merged.alias("active_dates"), F.col("_stored").isNull().alias("is_new"))
