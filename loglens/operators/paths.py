"""Click paths that many visits share, found length by length.

A path can only be frequent if the paths without its first and without its
last page are.  So the frequent paths of one length, by the places where they
begin, give those of the next: two that begin one after the other make a
longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.joins import broadcast_if_small
from loglens.operators.visits import VISIT_GAP_MS, visit_lines
from loglens.session import saved_table


def frequent_page_paths(clean: DataFrame, k: int = 1000, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Paths of two or more pages that at least one in ``k`` visits holds, two at least: ``(pages, visits)``.

    A page is the request target before its first ``?``.  Takes one pass per
    length up to the longest frequent path, each over the places where the
    last one found something.
    """
    pages = clean.withColumn("http_request", F.substring_index("http_request", "?", 1))
    # The digests are what takes most room in the tables below: bytes take half that of their digits.
    visit = F.unhex("visit").alias("visit")
    lines = saved_table(visit_lines(pages, gap_ms).select(visit, "place", F.col("http_request").alias("page")), "visit-pages")
    enough = max(2, -(-lines.filter("place = 1").count() // k))

    def frequent(places: DataFrame, *key: str) -> DataFrame:
        held = places.select("visit", *key).distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("visits"))
        return held.filter(F.col("visits") >= enough)

    single = frequent(lines, "page").select("page", F.array("page").alias("pages"))
    known = saved_table(single.withColumn("id", F.monotonically_increasing_id()), "frequent-pages")
    at = saved_table(lines.join(broadcast_if_small(known.select("page", "id")), "page").select("visit", "place", "id"), "path-places")
    found = known.select("pages", F.lit(0).cast("bigint").alias("visits")).limit(0)
    while True:
        following = at.select("visit", (F.col("place") - 1).alias("place"), F.col("id").alias("next"))
        pairs = saved_table(at.join(following, ["visit", "place"]), "path-pairs")
        longer = frequent(pairs, "id", "next").join(known.select("id", "pages"), "id").join(
            known.select(F.col("id").alias("next"), F.element_at("pages", -1).alias("last")), "next")
        known = saved_table(longer.select(
            F.col("id").alias("first"), "next", F.array_append("pages", F.col("last")).alias("pages"), "visits",
            F.monotonically_increasing_id().alias("id")), "frequent-paths")
        if known.isEmpty():
            return found
        found = found.unionByName(known.select("pages", "visits"))
        names = broadcast_if_small(known.select(F.col("first").alias("id"), "next", F.col("id").alias("path")))
        at = saved_table(pairs.join(names, ["id", "next"]).select("visit", "place", F.col("path").alias("id")), "path-places")
