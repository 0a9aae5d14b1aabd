"""Kinds of pages: requested targets that differ only in ids become one template.

A target is cut at ``/``, ``?``, ``&`` and ``=``.  A piece is a value if it
follows a ``=`` or holds a digit; all others name the page.  Targets with the
same names, cuts and places of values are alike, and a place where these show
more than a few different values is a wildcard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.cleaning import NO_REQUEST
from loglens.operators.joins import broadcast_if_small

CUTS = "[/?&=]"


def request_templates(clean: DataFrame, n: int = 5) -> DataFrame:
    """Hits and distinct targets per template: ``(template, hits, targets)``.

    A place with more than ``n`` different values is written as ``*``.  Lines
    without a request target are left out.
    """
    hits = clean.filter(F.col("http_request") != NO_REQUEST).groupBy("http_request").agg(F.count(F.lit(1)).alias("hits"))
    cut = hits.select(
        "http_request", "hits", F.split("http_request", CUTS, -1).alias("pieces"), F.regexp_replace("http_request", "[^/?&=]", "").alias("cuts"))
    is_value = lambda piece, k: ((k > 0) & (F.substring(F.col("cuts"), k, F.lit(1)) == "=")) | piece.rlike("[0-9]")
    # The names of a target, null where a value stands.
    shaped = cut.withColumn("shape", F.struct("cuts", F.transform("pieces", lambda p, k: F.when(~is_value(p, k), p)).alias("names")))
    values = shaped.select("shape", F.posexplode("pieces").alias("place", "value")).filter(F.get("shape.names", F.col("place")).isNull()).distinct()
    many = values.groupBy("shape", "place").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > n)
    wild = many.groupBy("shape").agg(F.collect_list("place").alias("wild"))
    found = shaped.join(broadcast_if_small(wild), "shape", "left").withColumn("wild", F.coalesce("wild", F.array().cast("array<int>")))
    text = F.transform("pieces", lambda p, k: F.concat(
        F.when(k > 0, F.substring(F.col("cuts"), k, F.lit(1))).otherwise(""), F.when(F.array_contains("wild", k), "*").otherwise(p)))
    return found.groupBy(F.array_join(text, "").alias("template")).agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("targets"))
