"""Active days of visitors as bits: 64 days in one number.

Days merge by OR, so adding the same log twice changes nothing, and retention
after any number of days is a shift and an AND.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import safe_ratio

VISITOR = ["mid", "user_id"]
WORD_DAYS = 64


def day_bitmaps(df: DataFrame, day_col: str = "log_date") -> DataFrame:
    """``(mid, user_id, word, bits)``: bit ``k`` stands for day ``64 * word + k`` after 1970-01-01."""
    day = F.unix_date(day_col)
    active = df.filter(F.col(day_col).isNotNull()).select(*VISITOR, F.floor(day / WORD_DAYS).alias("word"), F.pmod(day, F.lit(WORD_DAYS)).alias("bit"))
    return active.groupBy(*VISITOR, "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))


def merge_bitmaps(*bitmaps: DataFrame) -> DataFrame:
    """All active days of several tables."""
    every = bitmaps[0]
    for more in bitmaps[1:]:
        every = every.unionByName(more)
    return every.groupBy(*VISITOR, "word").agg(F.bit_or("bits").alias("bits"))


def retention_after(bitmaps: DataFrame, k: int) -> DataFrame:
    """For every day: visitors, those active ``k`` days later too, and the rate; days whose later day isn't in yet are left out.

    Visitors with the same pattern of days are counted together before any
    day is looked at.
    """
    words, days = divmod(k, WORD_DAYS)
    none = F.lit(0).cast("bigint")
    parts = bitmaps.select(*VISITOR, "word", "bits", none.alias("later")).unionByName(
        bitmaps.select(*VISITOR, (F.col("word") - words).alias("word"), none.alias("bits"), F.shiftrightunsigned("bits", days).alias("later")))
    if days:
        parts = parts.unionByName(bitmaps.select(
            *VISITOR, (F.col("word") - words - 1).alias("word"), none.alias("bits"), F.shiftleft("bits", WORD_DAYS - days).alias("later")))
    both = parts.groupBy(*VISITOR, "word").agg(F.bit_or("bits").alias("bits"), F.bit_or("later").alias("later")).filter("bits != 0")
    patterns = both.groupBy("word", "bits", F.col("bits").bitwiseAND(F.col("later")).alias("back")).agg(F.count(F.lit(1)).alias("n"))
    per_day = patterns.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(WORD_DAYS - 1)))).filter("getbit(bits, bit) = 1")
    counts = per_day.groupBy((F.col("word") * WORD_DAYS + F.col("bit")).cast("int").alias("day")).agg(
        F.sum("n").alias("visitors"), F.sum(F.expr("n * getbit(back, bit)")).alias("retained"))
    last = patterns.agg(F.max(F.expr(f"word * {WORD_DAYS} + {WORD_DAYS - 1} - length(regexp_extract(lpad(bin(bits), {WORD_DAYS}, '0'), '^0*', 0))"))).scalar()
    known = counts.filter(F.col("day") + k <= last)
    return known.select(
        F.date_from_unix_date("day").alias("log_date"), "visitors", "retained", safe_ratio("retained", "visitors").alias("retention_rate"))
