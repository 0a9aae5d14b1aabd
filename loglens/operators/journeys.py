"""What visitors do in sequence and what accounts do alike: page funnels and items liked together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import safe_ratio

CHECKOUT_PAGES = ("/cart", "/pay/confirm", "/pay/result")
FUNNEL_WINDOW_MS = 24 * 3_600_000

# Likes of one account that are paired with all its others in one task.
PART_LIKES = 1000


def page_funnel(clean: DataFrame, pages: Sequence[str] = CHECKOUT_PAGES, window_ms: int = FUNNEL_WINDOW_MS) -> DataFrame:
    """How many visitors get through ``pages`` in order: ``(step, page, visitors, rate)``.

    A visitor reaches a step with one later line per page, the last at most
    ``window_ms`` after the first.  Time is cut into spans of two windows, each
    beginning one window after the last, so every chain lies within one span
    and no task holds more of a visitor than that.  One pass over a span keeps,
    for every step, the latest start of a chain that got there: it leaves the
    most time for what follows.
    """
    steps = F.array(*(F.struct(F.lit(k).alias("step"), F.lit(page).alias("page")) for k, page in enumerate(pages, 1)))
    page = F.substring_index("http_request", "?", 1)
    hits = clean.filter((F.col("timestamp_ms") >= 0) & page.isin(*pages)).select("mid", "user_id", "timestamp_ms", page.alias("page"), F.explode(steps).alias("at"))
    # Of lines at the same time the later step comes first, so that no chain uses two of them.
    event = F.struct(F.col("timestamp_ms").alias("ms"), (-F.col("at.step")).alias("back"))
    window = F.expr(f"timestamp_ms div {max(int(window_ms), 1)}")
    spans = hits.filter("page = at.page").withColumn("span", F.explode(F.array(window - 1, window))).groupBy("mid", "user_id", "span").agg(
        F.sort_array(F.collect_set(event)).alias("events"))

    def advance(starts: F.Column, event: F.Column) -> F.Column:
        step = -event["back"]
        before = F.when(step == 1, event["ms"]).otherwise(F.get(starts, step - 2))
        reached = F.when(event["ms"] - before <= window_ms, before)
        return F.transform(starts, lambda start, k: F.when(k == step - 1, F.greatest(start, reached)).otherwise(start))

    none = F.array(*(F.lit(None).cast("bigint") for _ in pages))
    reached = F.aggregate("events", none, advance, lambda starts: F.size(F.array_compact(starts)))
    visitors = spans.select("mid", "user_id", reached.alias("steps")).groupBy("mid", "user_id").agg(F.max("steps").alias("steps"))
    counts = visitors.agg(F.array(*(F.count_if(F.col("steps") >= k) for k in range(1, len(pages) + 1))).alias("counts"))
    rows = counts.select("counts", F.explode(steps).alias("at")).withColumn("visitors", F.get("counts", F.col("at.step") - 1))
    rate = F.coalesce(safe_ratio("visitors", F.get("counts", F.lit(0))), F.lit(0.0))
    return rows.select("at.step", "at.page", "visitors", rate.alias("rate"))


def items_liked_together(actions: DataFrame, n: int = 10, part_likes: int = PART_LIKES) -> DataFrame:
    """Per liked item, the ``n`` others that most of its accounts like too: ``(item, rank, other_item, accounts)``.

    An account counts once per item; ties rank by item in binary order.  The
    likes of an account with more than ``part_likes`` are cut into parts, and
    each part is paired with all its likes in a task of its own.
    """
    item = F.element_at("param", F.lit("item"))
    likes = actions.filter((F.col("kind") == "head") & (F.col("ugctype") == "like") & (F.col("user_id") != "0"))
    likes = likes.select("user_id", item.alias("item")).filter(F.col("item").isNotNull()).distinct()
    busy = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / part_likes).cast("int").alias("parts")).filter("parts > 1")
    dealt = likes.join(busy, "user_id", "left").fillna(1, ["parts"])
    mine = dealt.select("user_id", "item", F.pmod(F.xxhash64("item"), "parts").cast("int").alias("part"))
    others = dealt.select("user_id", F.col("item").alias("other_item"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    both = mine.join(others, ["user_id", "part"]).filter("item != other_item").groupBy("item", "other_item").agg(F.count(F.lit(1)).alias("accounts"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("accounts"), "other_item"))
    return both.withColumn("rank", rank).filter(F.col("rank") <= n).select("item", "rank", "other_item", "accounts")
