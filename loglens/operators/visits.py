"""Visits: runs of a visitor's requests without a long pause, and the money they bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.text import strict_int
from loglens.operators.actions import RMB_KEY

VISITOR = ["mid", "user_id"]
VISIT_GAP_MS = 30 * 60_000
DAY_MS = 86_400_000


def _timed_lines(clean: DataFrame, gap_ms: int) -> DataFrame:
    """Lines with a time, delivered copies once, and the slot of ``gap_ms`` that each falls in."""
    slot = F.expr(f"timestamp_ms div {max(int(gap_ms), 1)}")
    return clean.filter(F.col("timestamp_ms") >= 0).dropDuplicates(["path", "line_no"]).withColumn("slot", slot)


def _numbered_slots(lines: DataFrame, gap_ms: int) -> DataFrame:
    """One row per visitor and slot, with the number of its visit and of the visitor's lines before it."""
    at = F.struct("timestamp_ms", "path", "line_no")
    slots = lines.groupBy(*VISITOR, "slot").agg(
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("hits"),
        F.min_by(F.struct("http_referer", "http_request"), at).alias("entry"),
        F.max_by("http_request", at).alias("exit_target"),
    )
    in_order = Window.partitionBy(*VISITOR).orderBy("slot")
    pause = F.col("start_ms") - F.lag("end_ms").over(in_order)
    numbered = slots.withColumn("begins", (pause > gap_ms).cast("int"))
    return numbered.withColumn("visit", F.coalesce(F.sum("begins").over(in_order), F.lit(0))).withColumn(
        "before", F.sum("hits").over(in_order) - F.col("hits"))


def visit_lines(clean: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Every line of every visit: ``(visit, place, http_request)``, places counted from 1.

    ``visit`` is a digest of the visitor and the number of the visit.  Lines
    are put in order slot by slot, so a visit that never ends is spread over
    many tasks.
    """
    lines = _timed_lines(clean, gap_ms)
    # Lines before a slot only grow, so the last slot that began a visit has the most so far.
    so_far = Window.partitionBy(*VISITOR).orderBy("slot")
    first = F.coalesce(F.max(F.when(F.col("begins") == 1, F.col("before"))).over(so_far), F.lit(0))
    starts = _numbered_slots(lines, gap_ms).select(*VISITOR, "slot", "visit", (F.col("before") - first).alias("before"))
    in_slot = F.row_number().over(Window.partitionBy(*VISITOR, "slot").orderBy("timestamp_ms", "path", "line_no"))
    placed = lines.select(*VISITOR, "slot", "http_request", in_slot.alias("n")).join(starts, [*VISITOR, "slot"])
    name = F.md5(F.concat_ws("\t", *VISITOR, F.col("visit").cast("string")))
    return placed.select(name.alias("visit"), (F.col("before") + F.col("n")).alias("place"), "http_request")


def visit_sessions(clean: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """One row per visit of ``(mid, user_id)``; a pause of more than ``gap_ms`` starts a new one.

    Lines delivered again (same path and line number) count once; lines
    without a time are left out.  Lines in the same slot of ``gap_ms`` always
    share a visit, so each slot is aggregated first and only slots are put in
    order: a device that never pauses costs one row per slot, not per line.
    """
    lines = _timed_lines(clean, gap_ms)
    numbered = _numbered_slots(lines, gap_ms)
    return (
        numbered.groupBy(*VISITOR, "visit")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("hits").alias("hits"),
            F.min_by("entry", "slot").alias("entry"),
            F.max_by("exit_target", "slot").alias("exit_target"),
        )
        .select(
            *VISITOR,
            "start_ms",
            "end_ms",
            "hits",
            F.col("entry.http_referer").alias("entry_referer"),
            F.col("entry.http_request").alias("entry_target"),
            "exit_target",
        )
    )


def revenue_by_entry_referer(visits: DataFrame, matched: DataFrame, grace_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Visits, paying visits, top-ups and money per entry referer.

    ``matched`` holds actions with their first head row.  A successful top-up
    belongs to its visitor's visit that it falls in or follows by at most
    ``grace_ms``; top-ups without a visit are counted under a NULL referer.
    Visits are repeated for each day they touch and joined on visitor and day,
    so that a top-up meets only the few visits of its day.
    """
    paid = matched.filter((F.col("ugctype") == "topup") & (F.col("result") == "ok") & F.col("head").isNotNull())
    rmb = F.coalesce(strict_int(F.element_at("head.param", F.lit(RMB_KEY)), "bigint"), F.lit(0).cast("bigint"))
    topups = paid.select("head.mid", "head.user_id", "head_time", F.expr(f"head_time div {DAY_MS}").alias("day"), rmb.alias("rmb"))
    grace_days = -(-int(grace_ms) // DAY_MS)
    days = F.sequence(F.expr(f"start_ms div {DAY_MS}"), F.expr(f"end_ms div {DAY_MS} + {grace_days}"))
    daily = visits.select(*VISITOR, "start_ms", "end_ms", "entry_referer", F.explode(days).alias("day"))
    within = (F.col("head_time") >= F.col("v.start_ms")) & (F.try_subtract("head_time", "v.end_ms") <= grace_ms)
    same = [F.col(f"t.{c}") == F.col(f"v.{c}") for c in (*VISITOR, "day")]
    met = topups.alias("t").join(daily.alias("v"), [*same, within], "left")
    per_visit = met.groupBy("t.mid", "t.user_id", "v.start_ms", "v.entry_referer").agg(
        F.count(F.lit(1)).alias("topups"), F.sum("rmb").alias("rmb")
    )
    none = F.lit(0).cast("bigint")
    parts = visits.select("entry_referer", F.lit(1).alias("visits"), none.alias("paying"), none.alias("topups"), none.alias("rmb")).unionByName(
        per_visit.select("entry_referer", F.lit(0).alias("visits"), F.col("start_ms").isNotNull().cast("bigint").alias("paying"), "topups", "rmb")
    )
    return parts.groupBy("entry_referer").agg(
        F.sum("visits").alias("visits"),
        F.sum("paying").alias("paying_visits"),
        F.sum("topups").alias("topups"),
        F.sum("rmb").alias("rmb_total"),
    )
