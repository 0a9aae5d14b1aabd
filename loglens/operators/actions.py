"""User action head and tail logs: totals, head/tail matching and completion.

An action (spend coins, top up money, like an item) writes a head line when
it starts and a tail line with its result when it completes.  Lines are keyed
by the action id ``seid``; everything below is a grouped aggregation by
``seid`` (a UUID, so no key is hot) or by day and action type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import safe_ratio
from loglens.functions.text import strict_int

# Parameter keys holding amounts: coins spent and money recharged.
COIN_KEY = "coin"
RMB_KEY = "rmb"


def _order_key() -> F.Column:
    return F.struct("path", "line_no")


def first_heads(actions: DataFrame) -> DataFrame:
    """One head row per seid: the one with the smallest path, then line number."""
    heads = actions.filter(F.col("kind") == "head")
    first = F.min_by(F.struct("log_date", "ugctype", "user_id", "param"), _order_key())
    return heads.groupBy("seid").agg(first.alias("h")).select("seid", "h.*")


def action_totals_by_day(actions: DataFrame) -> DataFrame:
    """Per day and action type: actions, acting users, coins and money totals."""
    heads = first_heads(actions.filter(F.col("ugctype").isNotNull()))
    coin = F.coalesce(strict_int(F.element_at("param", F.lit(COIN_KEY)), "bigint"), F.lit(0).cast("bigint"))
    rmb = F.coalesce(strict_int(F.element_at("param", F.lit(RMB_KEY)), "bigint"), F.lit(0).cast("bigint"))
    return heads.groupBy("log_date", "ugctype").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct(F.when(F.col("user_id") != "0", F.col("user_id"))).alias("users"),
        F.sum(coin).cast("bigint").alias("coin_total"),
        F.sum(rmb).cast("bigint").alias("rmb_total"),
    )


def match_head_tail(actions: DataFrame) -> DataFrame:
    """One row per seid with head and tail times, duration, state and result.

    ``head_day`` and ``head`` (mid, user_id, param) come from its first head row.
    """
    is_head = F.col("kind") == "head"
    is_tail = F.col("kind") == "tail"
    key = _order_key()
    per_seid = actions.filter(is_head | is_tail).groupBy("seid").agg(
        F.min(F.when(is_head, F.col("time_ms"))).alias("head_time"),
        F.min(F.when(is_tail, F.col("time_ms"))).alias("tail_time"),
        F.count_if(is_head).alias("heads"),
        F.count_if(is_tail).alias("tails"),
        F.min_by(F.element_at("param", F.lit("result")), F.when(is_tail, key)).alias("result"),
        F.min_by(F.col("ugctype"), F.when(is_head, key)).alias("head_type"),
        F.min_by(F.col("ugctype"), F.when(is_tail, key)).alias("tail_type"),
        F.min_by(F.col("log_date"), F.when(is_head, key)).alias("head_day"),
        F.min_by(F.struct("mid", "user_id", "param"), F.when(is_head, key)).alias("head"),
    )
    state = (
        F.when((F.col("heads") > 0) & (F.col("tails") > 0), F.lit("complete"))
        .when(F.col("heads") > 0, F.lit("no_tail"))
        .otherwise(F.lit("no_head"))
    )
    return per_seid.select(
        "seid",
        F.when(F.col("heads") > 0, F.col("head_type")).otherwise(F.col("tail_type")).alias("ugctype"),
        "head_time",
        "tail_time",
        (F.col("tail_time") - F.col("head_time")).alias("duration_ms"),
        state.alias("state"),
        F.when(F.col("tails") > 0, F.col("result")).alias("result"),
        "head_day",
        "head",
    )


def completion_by_type(matched: DataFrame) -> DataFrame:
    """Per head day and action type: started, succeeded, failed, unfinished and other."""
    started = matched.filter(F.col("state") != "no_head")
    agg = started.groupBy(F.col("head_day").alias("log_date"), "ugctype").agg(
        F.count(F.lit(1)).alias("started"),
        F.count_if(F.col("result") == "ok").alias("succeeded"),
        F.count_if(F.col("result") == "fail").alias("failed"),
        F.count_if(F.col("state") == "no_tail").alias("unfinished"),
    )
    other = F.col("started") - F.col("succeeded") - F.col("failed") - F.col("unfinished")
    return agg.select(
        "log_date",
        "ugctype",
        "started",
        "succeeded",
        "failed",
        "unfinished",
        other.alias("other"),
        safe_ratio("succeeded", "started").alias("completion_rate"),
    )
