"""Graph reports over log links: identity groups and page importance.

Both are iterative DataFrame jobs: each round is a join of the edge table
with the current labels or ranks plus an aggregation, and the loop stops on
a convergence test that returns one number to the Spark driver.  Lineage is cut
with ``checkpoint()`` into the session's checkpoint folder (every round for
the labels, every few rounds for the ranks), so a lost executor recomputes
at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.joins import join_spread
from loglens.session import checkpoint_root

# Upper bound on label-propagation rounds; the number of rounds needed is
# half the longest shortest path inside a group.  Exceeding it is an error,
# never a silently partial answer.
MAX_LABEL_ROUNDS = 200

# PageRank: damping factor, convergence tolerance on the L1 change of the
# rank vector, and a bound on the number of rounds.
DAMPING = 0.85
RANK_TOLERANCE = 1e-10
MAX_RANK_ROUNDS = 500

# Rounds between checkpoints; the rounds in between are persisted, so a lost
# executor recomputes at most this many rounds.
CHECKPOINT_EVERY = 10


def identity_groups(kept: DataFrame) -> DataFrame:
    """Connected components of the device–account graph.

    Devices (``mid``) and accounts (``user_id`` other than ``0``) are the
    nodes; each line with an account links its device and account.  The
    label of a component is its smallest device id.  Labels propagate by
    alternating min-aggregations (account label = min over its devices,
    device label = min of its own and over its accounts) combined with
    pointer jumping, until no device label changes.  Returns ``(mid, group_id, group_devices, group_accounts)``.
    """
    spark = kept.sparkSession
    checkpoint_root(spark)
    devices = kept.select("mid").distinct()
    edges = kept.filter(F.col("user_id") != "0").select("mid", "user_id").distinct().checkpoint()
    labels = devices.select("mid", F.col("mid").alias("label")).checkpoint()
    for round_no in range(1, MAX_LABEL_ROUNDS + 1):
        account_label = edges.join(labels, "mid").groupBy("user_id").agg(F.min("label").alias("label"))
        via_accounts = edges.join(account_label, "user_id").groupBy("mid").agg(F.min("label").alias("via"))
        propagated = labels.join(via_accounts, "mid", "left").select(
            "mid", F.least("label", F.coalesce("via", "label")).alias("label"), F.col("label").alias("old")
        )
        # Pointer jumping: a label is itself a device of the same group, so
        # taking that device's label too halves the remaining distance and
        # the rounds grow with the log of the group diameter.  Most devices of
        # a giant group soon share one label, so they are joined in parts.
        their_labels = labels.select(F.col("mid").alias("label"), F.col("label").alias("label_of_label"))
        updated = join_spread(propagated, their_labels, ["label"], "mid").select(
            "mid", F.least("label", F.coalesce("label_of_label", "label")).alias("label"), "old"
        )
        updated = updated.checkpoint()
        changed = updated.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = updated.select("mid", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError("identity groups did not converge within the round limit")
    group_devices = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_devices"))
    group_accounts = (
        edges.join(labels, "mid").select("label", "user_id").distinct().groupBy("label").agg(
            F.count(F.lit(1)).alias("group_accounts")
        )
    )
    sizes = group_devices.join(group_accounts, "label", "left")
    return join_spread(labels, sizes, ["label"], "mid").select(
        "mid",
        F.col("label").alias("group_id"),
        "group_devices",
        F.coalesce("group_accounts", F.lit(0)).cast("bigint").alias("group_accounts"),
    )


def page_rank(edges: DataFrame, damping: float = DAMPING, tol: float = RANK_TOLERANCE) -> DataFrame:
    """PageRank over weighted edges ``(src, dst, weight)``; returns ``(page, rank)``.

    Each node passes ``damping`` of its rank along its out-edges in proportion
    to weight; nodes without out-edges spread it evenly over all nodes; every
    node also receives ``(1 - damping) / N``.  Iterates from the uniform
    vector until the L1 change is below ``tol``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    w = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    out_weight = w.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = w.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share"))
    links = links.checkpoint()
    nodes = w.select(F.col("src").alias("page")).union(w.select(F.col("dst").alias("page"))).distinct()
    nodes = nodes.join(out_weight.select(F.col("src").alias("page"), F.lit(True).alias("has_out")), "page", "left")
    nodes = nodes.select("page", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(0.0).alias("rank"))
    # Every node also gets a self-edge carrying no rank, so one join per round
    # yields both what a node receives and its previous rank; the rank table
    # is referenced once per round and the plan grows linearly between
    # checkpoints.
    self_edges = nodes.select(
        F.col("page").alias("src"), F.col("page").alias("dst"), F.lit(0.0).alias("share"), F.lit(True).alias("is_self"), "has_out"
    )
    edges_x = links.select("src", "dst", "share", F.lit(False).alias("is_self"), F.lit(None).cast("boolean").alias("has_out"))
    edges_x = edges_x.unionByName(self_edges).checkpoint()
    ranks = nodes.select("page", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.filter(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    previous = None
    for round_no in range(1, MAX_RANK_ROUNDS + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        flows = edges_x.join(ranks.select(F.col("page").alias("src"), "rank"), "src")
        new = flows.groupBy(F.col("dst").alias("page")).agg(
            (F.lit(base) + damping * F.sum(F.col("rank") * F.col("share"))).alias("rank"),
            F.max(F.when(F.col("is_self"), F.col("rank"))).alias("old"),
            F.max(F.when(F.col("is_self"), F.col("has_out"))).alias("has_out"),
        )
        new = new.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else new.persist()
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        if previous is not None:
            previous.unpersist()
        previous = new
        ranks = new.select("page", "has_out", "rank")
        dangling = stats["dangling"]
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError("page rank did not converge within the round limit")
    return ranks.select("page", "rank")


def page_links(clean: DataFrame) -> DataFrame:
    """Weighted referer -> target edges from clean records with a target and a real referer."""
    usable = clean.filter(
        (F.col("http_request") != " ") & (F.col("http_referer") != "") & (F.col("http_referer") != "-")
    )
    return usable.groupBy(F.col("http_referer").alias("src"), F.col("http_request").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )
