"""The prefix trie of conversations: which openings they share, and what sharing saves.

Every turn has a place in its conversation, and the turns of ``BLOCK`` places
lie side by side in one row.  A ROLLUP over these columns aggregates all
prefixes of a block at once; a longer conversation goes on in further rows,
each keyed by the node that the row before it ends in.

A node is known by the digest of the turns that lead to it: the exclusive or
of one 128-bit hash per place and turn.  So the digest of a parent, and of the
node that a block goes on from, follow from a row by themselves, and no pass
over the levels of the trie is needed.

What a whole subtree adds up to is summed from its members in the same way.
Each node belongs to its smallest member.  A conversation owns the last part
of its turns and shares the ``shared_bytes`` before them with a smaller one,
which is what it saves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.joins import join_spread
from loglens.session import saved_table

# Turns that lie side by side in one row.
BLOCK = 8
TURNS = [f"t{k}" for k in range(BLOCK)]

# Neighbouring conversation ids that are joined into one text before a list of ids is hashed.
IDS_SHIFT = 8

NODE = ["a", "b"]


def placed_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with their hash, their place from 0, and the digest and bytes of all turns up to them."""
    said = turns.filter(F.col(f"`{key}`").isNotNull()).select(
        F.col(f"`{key}`").cast("long").alias("conv"), F.col(f"`{turn}`").alias("turn"),
        F.coalesce(f"`{role}`", F.lit("")).alias("role"), F.coalesce(f"`{text}`", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    hashed = said.withColumn("place", F.row_number().over(order) - 1).select(
        "conv", "turn", "role", "text", "place",
        F.xxhash64("place", "role", "text").alias("a"), F.xxhash64(F.lit("second"), "place", "role", "text").alias("b"),
        F.octet_length("text").cast("long").alias("size"),
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hashed.select(
        "conv", "place", "a", "b", "size", F.bit_xor("a").over(so_far).alias("path_a"), F.bit_xor("b").over(so_far).alias("path_b"),
        F.sum("size").over(so_far).alias("path_bytes"), F.lead("place").over(order).isNull().alias("last"),
    )


def turn_blocks(placed: DataFrame) -> DataFrame:
    """One row per conversation and block of places: the node it goes on from, and its turns as columns."""
    slot = F.col("place") % BLOCK
    at = {(k, c): F.max(F.when(slot == k, F.col(c))).alias(f"{c}{k}") for k in range(BLOCK) for c in ("a", "b", "size")}
    start = {"a": F.col("path_a").bitwiseXOR(F.col("a")), "b": F.col("path_b").bitwiseXOR(F.col("b")), "bytes": F.col("path_bytes") - F.col("size")}
    rows = placed.groupBy("conv", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        *at.values(), *(F.max(F.when(slot == 0, c)).alias(f"from_{name}") for name, c in start.items()),
        F.max("last").alias("last"), F.max("path_bytes").alias("conv_bytes"),
    )
    side_by_side = [F.when(F.col(f"a{k}").isNotNull(), F.struct(*(F.col(f"{c}{k}").alias(c) for c in ("a", "b", "size")))).alias(t) for k, t in enumerate(TURNS)]
    return rows.select("conv", F.struct("block", *(F.col(f"from_{c}").alias(c) for c in start)).alias("start"), *side_by_side, "last", "conv_bytes")


def path_digest(lane: str) -> Column:
    """Digest of the node that a row's turns lead to; turns that are missing or rolled up add nothing."""
    return reduce(Column.bitwiseXOR, (F.coalesce(F.col(f"{t}.{lane}"), F.lit(0)) for t in TURNS), F.col(f"start.{lane}"))


def roll_up(blocks: DataFrame, first: str, **sums: str) -> DataFrame:
    """All nodes below the root, with the aggregates ``first`` and ``sums`` over their members.

    Equal rows are brought together before the rollup copies each of them once per level.
    """
    alike = blocks.groupBy("start", *TURNS).agg(F.expr(first), *(F.expr(f"sum({value})").alias(name) for name, value in sums.items()))
    head = first.rsplit(" ", 1)[-1]
    totals = ", ".join(f"sum({name}) AS {name}" for name in sums)
    levels = blocks.sparkSession.sql(
        f"SELECT start, {', '.join(TURNS)}, {BLOCK} - bit_count(grouping_id()) AS level, min({head}) AS {head}, {totals} "
        f"FROM {{alike}} GROUP BY start, ROLLUP ({', '.join(TURNS)})", alike=alike)
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    # A conversation that ends before a level has no turn there: its prefix is a node of an earlier level.
    nodes = levels.withColumn("turn", last).filter((F.col("level") > 0) & F.col("turn").isNotNull())
    before = F.col("start.bytes") + sum((F.coalesce(f"{t}.size", F.lit(0)) for t in TURNS), F.lit(0)) - F.col("turn.size")
    return nodes.select(
        *(path_digest(lane).alias(lane) for lane in NODE), *(path_digest(lane).bitwiseXOR(F.col(f"turn.{lane}")).alias(f"up_{lane}") for lane in NODE),
        (F.col("start.block") * BLOCK + F.col("level")).cast("long").alias("depth"), before.alias("bytes_before"), head, *sums,
    )


def hash_id_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids in ``conv`` per node, ascending and joined by commas.

    Neighbouring ids are joined first, so a node with very many ids sends few
    rows to the task that hashes them one after the other.
    """
    near = ends.groupBy(*NODE, F.shiftright("conv", IDS_SHIFT).alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) != node:
                    if state:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield rows(done)
        if state:
            yield rows([(*node, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], kind) for k, kind in enumerate(kinds.values())], list(kinds))

    in_order = near.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return in_order.mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per different opening of the conversations, the empty one (the root) included.

    ``conv_id`` is the smallest conversation that begins with it, its member;
    the turns of a node are the first ``depth`` turns of that one.  Further
    columns: ``parent_conv_id`` (null at the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in the subtree, the
    node itself included), ``saved_tokens`` (UTF-8 bytes of text in the
    subtree that need no second computation, because another member has them
    already) and ``ends_sha256`` (of the ids of the conversations that end
    here, ascending, joined by commas).

    ``key`` is a whole number; rows where it is null belong to no conversation
    and are left out.  ``conversations`` may name further ones that have no
    turns, in a column called ``key``.  Turns are ordered by ``turn``, then
    role and text, nulls first; a null role or text is an empty one.  Repeated
    rows are turns of their own.  Without any conversation there is no node.
    """
    blocks = saved_table(turn_blocks(placed_turns(turns, key, turn, role, text)), "turn-blocks")
    nodes = saved_table(roll_up(blocks, "min(conv) AS conv", n_convs="1"), "trie-nodes")
    children = nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved_table(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-nodes")

    # What each conversation owns: the part of its turns below its first own node.
    top = F.min_by(F.struct("up_a", "up_b"), "depth")
    owned = nodes.groupBy("conv").agg(
        F.min("depth").alias("top"), top.alias("top_up"), F.min("bytes_before").alias("shared_bytes"), F.count_if(F.col("n_children") == 0).alias("leaf"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("parent"))
    branched = join_spread(owned.select("conv", "top", "shared_bytes", "leaf", "top_up.*"), parents, ["up_a", "up_b"], "conv")
    owned = saved_table(branched.drop("up_a", "up_b"), "trie-owners")
    whole = blocks.filter("last").select("conv", "conv_bytes")
    shares = saved_table(whole.join(owned, "conv", "left").select(
        "conv", F.coalesce("shared_bytes", "conv_bytes").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")), "trie-shares")
    below = roll_up(blocks.join(shares, "conv"), "min(conv) AS conv", all_shared="shared", n_leaves="leaf")

    silent = turns.sparkSession.createDataFrame([], "conv long")
    if conversations is not None:
        named = conversations.select(F.col(f"`{key}`").cast("long").alias("conv")).filter("conv IS NOT NULL").distinct()
        silent = named.join(shares, "conv", "left_anti")
    ends = blocks.filter("last").select("conv", *(path_digest(lane).alias(lane) for lane in NODE))
    root = F.lit(0).cast("long")
    ended = saved_table(hash_id_lists(ends.unionByName(silent.select("conv", root.alias("a"), root.alias("b")))), "trie-ends")

    everyone = shares.unionByName(silent.select("conv", root.alias("shared"), root.alias("leaf")))
    total = everyone.agg(F.min("conv").alias("conv"), F.count("conv").alias("n_convs"), F.sum("shared").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))
    first = total.first()
    top_nodes = nodes.filter("depth = 1").count()
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "a", "b"]
    top_row = [] if first["conv"] is None else [
        (first["conv"], 0, None, first["n_convs"], top_nodes, max(first["n_leaves"], 1), first["saved_tokens"], 0, 0)]
    root_node = turns.sparkSession.createDataFrame(top_row, ", ".join(f"{name} long" for name in names))

    parent = F.when(F.col("depth") > F.col("top"), F.col("conv")).otherwise(F.coalesce("parent", F.lit(first["conv"]).cast("long")))
    spared = F.col("all_shared") - F.col("shared_bytes") - (F.col("n_convs") - 1) * F.col("bytes_before")
    rest = nodes.join(owned, "conv").join(below.select(*NODE, "all_shared", "n_leaves"), NODE).select(
        F.col("conv").alias("conv_id"), "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", spared.alias("saved_tokens"), *NODE)
    every = root_node.unionByName(rest).join(ended, NODE, "left")
    return every.select(*names[:-2], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
