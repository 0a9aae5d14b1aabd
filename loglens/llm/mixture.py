"""Mix sources to target weights, in shuffled blocks of equal length.

The documents of a source, in random order, form one stream of words that is
cut into blocks.  How many blocks a source gives follows from its target.  A
splitting tree then deals these quotas out: at every branch the left half of
the output shards gets a random share of each source, drawn from the
multivariate hypergeometric distribution, so every shard is a fair sample and
the quotas are met exactly.  Each shard takes its own range of the source's
permuted blocks, and a random key per block orders the shard.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, gcd

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import let, spaced_words, words
from loglens.session import saved_table

# Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)

# Words per block; a small source is cut into at least MIN_BLOCKS blocks, so
# that rounding to whole blocks moves it by less than one percent.
BLOCK_WORDS = 512
MIN_BLOCKS = 256

# No document is taken more often than this.
MAX_PASSES = 2

# Text that an output shard should hold, in bytes, and the fewest shards.
SHARD_BYTES = 256 << 20
MIN_SHARDS = 64


def source_targets(sizes: list[int], share: float, weights: tuple[int, ...] = WEIGHTS, passes: int = MAX_PASSES) -> list[float]:
    """Words each source should give: ``share`` of all words by weight, at most ``passes`` times its size.

    What a source can't give goes to the others by weight until none is above
    its bound.
    """
    weight = [weights[k % len(weights)] for k in range(len(sizes))]
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        unit = left / sum(weight[k] for k in open_)
        full = {k for k in open_ if weight[k] * unit >= passes * sizes[k]}
        for k in full or open_:
            targets[k] = float(passes * sizes[k]) if full else weight[k] * unit
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ -= full
    return targets


def shard_count(docs: DataFrame, share: float = 1.5, text: str = "text", shard_bytes: int = SHARD_BYTES, fewest: int = MIN_SHARDS) -> int:
    """How many shards a mix of ``share`` times all texts needs for none to hold much more than ``shard_bytes``."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length(f"`{text}`").cast("long")), F.lit(0))).first()[0]
    return max(fewest, ceil(size * share / shard_bytes))


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal the sources' block quotas out to ``shards`` shards by recursive halving."""
    if shards == 1:
        return [quotas]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return split_quotas(left, half, rng) + split_quotas(quotas - left, shards - half, rng)


def plan_sources(
    totals: list[tuple[str, int]], share: float, shards: int, block_words: int, seed: int
) -> list[tuple]:
    """One row per source: target, block length and count, permutation, and where each shard's range ends."""
    rng = np.random.default_rng(seed)
    targets = source_targets([size for _, size in totals], share)
    # The exact sampler holds fewer than 10^9 blocks, so blocks grow with very large inputs.
    block_words = max(block_words, ceil(2 * MAX_PASSES * sum(size for _, size in totals) / 10**9))
    length = [max(1, min(block_words, ceil(size / MIN_BLOCKS))) for _, size in totals]
    blocks = [ceil(size / n) for (_, size), n in zip(totals, length)]
    quotas = [round(t * n / size) if size else 0 for t, n, (_, size) in zip(targets, blocks, totals)]
    ends = np.cumsum(split_quotas(np.array(quotas, np.int64), shards, rng), axis=0).T.tolist()
    rows = []
    for k, (name, size) in enumerate(totals):
        step = next((s for s in range(int(blocks[k] * 0.618), blocks[k]) if gcd(s, blocks[k]) == 1), 1)
        rows.append((name, size, targets[k], length[k], blocks[k], quotas[k], step, int(rng.integers(1 << 30)), ends[k]))
    return rows


PLAN = ("source_tag string, source_size long, target double, block_length long, blocks long, quota long, "
        "step long, offset long, ends array<long>")


def shard_of(ends: Column, draw: Column, shards: int) -> Column:
    """The shard whose range holds a draw: a descent to the first end above it."""
    def ahead(step: int) -> Callable[[Column], Column]:
        return lambda at: F.when((at + step < shards) & (F.get(ends, at + step - 1) <= draw), at + step).otherwise(at)

    place = F.lit(0)
    for level in reversed(range((shards - 1).bit_length())):
        place = let(place, ahead(1 << level))
    return place


def mix_sources(
    docs: DataFrame, share: float = 1.5, shards: int = MIN_SHARDS, block_words: int = BLOCK_WORDS, seed: int = 7,
    key: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Decide which words of each document the mix takes, and into which shard they go.

    Returns the columns of ``docs`` with ``size`` (words), ``source_size``,
    ``target`` (words the source should give) and ``takes``: an array of
    ``(shard, place, first, end)``, one for each part of a block that the mix
    takes from the document, as a range of its words.  Sorting a shard by
    ``place`` shuffles it.  Sources are weighted in code point order, null
    last; null is a source of its own.  A null text has no words and is never
    taken.  Repeated rows are separate documents.  The same rows and ``seed``
    give the same mix, wherever they are stored.

    One row per source is planned on the Spark driver.
    """
    # The caller's columns travel under names of their own, so none can clash.
    given = {c: f"column_{k}" for k, c in enumerate(docs.columns) if c not in ("size", "source_size", "target", "takes")}
    sized = docs.select(
        *(F.col(f"`{c}`").alias(name) for c, name in given.items()),
        F.size(words(F.col(f"`{text}`"))).cast("long").alias("size"),
        F.when(F.col(f"`{source}`").isNull(), "").otherwise(F.concat(F.lit("="), f"`{source}`")).alias("source_tag"),
        F.xxhash64(F.lit(seed), f"`{key}`").alias("order"),
    )
    counted = saved_table(sized.select("source_tag", "size", "order"), "document-sizes")
    n_rows = counted.count()
    # As many groups of documents as documents in a group: both stay small.
    groups = max(1, ceil(n_rows**0.5))
    group = F.pmod("order", F.lit(groups)).alias("group")
    sums = saved_table(counted.groupBy("source_tag", group).agg(F.sum("size").alias("words")), "group-sizes")
    totals = sums.groupBy("source_tag").agg(F.sum("words")).collect()
    ordered = sorted((tuple(row) for row in totals), key=lambda row: (row[0] == "", row[0]))
    plan = docs.sparkSession.createDataFrame(plan_sources(ordered, share, shards, block_words, seed), PLAN)
    starts = sums.withColumn("before", F.expr("sum(words) over (partition by source_tag order by group) - words")).drop("words")
    starts = starts.join(F.broadcast(plan), "source_tag")  # the driver holds the plan already: one row per source
    placed = (
        sized.withColumn("group", group)
        .join(starts, ["source_tag", "group"])
        .withColumn("start", F.expr(
            "before - size + sum(size) over (partition by source_tag, group order by order, size rows unbounded preceding)"))
    )
    first, last = F.floor(F.col("start") / F.col("block_length")), F.floor((F.col("start") + F.col("size") - 1) / F.col("block_length"))

    def take(block: Column, again: int) -> Column:
        draw = (block * F.col("step") + F.col("offset")) % F.col("blocks") + again * F.col("blocks")
        begin = F.greatest(block * F.col("block_length") - F.col("start"), F.lit(0))
        end = F.least((block + 1) * F.col("block_length") - F.col("start"), F.col("size"))
        return let(draw, lambda d: F.when(d < F.col("quota"), F.struct(
            shard_of(F.col("ends"), d, shards).alias("shard"), F.xxhash64(F.lit(seed), "source_tag", d).alias("place"),
            begin.alias("first"), end.alias("end"))))

    parts = F.transform(F.sequence(first, last), lambda b: F.array(*(take(b, again) for again in range(MAX_PASSES))))
    takes = F.when(F.col("size") > 0, F.filter(F.flatten(parts), lambda t: t.isNotNull()))
    dealt = placed.withColumn("takes", F.coalesce(takes, F.array()))
    return dealt.select(*(F.col(name).alias(c) for c, name in given.items()), "size", "source_size", "target", "takes")


def taken_words() -> Column:
    """Words the mix takes from a document, repeats counted."""
    return F.aggregate("takes", F.lit(0).cast("long"), lambda n, t: n + t["end"] - t["first"])


def mixed_texts(mixed: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: one row per part taken, ``(shard, place, key, source, first, text)``.

    A part is cut out of the text as it stands, white space included: every
    word carries the blanks that follow it, the first one also those before it.
    """
    cut = let(spaced_words(F.col(f"`{text}`")), lambda w: F.transform("takes", lambda t: F.struct(
        t["shard"].alias("shard"), t["place"].alias("place"), t["first"].alias("first"),
        F.array_join(F.slice(w, (t["first"] + 1).cast("int"), (t["end"] - t["first"]).cast("int")), "").alias("text"))))
    parts = mixed.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), F.explode(cut).alias("part"))
    return parts.select("part.shard", "part.place", F.col("key").alias(key), F.col("source").alias(source), "part.first", F.col("part.text").alias(text))


def shuffle_shards(parts: DataFrame, shards: int | None = None, key: str = "doc_id") -> DataFrame:
    """Bring the parts of a shard together, in the order of ``place``: its blocks in random order.

    Every shard is one partition, so writing the result gives one file per
    shard.  Without ``shards``, their number is read from ``parts``, which
    should then be a stored table.
    """
    if shards is None:
        shards = (parts.agg(F.max("shard")).first()[0] or 0) + 1
    return parts.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "place", f"`{key}`", "first")
