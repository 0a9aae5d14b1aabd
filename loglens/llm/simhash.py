"""Near-duplicate documents by SimHash: fingerprints, links within a few bits, groups.

Two fingerprints within ``max_bits`` of each other agree on whole blocks of
bits: of ``max_bits + k`` blocks, at least ``k`` are equal.  So every pair to
find meets in a bucket named by ``k`` equal blocks, and only buckets are
searched.  Inside a bucket the fingerprints are stored as bit planes, one
machine word holding one bit of 64 fingerprints, and the distances to a query
are added up for all 64 at once by carry-save counters.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import map_texts
from loglens.operators.joins import join_spread
from loglens.session import saved_table

# Hash seed of a shingle; Spark's xxhash64 uses the same.
SEED = 42

# Fingerprints per tile.  A larger bucket is dealt into parts of this size and
# every two parts meet in a tile of their own, so no task holds a whole bucket.
TILE = 1024

# Blocks are made finer until a bucket holds about this many fingerprints.
BUCKET = 64

# Planes added between two looks at which queries can stop.
PLANES_PER_LOOK = 8

# Upper bound on rounds of the group search, which grow with the logarithm of
# the longest chain of links.  Exceeding it is an error, never a partial result.
MAX_ROUNDS = 100


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: bit by bit, the majority over the hashes of its shingles."""
    import xxhash

    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found]).tolist()
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    size = min(shingle_words, len(found))
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :])]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` per row, the fingerprint as a signed 64-bit number.

    A-Z are lower-cased, words are runs of anything but white space, and a
    shingle is ``shingle_words`` words joined by spaces, repeats included.  A
    shorter text is one shingle; a null text or one without words gets 0.
    """

    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        return lambda batch: {"fingerprint": [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]}

    return map_texts(docs, [key, text], make, fingerprint="long")


def bucket_masks(n: int, max_bits: int) -> list[int]:
    """Masks of the bit groups that name buckets, for ``n`` different fingerprints.

    One mask per choice of equal blocks; more blocks give longer names and so
    smaller buckets, at the price of more masks.  Any choice finds every pair.
    """
    for equal in range(1, 5):
        blocks = max_bits + equal
        cuts = [64 * k // blocks for k in range(blocks + 1)]
        if n >> (64 * equal // blocks) <= BUCKET:
            break
    spans = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(spans, equal)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``values`` lie within ``max_bits`` of each other, as a boolean matrix above the diagonal."""
    n = len(values)
    bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    width = -(-n // 64) * 64
    planes = np.packbits(np.pad(np.ascontiguousarray(bits.T), ((0, 0), (0, width - n))), axis=1).view(np.uint64)
    # Too far from the start: the fingerprint itself, those before it, and padding.
    far = np.packbits(np.pad(np.tri(n, dtype=bool), ((0, 0), (0, width - n)), constant_values=True), axis=1).view(np.uint64)
    rows = np.arange(n)
    counters = [np.zeros_like(far) for _ in range(max_bits.bit_length())]
    flip = bits.astype(np.uint64) * np.uint64(0xFFFFFFFFFFFFFFFF)
    for plane in range(64):
        carry = planes[plane] ^ flip[rows, plane, None]
        for counter in counters:  # carry-save addition of one bit to 64 distances
            carry, counter[:] = counter & carry, counter ^ carry
        far |= carry
        if plane % PLANES_PER_LOOK == PLANES_PER_LOOK - 1:
            far |= exceeds(counters, max_bits)
            open_rows = (~far).any(axis=1)
            if not open_rows.all():  # the rest of these queries' blocks can't come back
                rows, far, counters = rows[open_rows], far[open_rows], [c[open_rows] for c in counters]
                if not len(rows):
                    break
    near = np.zeros((n, n), bool)
    if len(rows):
        near[rows] = np.unpackbits(~far.view(np.uint8), axis=1)[:, :n]
    return near


def exceeds(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """Bit by bit, whether the number held in the counters (lowest first) is over ``limit``."""
    over, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for place in reversed(range(len(counters))):
        if limit >> place & 1:
            equal &= counters[place]
        else:
            over |= equal & counters[place]
            equal &= ~counters[place]
    return over


def tile_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within one tile: at most one per fingerprint."""
    near = close_pairs(values, max_bits)
    group = np.arange(len(values))
    for row in np.flatnonzero(near.any(axis=1)):
        joined = np.unique(group[np.append(np.flatnonzero(near[row]), row)])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return [(int(values[k]), int(values[g])) for k, g in enumerate(group) if g != k]


def close_links(distinct: DataFrame, n: int, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between different fingerprints that join all within ``max_bits``.

    ``distinct`` holds each of its ``n`` fingerprints once.
    """
    masks = F.array(*(F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for k, m in enumerate(bucket_masks(n, max_bits))))
    placed = distinct.select("fingerprint", F.explode(masks).alias("bucket")).select("fingerprint", "bucket.*")
    sizes = placed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > TILE)
    parts = F.ceil(F.coalesce("size", F.lit(1)) / TILE).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiles = (
        placed.join(sizes, ["mask", "bits"], "left")
        .withColumn("parts", parts)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("mask", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("values"))
        .filter(F.size("values") > 1)
        .select("values")
    )

    def link(batches):
        for batch in batches:
            found = [x for row in batch.column(0) for x in tile_links(np.array(row.values), max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return tiles.mapInArrow(link, "a long, b long").distinct()


def link_groups(links: DataFrame) -> DataFrame:
    """``(node, root)``: for every node of the links, the smallest node it is connected to.

    Each round a node takes the smallest root among its neighbours, and then
    that root's own root, which halves the remaining way.  Most nodes of a giant
    group soon share one root, so joins on it are spread over many tasks.
    """
    both = saved_table(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    roots = saved_table(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    for _ in range(MAX_ROUNDS):
        near = join_spread(both.withColumnRenamed("b", "node"), roots, ["node"], "a").groupBy("a").agg(F.min("root").alias("near"))
        next_roots = roots.join(near, F.col("node") == F.col("a")).select("node", F.least("root", "near").alias("via"), F.col("root").alias("old"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("far"))
        moved = saved_table(join_spread(next_roots, jump, ["via"], "node").select("node", F.least("via", "far").alias("root"), "old"), "roots")
        roots = moved.select("node", "root")
        if moved.filter("root != old").isEmpty():
            return roots
    raise RuntimeError("near-duplicate groups did not settle within the round limit")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked: ``(key, fingerprint, component_id)``.

    ``component_id`` is the smallest key reachable over links of ``max_bits``
    or fewer differing bits, the document's own included.  Every row comes
    back, repeated ones too.  Rows with a null key get the smallest key of
    their group, or null if it has none.  Texts without words share
    fingerprint 0 and so one group.  An empty table gives an empty result.
    """
    prints = saved_table(fingerprints(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")), shingle_words, "key"), "fingerprints")
    distinct = saved_table(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    roots = link_groups(close_links(distinct, distinct.count(), max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = join_spread(rooted, smallest, ["root"], "fingerprint").select("fingerprint", "component_id")
    # Thousands of exact copies share a fingerprint, so both sides carry a salt.
    salts = 16
    spread = named.withColumn("salt", F.explode(F.array(*map(F.lit, range(salts)))))
    salted = prints.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(salts)).cast("int"))
    return salted.join(spread, ["fingerprint", "salt"]).select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest key, with all its columns.

    Of rows that share this key one is kept; a row without a key is kept if
    its whole group has none.
    """
    numbered = saved_table(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    name = F.struct(F.col(f"doc.`{key}`").isNull().alias("unnamed"), F.col(f"doc.`{key}`").alias("key"), "row")
    found = near_duplicates(numbered.select(name.alias("name"), F.col(f"doc.`{text}`").alias("text")), shingle_words, max_bits, "name")
    kept = found.filter(F.col("name.row") == F.col("component_id.row")).select("name.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")
