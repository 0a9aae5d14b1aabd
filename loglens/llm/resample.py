"""Importance resampling: draw the documents that look most like a target collection.

Words, and if wanted runs of words, are hashed into buckets.  A bucket gains
as much as it is more frequent in the target than in all documents, and a
document weighs as much as its buckets gain on average.  Random noise of
Gumbel shape added to the weights makes the highest scores a draw without
replacement, in proportion to the weights.

The highest scores are found by sorting in parallel with regular samples.
Every task sorts its own rows into a run; keys at regular places of all runs
give splitters; the runs are cut at the splitters and only the segments that
can hold a drawn document are exchanged and put in order.  The sizes of the
segments before it turn a row's place in its segment into its rank.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import map_texts
from loglens.session import saved_table

# Hash buckets of the features.
BUCKETS = 10_000

# Everything but digits, lower-case letters and characters beyond ASCII separates words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Text that is split into words at a time, in bytes; a longer text is split alone.
SLICE_BYTES = 8 << 20

# Rows that a segment of the sort should hold, the most segments there can be
# (they grow beyond that), and the samples taken for each.
SEGMENT_ROWS = 50_000
MAX_SEGMENTS = 4096
SAMPLES = 16


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of an array of texts, each of about ``SLICE_BYTES``."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield texts.slice(first, last - first)
        first = last


def features(texts: pa.Array, max_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every feature, the text it belongs to, and the number of words of every text."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), GAP)
    flat, owner = split.flatten(), pc.list_parent_indices(split)
    real = pc.not_equal(flat, "")
    words, owner = flat.filter(real), owner.filter(real).to_numpy()
    found, owners = [], []
    for size in range(1, max_run + 1):
        n = len(words) - size + 1
        if n <= 0:
            break
        run = words if size == 1 else pc.binary_join_element_wise(*(words.slice(k, n) for k in range(size)), " ")
        coded = run.dictionary_encode()
        place = np.array([zlib.crc32(w) % buckets for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.int64)
        within = owner[:n] == owner[size - 1 :]
        found.append(place[coded.indices.to_numpy()][within])
        owners.append(owner[:n][within])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found]), np.concatenate([none, *owners]), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, text: str, max_run: int, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket; every task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(features(part, max_run, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(source.tolist(), target.tolist())
    ])


def gumbel(draw: str) -> int:
    """Noise named by a text: thousand times a standard Gumbel value, rounded down."""
    from hashlib import sha256

    h = int(sha256(draw.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, max_run: int, seed: int, key: str, text: str) -> DataFrame:
    """``(key, n_words, n_features, weight, score)`` of every row."""

    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        def score(batch: pa.RecordBatch) -> dict[str, object]:
            n_words, n_features, weights = [], [], []
            for part in slices(batch.column(2)):
                bucket, owner, size = features(part, max_run, len(gains))
                n = np.bincount(owner, minlength=len(part))
                total = np.bincount(owner, weights=gains[bucket], minlength=len(part)).astype(np.int64)
                n_words.append(size)
                n_features.append(n)
                weights.append(total // np.maximum(n, 1))
            weight = np.concatenate(weights)
            noise = np.array([gumbel(draw) for draw in batch.column(1).to_pylist()], np.int64)
            return {"n_words": np.concatenate(n_words), "n_features": np.concatenate(n_features), "weight": weight, "score": weight + noise}

        return score

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")))
    named = docs.select(F.col(f"`{key}`").alias("key"), name.alias("draw"), F.col(f"`{text}`").alias("text"))
    return map_texts(named, ["key", "draw", "text"], make, n_words="long", n_features="long", weight="long", score="long")


def sort_key(score: int, key: object) -> tuple:
    """Order of the draw: highest score first, then smallest key, null before all."""
    return (-score, key is not None, key)


def rank_highest(scored: DataFrame, share_percent: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Add ``rank`` to the highest ``share_percent`` of the rows marked ``eligible``; the rest get null.

    Sorts ``(key, score)`` by regular sampling.  The Spark driver gets one row
    per task, at most ``SAMPLES`` keys per segment, and one row per segment.
    """
    order = [F.desc("score"), F.asc_nulls_first("key"), F.asc("n_features")]
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    runs = saved_table(scored.sortWithinPartitions(F.desc("eligible"), *order).withColumn("place", place), "sorted-runs")
    total = runs.filter("eligible").count()
    take = total * share_percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not take:
        return runs.select(*scored.columns, unranked)
    segments = min(MAX_SEGMENTS, math.ceil(total / segment_rows))
    step = max(1, total // (segments * SAMPLES))
    regular = runs.filter(F.col("eligible") & (F.col("place") % step == step - 1)).select("score", "key").collect()
    samples = sorted(sort_key(*row) for row in regular)
    splitters = [samples[len(samples) * k // segments] for k in range(1, segments)] if samples else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("score").to_pylist(), batch.column("key").to_pylist())
            segment = [bisect_right(splitters, sort_key(*row)) for row in keys]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment, pa.int64())], [*batch.schema.names, "segment"])

    rows = runs.filter("eligible").drop("place")
    placed = saved_table(rows.mapInArrow(cut, rows.withColumn("segment", F.lit(0).cast("long")).schema), "sort-segments")
    sizes = {row["segment"]: row["count"] for row in placed.groupBy("segment").count().collect()}
    before = dict(zip(range(segments), accumulate((sizes.get(k, 0) for k in range(segments)), initial=0)))
    drawn = [(k, n) for k, n in before.items() if n < take]
    starts = scored.sparkSession.createDataFrame(drawn, "segment long, before long")
    merged = placed.join(F.broadcast(starts), "segment")  # at most MAX_SEGMENTS rows
    rank = F.row_number().over(Window.partitionBy("segment").orderBy(*order)) + F.col("before")
    ranked = merged.select(*scored.columns, F.when(rank <= take, rank).cast("long").alias("rank"))
    later = placed.filter(F.col("segment") >= len(drawn)).select(*scored.columns, unranked)
    return ranked.unionByName(later).unionByName(runs.filter(~F.col("eligible")).select(*scored.columns, unranked))


def resample(
    docs: DataFrame, target: DataFrame, share_percent: int = 10, max_run: int = 1, min_words: int = 20, seed: int = 2024,
    buckets: int = BUCKETS, key: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """Draw ``share_percent`` of the documents, the likelier the more they look like ``target``.

    Returns ``(key, n_words, n_features, weight, score, rank)`` for every row
    of ``docs``.  Ranks count from 1; rows that were not drawn have none.
    Features are all runs of 1 to ``max_run`` words.  Only documents of
    ``min_words`` words or more are drawn, and counted for the share.  A null
    text has no words and weighs 0; a null key comes before all others and is
    hashed like an empty one.  Rows that share a key share their noise, so
    repeated rows score alike and are ranked one after the other.  Empty
    tables are fine: without a target text no word is worth more than another
    but for being rare.  The same rows and ``seed`` give the same draw.
    """
    source_counts = bucket_counts(docs, text, max_run, buckets)
    gains = bucket_gains(source_counts, bucket_counts(target, target_text, max_run, buckets))
    scored = score_documents(docs, gains, max_run, seed, key, text).withColumn("eligible", F.col("n_words") >= min_words)
    return rank_highest(scored, share_percent).drop("eligible").withColumnRenamed("key", key)
