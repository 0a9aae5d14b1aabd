"""Benchmark leaks: training texts that contain word windows of benchmark items.

The benchmark's texts are sent to every Python worker, which turns them into a
set of window hashes once and keeps it for its next tasks.  A task turns its
texts into word numbers, adds up the hash of every window at once, and verifies
each hit against the window it stands for, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import field_of, map_texts
from loglens.session import saved_table

# Benchmark text sent to the tasks at once, in bytes.  A larger benchmark is
# searched for in blocks of about this size, each in a pass of its own.
BLOCK_BYTES = 16_000_000

# Texts are read in groups of about this many bytes.
GROUP_BYTES = 8_000_000

# A-Z are lower-cased; digits, letters and everything beyond ASCII stay; the
# rest separates words.  Byte for byte, so places in the text stay the same.
NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)

FIELDS = {"n_words": "long", "spans": "array<struct<first: long, end: long>>", "items": "array<string>"}


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


class WindowTable(NamedTuple):
    """All different windows of one length: sorted hashes, where in the words each one stands, and who owns it."""

    size: int
    factors: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    owners: np.ndarray


class WindowSet:
    """Every window of the given items, ready to be found in long arrays of word numbers.

    Windows are held as arrays, about 30 bytes for each.  Those that the same
    items own share one owner set: a passage that thousands of items repeat is
    listed once, not once per word.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        self.shared: list[np.ndarray] = []
        shared_ids: dict[bytes, int] = {}
        number = lambda word: self.numbers.setdefault(word, len(self.numbers))
        texts = [np.array([number(word) for word in normal_words(text)], np.int32) for _, text in items]
        lengths = np.array([len(text) for text in texts], np.int64)
        self.words = np.concatenate([np.empty(0, np.int32), *texts])
        sizes, firsts = np.minimum(lengths, window), np.cumsum(lengths) - lengths
        self.tables = []
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == size)
            counts = lengths[own] - size + 1
            places = np.arange(counts.sum()) + np.repeat(firsts[own] - np.cumsum(counts) + counts, counts)
            places = places.astype(np.int32)  # a block of text has fewer words than that
            self.tables.append(self._table(size, places, np.repeat(own.astype(np.int32), counts), shared_ids))

    def _table(self, size: int, places: np.ndarray, owners: np.ndarray, shared_ids: dict[bytes, int]) -> WindowTable:
        for seed in count():
            factors = np.random.default_rng(seed).integers(1, 1 << 63, size, np.uint64) | np.uint64(1)
            hashes = window_hashes(self.words, places, factors)
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            ends = np.append(starts[1:], len(hashes))
            first_places = places[order[starts]]
            # Different windows of one hash would hide each other; other factors part them.
            if same_windows(self.words, places[order], self.words, np.repeat(first_places, ends - starts), size).all():
                break
        owners = owners[order]
        sets = owners[starts]
        for k in np.flatnonzero(ends - starts > 1):
            several = np.unique(owners[starts[k] : ends[k]])
            if len(several) > 1:
                known = shared_ids.setdefault(several.tobytes(), len(self.shared))
                if known == len(self.shared):
                    self.shared.append(several)
                sets[k] = len(self.names) + known
        return WindowTable(size, factors, hashes[starts], first_places, sets)

    def owner_names(self, owners: int) -> set[str]:
        """The different names of an owner set; items without one are left out."""
        items = [owners] if owners < len(self.names) else self.shared[owners - len(self.names)]
        return {self.names[k] for k in items} - {None}

    def find(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per window length, the places at which windows occur and their owner sets; -1 stands for an unknown word."""
        unknown = np.concatenate([[0], np.cumsum(ids < 0)])
        for size, factors, hashes, places, owners in self.tables:
            at = np.flatnonzero(unknown[size:] == unknown[: max(len(unknown) - size, 0)])
            sought = window_hashes(ids, at, factors)
            near = np.minimum(np.searchsorted(hashes, sought), len(hashes) - 1)
            hit = hashes[near] == sought
            at, near = at[hit], near[hit]
            hit = same_windows(ids, at, self.words, places[near], size)
            yield size, at[hit], owners[near[hit]]


def window_hashes(ids: np.ndarray, starts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The hash of the window at each of ``starts``: its word numbers times the factors, added up."""
    total = np.zeros(len(starts), np.uint64)
    for k, factor in enumerate(factors):
        term = ids[starts + k].astype(np.uint64)
        term += np.uint64(1)
        term *= factor
        total += term
    return total


def same_windows(ids: np.ndarray, starts: np.ndarray, others: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Whether the words from each of ``starts`` equal those of ``others`` from the place beside it."""
    same = np.ones(len(starts), bool)
    for k in range(size):
        same &= ids[starts + k] == others[places + k]
    return same


def built_windows(items: Broadcast, window: int) -> WindowSet:
    """The windows of a block, built once per Python worker and forgotten together with the broadcast."""
    if not hasattr(items, "windows"):
        items.windows = WindowSet(items.value, window)
    return items.windows


def joined_spans(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping or touching spans as one, in order."""
    out: list[dict[str, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"first": first, "end": end})
    return out


def find_leaks(
    docs: DataFrame, items: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Where benchmark items occur in each text: ``(key, n_words, spans, items)``.

    A window is ``window`` consecutive words of an item, or the whole item if
    it has fewer.  ``spans`` are the word ranges any window covers (first, end
    excluded), ``items`` the different keys, as text, of the items that own
    them; an item without a key marks its spans but is not listed.  A null text
    has no words.  Every row comes back, repeated ones too.
    """
    items = items.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    none = [F.array().cast(FIELDS[c]).alias(c) for c in ("spans", "items")]
    field = field_of(docs, key, text)
    beside = [F.col(f"`{text}`").alias("text")] if field is None else []
    source = "text" if field is None else f"key.{field}"
    found = docs.select(F.col(f"`{key}`").alias("key"), *beside, *none)
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("text", "item"), F.lit(blocks)) == k).collect()
        sent = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in block])
        more = k < blocks - 1
        keep_text = more and field is None
        found = map_texts(found, ["key", source, "spans", "items"],
                          lambda sent=sent, keep_text=keep_text: _searcher(built_windows(sent, window), keep_text),
                          **FIELDS, **({"text": "string"} if keep_text else {}))
        found = saved_table(found, "leaks") if more else found
    return found.withColumnRenamed("key", key)


def _searcher(windows: WindowSet, with_text: bool) -> Callable[[pa.RecordBatch], dict]:
    def search(texts: list[str | None], spans: list[list[dict]], owners: list[list[str]]) -> list[tuple]:
        """Search several texts as one array; a -1 between them keeps windows apart."""
        found = [normal_words(text) for text in texts]
        sizes = np.array([len(words) + 1 for words in found])
        starts = np.cumsum(sizes) - sizes
        known = windows.numbers.get
        ids = np.fromiter((known(word, -1) for words in found for word in (*words, b"")), np.int32, sizes.sum())
        for size, at, sets in windows.find(ids):
            if not len(at):
                continue
            rows = np.searchsorted(starts, at, "right") - 1
            # Windows that overlap or touch are one span; those of two texts never do.
            first = np.flatnonzero(np.append(True, np.diff(at) > size))
            last = np.append(first[1:], len(at)) - 1
            for row, a, b in zip(rows[first].tolist(), (at[first] - starts[rows[first]]).tolist(), (at[last] - starts[rows[first]] + size).tolist()):
                spans[row].append({"first": a, "end": b})
            for pair in np.unique(rows * (1 << 32) + sets).tolist():
                owners[pair >> 32].extend(windows.owner_names(pair & 0xFFFFFFFF))
        return [(len(w), joined_spans([(s["first"], s["end"]) for s in sp]), sorted(set(o))) for w, sp, o in zip(found, spans, owners)]

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        groups = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(1)]) // GROUP_BYTES
        out = []
        for group in np.unique(groups):
            rows = batch.take(np.flatnonzero(groups == group))
            out += search(*(rows.column(c).to_pylist() for c in (1, 2, 3)))
        kinds = (pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string()))
        got = {name: pa.array([row[k] for row in out], kind) for k, (name, kind) in enumerate(zip(FIELDS, kinds))}
        return got | {"text": batch.column(1)} if with_text else got

    return each


def drop_leaking(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """The documents without any benchmark window, with all their columns.

    Every row is judged by its own text, whatever its key.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    return find_leaks(rows, items, window, "doc", f"doc.{text}").filter(F.size("spans") == 0).select("doc.*")
