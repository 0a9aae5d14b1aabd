"""The draw of documents that look like a target, against a plain re-computation."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from loglens.llm import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, target, percent, max_run, min_words, seed, buckets):
    def found(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[k : k + n]) for n in range(1, max_run + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(found(text)[1])
    for text in target:
        t.update(found(text)[1])
    ns, nt = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (ns + buckets) / ((s[b] + 1) * (nt + buckets))))
    rows = []
    for key, text in docs:
        n_words, used = found(text)
        weight = sum(map(gain, used)) // len(used) if used else 0
        h = int(sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append((key, n_words, len(used), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is not None, r[0] or 0, r[2]))
    drawn = able[: len(able) * percent // 100]
    return Counter([(*r, k) for k, r in enumerate(drawn, 1)] + [(*r, None) for r in able[len(drawn) :]] + [(*r, None) for r in rows if r[1] < min_words])


def texts(rng, n):
    words = ["Alpha", "beta", "été", "ÉTÉ", "x1", "漢字", "don't", "a-b", "\n", "zeta\x00eta", "7"]
    return [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(n)]


@pytest.mark.parametrize("max_run, segment_rows", [(1, 7), (2, 40)])
def test_draw_equals_a_plain_one(spark, monkeypatch, max_run, segment_rows):
    monkeypatch.setattr(resample, "SLICE_BYTES", 500)
    rng = random.Random(max_run)
    # Copies, ties, rows without text or key, one long text, and columns named like those of the result.
    docs = [*enumerate(texts(rng, 150)), (3, "again and again " * 9), (None, None), (None, "beta " * 30), (200, ""), (201, "word " * 5000), (7, None), (7, None)]
    docs += [docs[5]] * 4
    rows = [(k, t, "kept", 1) for k, t in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, rank string, score int").repartition(5)
    target = [*texts(rng, 10), None]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    counted = resample.bucket_gains(resample.bucket_counts(table, "text", max_run, 50), resample.bucket_counts(items, "text", max_run, 50))
    scored = resample.score_documents(table, counted, max_run, 11, "doc_id", "text").withColumnRenamed("doc_id", "key")
    got = resample.rank_highest(scored.withColumn("eligible", scored.n_words >= 5), 30, segment_rows).drop("eligible")
    assert Counter(tuple(r) for r in got.collect()) == plain(docs, target, 30, max_run, 5, 11, 50)


def test_whole_draw_and_empty_tables(spark):
    docs = spark.createDataFrame([(k, f"w{k % 7} " * (15 + k % 20)) for k in range(90)], "doc_id long, text string")
    items = spark.createDataFrame([("w3 w3 w4",)], "text string")
    got = resample.resample(docs, items)
    assert Counter(tuple(r) for r in got.collect()) == plain([tuple(r) for r in docs.collect()], ["w3 w3 w4"], 10, 1, 20, 2024, 10_000)
    assert resample.resample(docs.limit(0), items).isEmpty()
    assert resample.resample(docs, items.limit(0)).count() == 90
