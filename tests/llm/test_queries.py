"""The reports over whole tables, and the pipeline, on small landed tables against plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from loglens.llm import queries

BLANKS = " \t\n\x0b\f\r"
LEAK = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Made-up documents: shared lines, copies, leaks, three sources, and rows without text."""
    rng, folder = random.Random(6), str(tmp_path_factory.mktemp("tables"))
    words = {"en": ["the", "of", "house", "walks", "green", "over"], "de": ["der", "und", "haus", "läuft", "grün", "über"]}
    texts = []
    for k in range(150):
        lang = "de" if k % 3 == 0 else "en"
        body = "\n".join(" ".join(rng.choices(words[lang], k=9)) + f" {k}x{j}" for j in range(4))
        texts.append((k, body + ("\n All rights RESERVED" if k % 4 == 0 else "") + (f"\nsee: {LEAK}" if k % 25 == 1 else ""), lang, ["a", "b", None][k % 7 % 3]))
    texts += [(200, texts[5][1], "en", "a"), (201, None, None, "b"), (202, "", "en", "b"), (203, LEAK.upper(), None, "a")]
    docs = [(k, t, lang, source, len(t or "")) for k, t, lang, source in texts]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([("i1", LEAK), ("i2", "see one"), ("i0", f"x {LEAK}"), ("i3", None)], "item_id string, text string"),
        "labels": ([(k, int(k % 5 > 0), int(k % 9 == 0)) for k in range(150)], "doc_id long, quality int, toxic int"),
        "pages": ([(1, "u", f"<p>{LEAK} &amp; more</p>"), (2, "v", None)], "page_id long, url string, html string"),
    }
    for name, (rows, kind) in tables.items():
        spark.createDataFrame(rows, kind).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, docs


def _words(text):
    return [w for w in re.split("[^0-9a-z\x80-\U0010ffff]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) if w]


def test_pages_and_lines(spark, landed):
    folder, docs = landed
    assert {tuple(r) for r in queries.page_main_texts(spark, folder).collect()} == {(1, "u", f"{LEAK} & more", len(LEAK) + 7), (2, "v", "", 0)}
    key = lambda line: line.strip(BLANKS).lower()
    common = Counter(k for _, t, *_ in docs for k in {key(x) for x in (t or "").split("\n")} if k)
    want = set()
    for doc, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if common[key(x)] < 10]
        want.add((doc, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()))
    assert {tuple(r) for r in queries.common_line_removal(spark, folder).collect()} == want
    assert any(row[2] for row in want)


def test_leaks(spark, landed):
    folder, docs = landed
    items = {"i1": _words(LEAK), "i2": ["see", "one"], "i0": ["x", *_words(LEAK)]}
    windows = {(name, tuple(w[k : k + 10])) for name, w in items.items() for k in range(max(1, len(w) - 9))}
    want = set()
    for doc, text, *_ in docs:
        found, hit, owners = _words(text), set(), set()
        for name, window in windows:
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    owners.add(name)
        want.add((doc, len(found), len(hit), len(owners), sha256(",".join(sorted(owners)).encode()).hexdigest(), bool(hit)))
    assert {tuple(r) for r in queries.benchmark_leaks(spark, folder).collect()} == want


def test_statistics_mix_and_personal_data(spark, landed):
    folder, docs = landed
    sizes = {doc: len((text or "").split()) for doc, text, *_ in docs}
    judged = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    for doc, text, *_ in docs:
        w = (text or "").split()
        spots = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {k + j for k in range(len(w) - 7) if spots[tuple(w[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if x.strip(BLANKS)]
        r = judged[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "") and r.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
        assert not (r.base_failed and r.kept)
    mix = queries.source_mixture(spark, folder).collect()
    assert {r.doc_id: r.size for r in mix} == sizes and all(r.taken <= 2 * r["size"] for r in mix)
    for source in ("a", "b", None):
        mine = [r for r in mix if docs[[d[0] for d in docs].index(r.doc_id)][3] == source]
        assert sum(r.taken for r in mine) == pytest.approx(mine[0].target, rel=0.02)
        assert {r.source_size for r in mine} == {sum(r["size"] for r in mine)}
    clean = queries.personal_data(spark, folder).collect()
    assert len(clean) == len(docs) and {(r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in clean} == {(0, 0, 0, 0, "")}


def test_learned_reports_hold_out_a_fifth(spark, landed):
    import zlib

    folder, docs = landed
    for report, columns in ((queries.document_languages, ["lang_pred", "score"]), (queries.document_toxicity, ["score", "predicted"])):
        rows = {r.doc_id: r for r in report(spark, folder).collect()}
        assert all(rows[d[0]].held_out == (zlib.crc32(str(d[0]).encode()) % 5 == 0) and 0 <= rows[d[0]].score <= 1 for d in docs)
        assert set(columns) < set(next(iter(rows.values())).asDict())


def test_pipeline_keeps_what_it_should(spark, landed):
    folder, docs = landed
    mixed = corpus_pipeline.run(spark, folder)
    texts: dict[int, str] = {}
    for r in mixed.collect():
        texts[r.doc_id] = f"{texts.get(r.doc_id, '')} {r.text}"
    leaking = {d[0] for d in docs if LEAK in (d[1] or "").lower()}
    assert not set(texts) & (leaking | {200, 201, 202})  # leaks, a copy, and texts without words are gone
    assert len(texts) > 100
    assert not any("rights" in text for text in texts.values())
    assert all(set(text.split()) <= set(docs[doc][1].split()) for doc, text in texts.items())
