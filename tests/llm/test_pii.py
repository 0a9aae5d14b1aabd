"""Personal data: plain forms against ordinary regular expressions, other forms on held-out texts.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from loglens.llm import pii, queries

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def by_pattern(text: str) -> list[tuple[int, int, int]]:
    def check_digit_fits(digits):
        total = 0
        for k, d in enumerate(reversed(digits)):
            n = int(d) * (2 if k % 2 else 1)
            total += n - 9 if n > 9 else n
        return total % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [(*m.span(), 0) for m in EMAIL.finditer(text)]
    spans += [(*m.span(), 1) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    spans += [(*m.span(), 2) for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and check_digit_fits(digits(m))]
    spans += [(*m.span(), 3) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(spans, key=lambda s: (s[0], s[2]))


@pytest.mark.parametrize("alphabet", ["a1.@", "12. -+", "0123456789 -", "+1(). 2345x", "é@a.b-_%", "0.12+@a "])
def test_plain_forms_equal_the_patterns(alphabet):
    rng = random.Random(alphabet)
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(70)))
        assert pii.plain_spans(text)[0] == by_pattern(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "+1" + "(" * 10**6, "1." * 10**5, "a@" * 10**5, " at " * 10**5, "a." * 10**5 + "@b"):
        pii.plain_spans(text)
        pii.possible_spans(text)


def test_best_spans_equal_a_search_of_all_sets():
    rng = random.Random(4)
    for _ in range(300):
        spans = sorted(((a, a + rng.randrange(1, 6), 0, rng.uniform(-1, 2)) for a in rng.choices(range(12), k=8)), key=lambda s: (s[1], s[0]))
        best = 0.0
        for chosen in range(1 << len(spans)):
            some = [s for k, s in enumerate(spans) if chosen >> k & 1]
            if all(a[1] <= b[0] for a, b in zip(some, some[1:])):
                best = max(best, sum(s[3] for s in some))
        scores = {s[:3]: max(t[3] for t in spans if t[:3] == s[:3]) for s in spans}
        assert sum(scores[s] for s in pii.best_spans(spans)) == pytest.approx(best)


def letters(spark, n, seed):
    """Texts that each hold one plain find of some kind, or none."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    words = lambda: " ".join(rng.choices(["please", "write", "to", "him", "or", "call", "from", "there", "été"], k=6))

    def card():
        body = digits(15)
        return next(body + d for d in "0123456789" if pii.luhn(body + d))

    makers = [lambda: f"{rng.choice(['anna', 'bo.li', 'k7'])}@{rng.choice(['mail', 'web-1'])}.{rng.choice(['org', 'co.uk'])}",
              lambda: ".".join(str(rng.randrange(256)) for _ in range(4)), card, lambda: f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}",
              lambda: f"order {digits(6)}"]
    return [(k, f"{words()} ", makers[k % 5](), f" {words()}", k % 5 if k % 5 < 4 else None) for k in range(n)]


def test_other_forms_are_found_in_held_out_texts(spark):
    known = letters(spark, 600, 1)
    docs = spark.createDataFrame([(k, a + f + b) for k, a, f, b, _ in known], "doc_id long, text string")
    model = pii.fit_spans(docs)
    right = total = wrong = clean = 0
    for _, before, found, after, kind in letters(spark, 400, 2):
        if kind is None:
            clean += 1
            wrong += bool(model.find(before + found + after)[1])
            continue
        for k in range(len(pii.REWRITTEN[kind])):
            text = before + pii.rewrite(kind, found, k) + after
            plain, added = model.find(text)
            total += 1
            right += plain + added == [(len(before), len(text) - len(after), kind)]
    assert right / total > 0.9 and wrong / clean < 0.05


def test_rows_without_text_extra_columns_and_masks(spark):
    rows = [(1, None, "s"), (1, "", "s"), (None, "é a@b.org +1 (017) 555-7713 170.106.47.218", "s"), (2, "x " * 50_000 + "a@b.org", "s"), (2, "a@b.org", "s"), (2, "a@b.org", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    nothing = pii.fit_spans(docs.limit(0))
    assert not nothing.weights.any()
    got = pii.find_personal_data(docs, nothing)
    assert got.columns == ["doc_id", "spans"]
    spans = sorted([(r.doc_id or 0, [tuple(s) for s in r.spans]) for r in got.collect()])
    mail = ("email", 0, 7, True)
    assert spans == [(0, [("email", 2, 9, True), ("ip", 28, 42, True)]), (1, []), (1, []), (2, [mail]), (2, [mail]), (2, [("email", 100_000, 100_007, True)])]
    assert pii.find_personal_data(docs.limit(0), nothing).isEmpty()
    one = spark.sql("SELECT 'né a@b.c +1' AS text, array(named_struct('kind', 'email', 'start', 3L, 'end', 8L), named_struct('kind', 'ip', 'start', 5L, 'end', 8L)) AS spans")
    assert one.select(pii.mask(F.col("text"), F.col("spans"))).first()[0] == "né <email> +1"


def test_report_counts_and_digests(spark, tmp_path):
    texts = [before + found + after for _, before, found, after, _ in letters(spark, 60, 3)]
    texts = [None, "", *texts, "é a@b.org c@d.org +1 (017) 555-7713, 10.0.0.1 or 4111 1111 1111 1111"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    for doc, text in enumerate(texts):
        spans = by_pattern(text or "")
        named = [f"{pii.KINDS[kind]}:{start}:{end}" for start, end, kind in spans]
        assert got[doc][1:5] == tuple(sum(s[2] == kind for s in spans) for kind in range(4))
        assert got[doc].base_sha256 == sha256(",".join(named).encode()).hexdigest()
        assert set(named) <= set(got[doc].spans.split(","))
    assert got[len(texts) - 1][1:5] == (2, 1, 1, 1)
