"""Growth, overlap, rising referers, page templates and click paths on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from loglens.operators.bitmaps import day_bitmaps, merge_bitmaps, retention_after
from loglens.operators.overlap import save_visitor_sketches, visitor_overlap
from loglens.operators.paths import frequent_page_paths
from loglens.operators.referers import rising_referers
from loglens.operators.retention import weekly_growth
from loglens.operators.templates import request_templates
from loglens.plans.state import update_day_bitmaps

DAY = dt.date(2024, 1, 1)  # a Monday
SEEN = "mid string, user_id string, log_date date"


def _visits(seed: int, days: int, people: int = 25) -> list[tuple]:
    rng = random.Random(seed)
    return [(f"m{rng.randrange(people)}", rng.choice("01"), DAY + dt.timedelta(rng.randrange(days))) for _ in range(300)]


@pytest.mark.parametrize("k", [1, 63, 64, 70, 130])
def test_retention_from_bits(spark, k):
    rows = _visits(k, 200)
    halves = [day_bitmaps(spark.createDataFrame(part, SEEN)) for part in (rows[:200], rows[100:])]
    got = {r.log_date: (r.visitors, r.retained) for r in retention_after(merge_bitmaps(*halves), k).collect()}
    seen, last = set(rows), max(r[2] for r in rows)
    want = {}
    for day in {r[2] for r in rows}:
        if day + dt.timedelta(k) <= last:
            people = [r for r in seen if r[2] == day]
            want[day] = len(people), sum((m, u, day + dt.timedelta(k)) in seen for m, u, _ in people)
    assert got == want


def test_stored_bits_do_not_change_when_a_log_comes_again(spark, tmp_path):
    first, second = (spark.createDataFrame(_visits(k, 20), SEEN) for k in (1, 2))
    for log in (first, second, first):
        stored = update_day_bitmaps(spark, str(tmp_path / "bits"), log)
    want = day_bitmaps(first.unionByName(second))
    assert {tuple(r) for r in stored.collect()} == {tuple(r) for r in want.collect()}


def test_weeks_add_up(spark):
    rows = [("a", [0, 8]), ("b", [1, 30]), ("c", [29]), ("a", [8, 15])]
    days = spark.createDataFrame([(m, "0", [DAY + dt.timedelta(d) for d in ds]) for m, ds in rows], "mid string, user_id string, active_dates array<date>")
    got = [tuple(r)[1:] for r in weekly_growth(days).orderBy("week_start").collect()]
    assert got == [(2, 2, 0, 0, 0), (1, 0, 1, 0, 1), (1, 0, 1, 0, 0), (0, 0, 0, 0, 1), (2, 1, 0, 1, 0)]


def test_overlap_is_estimated_from_saved_sketches(spark, tmp_path):
    folder, n = str(tmp_path / "sketches"), 200_000
    log = lambda day, first: spark.range(first, first + n).selectExpr("cast(id AS string) AS mid", "'0' AS user_id", f"date'2024-03-{day:02d}' AS log_date")
    save_visitor_sketches(log(1, 0).unionByName(log(2, n // 2)), folder)
    save_visitor_sketches(log(3, 5 * n), folder)  # a new day leaves the others alone
    got = {(r.first_date.day, r.second_date.day): (r.both_estimate, r.either_estimate) for r in visitor_overlap(spark, folder).collect()}
    for days, both, either in [((1, 2), n / 2, 1.5 * n), ((1, 3), 0, 2 * n), ((2, 3), 0, 2 * n)]:
        assert got[days] == (pytest.approx(both, abs=0.02 * either), pytest.approx(either, rel=0.02))
    assert len(got) == 3


def test_a_jump_is_found_and_steady_referers_are_not(spark):
    hits = [(day, name) for day in range(1, 21) for name, n in (("steady", 20), ("jump", 2 if day < 13 else 15), ("gone", 9 if day < 6 else 0)) for _ in range(n)]
    rows = [(f"p{day}", k, dt.date(2024, 3, day), name) for k, (day, name) in enumerate(hits)]
    log = spark.createDataFrame(rows + rows[:50], "path string, line_no int, log_date date, http_referer string")
    got = {r.http_referer: r for r in rising_referers(log).collect()}
    assert (got["jump"].changed_on.day, got["jump"].rising, got["steady"].rising) == (13, True, False)
    assert (got["gone"].changed_on.day, got["gone"].share_after, got["gone"].rising) == (6, 0.0, False)
    assert rising_referers(log.filter("log_date = date'2024-03-02'")).isEmpty()


def test_changing_values_become_wildcards(spark):
    targets = [f"/item?id={k}" for k in range(6)] * 2 + [f"/v{k}/list" for k in range(3)] + ["/a?x=&y=1", "/a?x=b&y=1", "/item", " ", "/item?id=*"]
    found = request_templates(spark.createDataFrame([(t,) for t in targets], "http_request string"))
    assert {tuple(r) for r in found.collect()} == {
        ("/item?id=*", 13, 7), *((f"/v{k}/list", 1, 1) for k in range(3)), ("/a?x=&y=1", 1, 1), ("/a?x=b&y=1", 1, 1), ("/item", 1, 1)}


def test_paths_equal_a_plain_count(spark):
    rng, rows, visits = random.Random(8), [], []
    for m in range(30):
        now, visit = 0, []
        for k in range(rng.choice([1, 2, 5, 12])):
            now += rng.choice([0, 3, 10, 11])
            page = rng.choice("aab")
            rows.append((f"f{m}", k, f"m{m}", "0", f"/{page}?{k}", "-", now))
            if visit and now - visit[-1][0] > 10:
                visits.append(visit)
                visit = []
            visit.append((now, f"/{page}"))
        visits.append(visit)
    held = Counter(p for v in visits for p in {tuple(x[1] for x in v[i:j]) for i in range(len(v)) for j in range(i + 2, len(v) + 1)})
    log = spark.createDataFrame(rows + rows[:9], "path string, line_no int, mid string, user_id string, http_request string, http_referer string, timestamp_ms long")
    got = {tuple(r.pages): r.visits for r in frequent_page_paths(log, 40, 10).collect()}
    assert got == {p: n for p, n in held.items() if n >= 2 and n * 40 >= len(visits)}
    assert max(map(len, got)) > 3
