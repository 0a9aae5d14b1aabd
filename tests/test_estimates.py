"""Estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

from collections import Counter

from loglens.operators.approx import approx_heavy_referers
from loglens.plans import catalog


def test_daily_visitor_estimates_within_five_percent(spark, tables_medium):
    exact = {r.log_date: r.visitors for r in catalog.daily_active_visitors(spark, tables_medium).collect()}
    est = {r.log_date: r.visitors_estimate for r in catalog.approx_daily_active_visitors(spark, tables_medium).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_address_estimates_within_five_percent(spark, tables_medium):
    kept = catalog.read_raw_access(spark, tables_medium).filter("field_count >= 10").collect()
    exact = {}
    for r in kept:
        day = r.path.split("access/")[1][:10].replace("/", "-")
        exact.setdefault(day, set()).add(r.ip.split(" ")[0])
    est = {str(r.log_date): r.addresses_estimate for r in catalog.approx_distinct_addresses_by_day(spark, tables_medium).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - len(exact[d])) <= 0.05 * len(exact[d]) for d in exact)


def test_heavy_referers_exact_set(spark, tables_medium):
    hits = {r.http_referer: r.hits for r in catalog.referer_hits(spark, tables_medium).collect()}
    n = sum(hits.values())
    got = {r.http_referer: r.hits_estimate for r in catalog.approx_heavy_referers(spark, tables_medium).collect()}
    assert set(got) == {k for k, v in hits.items() if v >= 0.01 * n}
    assert all(abs(got[k] - hits[k]) <= 0.001 * n for k in got)


def test_heavy_referers_with_one_dominant_value(spark):
    """One referer holds half of all lines, 2% fall to another, and half of the tasks get no line."""
    rows = [("big",)] * 5000 + [("some",)] * 200 + [(f"rare{k}",) for k in range(4800)]
    kept = spark.createDataFrame(rows, "http_referer string").coalesce(1).union(spark.createDataFrame([], "http_referer string"))
    got = {r.http_referer: r.hits_estimate for r in approx_heavy_referers(kept).collect()}
    assert got == {"big": 5000.0, "some": 200.0}



def test_quantiles_rank_condition(spark, tables_medium):
    kept = catalog.read_raw_access(spark, tables_medium).filter("field_count >= 10").collect()
    per_day = {}
    for r in kept:
        day = r.path.split("access/")[1][:10].replace("/", "-")
        key = (r.mid, r.user_id)
        per_day.setdefault(day, Counter())[key] += 1
    for r in catalog.approx_visitor_hits_quantiles(spark, tables_medium).collect():
        counts = sorted(per_day[str(r.log_date)].values())
        v = len(counts)
        assert r.visitors == v
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, c in enumerate(counts) if c == got]
            assert ranks and min(abs(k - q * v) for k in ranks) <= 0.01 * v + 1
