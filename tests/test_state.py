"""Versioned state, resumable backfill and update merging."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.plans import catalog
from loglens.plans.backfill import backfill_clean, published_days
from loglens.plans.state import geo_updates_job, merge_geo_updates, read_state, seed_visitor_days, upsert_visitor_days_job
from loglens.schemas import CLEAN_RECORD_COLUMNS
from loglens.tables import TableFolder


class Stop(Exception):
    pass


def test_backfill_resumes_without_losing_or_doubling(spark, tables_small, tmp_path):
    t = TableFolder(spark, tables_small)
    out = str(tmp_path / "backfill")
    seen = []

    def stop_after_two(day):
        seen.append(day)
        if len(seen) == 2:
            raise Stop()

    with pytest.raises(Stop):
        backfill_clean(spark, t.path("access_log"), t.path("geo_lines"), out, after_day=stop_after_two, parallel_days=1)
    assert len(published_days(spark, out)) == 2
    result = backfill_clean(spark, t.path("access_log"), t.path("geo_lines"), out)
    expected = catalog.clean_access_logs(spark, tables_small)
    assert Counter(tuple(r) for r in result.select(*CLEAN_RECORD_COLUMNS).collect()) == Counter(
        tuple(r) for r in expected.select(*CLEAN_RECORD_COLUMNS).collect()
    )


def test_backfill_day_range(spark, tables_small, tmp_path):
    t = TableFolder(spark, tables_small)
    first, last = dt.date(2024, 3, 3), dt.date(2024, 3, 5)
    result = backfill_clean(spark, t.path("access_log"), t.path("geo_lines"), str(tmp_path / "b"), first, last)
    expected = catalog.clean_access_logs(spark, tables_small).filter(F.col("log_date").between(first, last))
    assert result.count() == expected.count()


def test_upsert_visitor_days_is_idempotent(spark, tables_odd, tmp_path):
    t = TableFolder(spark, tables_odd)
    root = str(tmp_path / "days")
    seed_visitor_days(spark, root, t.path("visitor_day_lines"), fmt="parquet")
    first = upsert_visitor_days_job(spark, root, t.path("clean_log"))
    want = {(r.mid, r.user_id): (tuple(r.active_dates), r.is_new) for r in catalog.upsert_visitor_days(spark, tables_odd).collect()}
    got = {(r.mid, r.user_id): (tuple(r.active_dates), r.is_new) for r in first.collect()}
    assert got == want
    again = upsert_visitor_days_job(spark, root, t.path("clean_log"))
    assert {(r.mid, r.user_id): tuple(r.active_dates) for r in again.collect()} == {k: v[0] for k, v in want.items()}
    assert not any(r.is_new for r in again.collect())


def test_geo_updates_applied_twice_change_nothing(spark, tables_odd, tmp_path):
    t = TableFolder(spark, tables_odd)
    root = str(tmp_path / "geo")
    lines = t.lines("geo_lines")
    expected = {tuple(r) for r in merge_geo_updates(lines).collect()}
    first = {tuple(r) for r in geo_updates_job(spark, root, t.path("geo_lines")).collect()}
    assert first == expected
    updates_only = lines.filter(F.col("path").contains("/geo/updates/"))
    upd_path = str(tmp_path / "updates.parquet")
    updates_only.write.parquet(upd_path)
    again = {tuple(r) for r in geo_updates_job(spark, root, upd_path).collect()}
    assert again == expected
    exact = {(r.ip, r.province, r.city) for r in catalog.read_geo_table(spark, tables_odd).collect()}
    assert {(ip, p, c) for ip, p, c, _ in again} == exact
    assert read_state(spark, root + "/table") is not None
    # An older update file applied after newer ones is skipped.
    oldest = updates_only.select(F.min("path")).first()[0]
    old_path = str(tmp_path / "old.parquet")
    lines.filter(F.col("path") == oldest).write.parquet(old_path)
    assert {tuple(r) for r in geo_updates_job(spark, root, old_path).collect()} == expected


def test_backfill_of_text_files_reads_each_day(spark, tables_small, tmp_path):
    raw = TableFolder(spark, tables_small).lines("access_log")
    day_paths = sorted(r.path for r in raw.select("path").distinct().collect())[:3]
    root = tmp_path / "logs"
    for p in day_paths:
        rows = sorted((r.line_no, r.line) for r in raw.filter(F.col("path") == p).dropDuplicates(["line_no"]).collect())
        target = root / p.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("".join(line + "\n" for _, line in rows), encoding="utf-8")
    geo_path = TableFolder(spark, tables_small).path("geo_lines")
    out = backfill_clean(spark, str(root), geo_path, str(tmp_path / "b"), fmt="text", geo_fmt="parquet")
    want = catalog.clean_access_logs(spark, tables_small).filter(F.col("path").isin(day_paths)).dropDuplicates(["path", "line_no"])
    cols = ["log_date", "app_id", "province", "city", "mid", "user_id", "status", "http_request", "timestamp_ms"]
    assert Counter(tuple(r) for r in out.select(*cols).collect()) == Counter(tuple(r) for r in want.select(*cols).collect())


def test_concurrent_backfill_resumes(spark, tables_small, tmp_path):
    t = TableFolder(spark, tables_small)
    out = str(tmp_path / "backfill")

    def stop(day):
        raise Stop()

    with pytest.raises(Stop):
        backfill_clean(spark, t.path("access_log"), t.path("geo_lines"), out, after_day=stop, parallel_days=4)
    assert 1 <= len(published_days(spark, out)) < 28
    result = backfill_clean(spark, t.path("access_log"), t.path("geo_lines"), out, parallel_days=4)
    expected = catalog.clean_access_logs(spark, tables_small)
    assert Counter(tuple(r) for r in result.select(*CLEAN_RECORD_COLUMNS).collect()) == Counter(
        tuple(r) for r in expected.select(*CLEAN_RECORD_COLUMNS).collect()
    )
