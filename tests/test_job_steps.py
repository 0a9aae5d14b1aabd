"""Jobs write what they promise: layout, order, replacement and safety of their outputs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from loglens import storage
from loglens.operators.traffic import event_date, event_hour
from loglens.plans import catalog, state
from loglens.sources.lines import read_text_lines

LINE = "path string, line_no bigint, line string"


def _texts(folder: str) -> list[str]:
    return [line for name in sorted(glob.glob(f"{folder}/part-*")) for line in open(name, encoding="utf-8", newline="\n").read().split("\n")[:-1]]


def test_times_far_in_the_future_have_an_hour_and_a_day(spark):
    far = 300_000_000_000_000  # the year 11476
    row = spark.createDataFrame([(far,), (2**63 - 1,)], "timestamp_ms bigint").select(event_hour(), F.unix_date(event_date())).collect()
    assert tuple(row[0]) == ((far // 3_600_000 + 8) % 24, (far + 8 * 3_600_000) // 86_400_000)
    assert row[1][0] == ((2**63 - 1) // 3_600_000 + 8) % 24


def test_clean_days_are_written_and_replaced(spark, tables_small, tmp_path):
    out = str(tmp_path / "web")
    for _ in range(2):
        clean = catalog.clean_access_logs(spark, tables_small, out)
    days = {str(r[0]): r[1] for r in clean.groupBy("log_date").count().collect()}
    assert days
    for day, n in days.items():
        lines = _texts(os.path.join(out, "access", *day.split("-")))
        assert len(lines) == n
        assert all(line.count("\t") >= 11 for line in lines)


def test_referer_counts_and_ranking_are_ordered_files(spark, tables_small, tmp_path):
    out = str(tmp_path / "referers")
    top = catalog.top_referer_job(spark, tables_small, 5, out)
    assert len(glob.glob(f"{out}/counts/part-*")) == len(glob.glob(f"{out}/top/part-*")) == 1
    counts = [line.rsplit("\t", 1) for line in _texts(f"{out}/counts")]
    assert counts == sorted(counts, key=lambda c: c[0].encode())
    best = sorted(counts, key=lambda c: (-int(c[1]), c[0].encode()))[:5]
    assert [line.rsplit("\t", 1) for line in _texts(f"{out}/top")] == best
    assert sorted((r.http_referer, str(r.hits)) for r in top.collect()) == sorted(map(tuple, best))


def test_a_folder_named_twice_counts_twice(spark, tables_small):
    folder = "/warehouse/web/access/2024/02/01"
    once = catalog.referer_count_stage(spark, tables_small, [folder]).agg(F.sum("hits")).first()[0]
    twice = catalog.referer_count_stage(spark, tables_small, [folder, folder]).agg(F.sum("hits")).first()[0]
    assert once and twice == 2 * once


def test_a_late_location_file_does_not_overrule_a_newer_one(spark, tmp_path):
    def land(name: str, path: str, place: str) -> str:
        spark.createDataFrame([(path, 1, f"10.0.0.1\t{place}\tTown")], LINE).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    root = str(tmp_path / "state")
    state.geo_updates_job(spark, root, land("base", "/data/geo/base/a.data", "Old"))
    state.geo_updates_job(spark, root, land("new", "/data/geo/updates/2024-03-10-a.data", "New"))
    late = state.geo_updates_job(spark, root, land("late", "/data/geo/updates/2024-03-05-a.data", "Late")).first()
    assert (late.province, late.updated_on) == ("New", dt.date(2024, 3, 10))


def test_an_output_under_a_matched_input_pattern_is_refused(spark, tmp_path):
    os.makedirs(tmp_path / "web1" / "access")
    with pytest.raises(ValueError, match="contains input"):
        storage.refuse_output_over_inputs(spark, str(tmp_path / "web1"), [str(tmp_path / "web*" / "access")])


def test_a_carriage_return_does_not_end_a_line(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(b"one\r\ntwo\rstill two\n")
    got = [(r.line_no, r.line) for r in read_text_lines(spark, str(tmp_path / "a.log")).orderBy("line_no").collect()]
    assert got == [(1, "one\r"), (2, "two\rstill two")]
