"""The nightly run: whole days or nothing, replaced days, and the day before's retention."""

from __future__ import annotations

import datetime as dt

import pytest

from loglens.plans import nightly
from loglens.plans.nightly import NightlyOutput, nightly_job
from loglens.sources.access import read_clean_access
from loglens.sources.lines import read_text_lines

LINE = "path string, line_no bigint, line string"
GEO = [("/data/geo/base/a.data", 1, "10.0.0.1\tNorth\tTown")]


def _day(day: int, people: str, referer: str = "-", bad: int = 0) -> list[tuple]:
    """Made-up access lines of one day: one per letter in ``people``, and ``bad`` short ones."""
    path = f"/logs/access/2024/03/{day:02d}/a.log"
    lines = [f"1000\t10.0.0.1\t{mid}\t0\t1\tGET /x HTTP/1.1\t200\t{referer}\tagent\t{k}" for k, mid in enumerate(people)] + ["short\tline"] * bad
    return [(path, k, line) for k, line in enumerate(lines, 1)]


@pytest.fixture
def run(spark, tmp_path):
    geo = str(tmp_path / "geo")
    spark.createDataFrame(GEO, LINE).write.parquet(geo)
    number = iter(range(100))

    def go(*days, n=10):
        raw = str(tmp_path / f"raw{next(number)}")
        spark.createDataFrame([row for day in days for row in day], LINE).write.parquet(raw)
        return {r[0].day: tuple(r[1:]) for r in nightly_job(spark, raw, geo, str(tmp_path / "site"), n).collect()}

    return go


@pytest.mark.parametrize("step", ["_write_days", "publish"])
def test_a_stopped_run_shows_nothing(spark, run, tmp_path, monkeypatch, step):
    before = run(_day(1, "ab"))
    site = NightlyOutput(spark, str(tmp_path / "site"))
    folders = {o: site.day_folders(o) for o in ("clean", "dropped", "referers", "visitors")}
    owner = NightlyOutput if step == "publish" else nightly
    real, calls = getattr(owner, step), []

    def stop(*args, **kwargs):
        calls.append(1)
        if len(calls) == (1 if step == "publish" else 2):
            raise KeyboardInterrupt
        return real(*args, **kwargs)

    monkeypatch.setattr(owner, step, stop)
    with pytest.raises(KeyboardInterrupt):
        run(_day(1, "xyz"), _day(2, "a"))
    monkeypatch.undo()
    assert {r[0].day: tuple(r[1:]) for r in nightly.read_site_reports(spark, str(tmp_path / "site")).collect()} == before
    assert {o: site.day_folders(o) for o in folders} == folders
    assert run(_day(1, "xyz"), _day(2, "x"))[1] == (3, 0, 3, 1, ["-"])


def test_referer_files_are_sorted(spark, run, tmp_path):
    run(*([(p, 100 * k + n, line) for p, n, line in _day(day, "ab", f"r{k * 7 % 10}")] for day in (1, 2, 3) for k in range(10)))
    for folder in NightlyOutput(spark, str(tmp_path / "site")).day_folders("referers"):
        lines = [r.line for r in read_text_lines(spark, folder).orderBy("path", "line_no").collect()]
        assert lines == [f"r{k}\t2" for k in range(10)]
