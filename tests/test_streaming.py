"""Streaming jobs: restarts from checkpoints and replayed batches change nothing."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from loglens.plans import catalog
from loglens.schemas import CLEAN_RECORD_COLUMNS
from loglens.streaming import jobs, places
from loglens.streaming.tables import BatchTable, KeyedTable
from loglens.tables import TableFolder


def _land(spark, lines, landing, paths):
    """Land the rows of ``paths`` as one new file in ``landing``."""
    tmp = landing + "-tmp-" + str(len(os.listdir(landing)) if os.path.exists(landing) else 0)
    lines.filter(F.col("path").isin(paths)).coalesce(1).write.parquet(tmp)
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(tmp):
        if name.startswith("part-"):
            os.rename(os.path.join(tmp, name), os.path.join(landing, f"{len(os.listdir(landing)):04d}-{name}"))


def _split_paths(lines):
    paths = sorted(r.path for r in lines.select("path").distinct().collect())
    half = len(paths) // 2
    return paths[:half], paths[half:]


def test_referer_stream_and_retention_stream_after_restart(spark, tables_small, tmp_path):
    lines = TableFolder(spark, tables_small).lines("access_log")
    first, second = _split_paths(lines)
    landing = str(tmp_path / "landing")
    _land(spark, lines, landing, first)
    jobs.await_all([jobs.start_referer_hits_stream(spark, landing, str(tmp_path / "ref"), str(tmp_path / "ck1"))])
    jobs.await_all([jobs.start_next_day_retention_stream(spark, str(tmp_path / "ret"), landing, str(tmp_path / "ck2"))])
    _land(spark, lines, landing, second)
    jobs.await_all([jobs.start_referer_hits_stream(spark, landing, str(tmp_path / "ref"), str(tmp_path / "ck1"))])
    jobs.await_all([jobs.start_next_day_retention_stream(spark, str(tmp_path / "ret"), landing, str(tmp_path / "ck2"))])
    got = {tuple(r) for r in jobs.read_referer_hits_stream(spark, str(tmp_path / "ref")).collect()}
    assert got == {tuple(r) for r in catalog.referer_hits(spark, tables_small).collect()}
    ret = {tuple(r) for r in jobs.read_table(spark, str(tmp_path / "ret" / "report")).collect()}
    assert ret == {tuple(r) for r in catalog.next_day_retention(spark, tables_small).collect()}


def test_dedupe_stream_remembers_positions(spark, tables_small, tmp_path):
    lines = TableFolder(spark, tables_small).lines("access_log")
    first, _ = _split_paths(lines)
    landing = str(tmp_path / "landing")
    _land(spark, lines, landing, first)
    _land(spark, lines, landing, first)  # the same files delivered again
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.await_all([jobs.start_dedupe_stream(spark, landing, out, ck)])
    got = Counter(tuple(r) for r in spark.read.parquet(out).select("path", "line_no", "line").collect())
    assert set(got.values()) == {1}
    assert len(got) == lines.filter(F.col("path").isin(first)).select("path", "line_no").distinct().count()


def test_batch_table_skips_replayed_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"))
    assert table.commit(spark.createDataFrame([("a", 1)], "k string, n long"), 0)
    assert not table.commit(spark.createDataFrame([("a", 99)], "k string, n long"), 0)
    assert table.commit(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    assert [tuple(r) for r in table.read().collect()] == [("a", 2)]


def test_position_ranges():
    import numpy as np

    from loglens.streaming.positions import merge_ranges, runs, unseen

    assert runs(np.array([1, 2, 3, 7, 8, 10])) == [(1, 3), (7, 8), (10, 10)]
    assert merge_ranges([(5, 9), (1, 3), (4, 4), (20, 21)]) == [(1, 9), (20, 21)]
    assert unseen(np.array([0, 1, 3, 4, 9, 10, 11]), [(1, 3), (9, 10)]).tolist() == [True, False, False, True, False, False, True]


def test_live_geo_stream_uses_committed_table(spark, tables_small, tmp_path):
    t = TableFolder(spark, tables_small)
    geo_lines = t.lines("geo_lines")
    geo_landing = str(tmp_path / "geo-landing")
    for p in sorted(r.path for r in geo_lines.select("path").distinct().collect()):
        _land(spark, geo_lines, geo_landing, [p])
    lines = t.lines("access_log")
    landing = str(tmp_path / "landing")
    first, second = _split_paths(lines)
    _land(spark, lines, landing, first)
    _land(spark, lines, landing, second)
    geo_root, out = str(tmp_path / "geo"), str(tmp_path / "out")
    jobs.await_all([jobs.start_geo_update_stream(spark, geo_landing, geo_root, str(tmp_path / "ck-geo"))])
    exact = {tuple(r) for r in catalog.read_geo_table(spark, tables_small).collect()}
    assert {(r.ip, r.province, r.city) for r in jobs.read_table(spark, geo_root).collect()} == exact
    jobs.await_all([jobs.start_live_geo_clean_stream(spark, landing, geo_root, out, str(tmp_path / "ck-clean"))])
    got = Counter(tuple(r) for r in jobs.read_log(spark, out).select(*CLEAN_RECORD_COLUMNS).collect())
    want = Counter(tuple(r) for r in catalog.clean_access_logs(spark, tables_small).select(*CLEAN_RECORD_COLUMNS).collect())
    assert got == want


def test_final_hours_are_emitted_once(spark, tables_small, tmp_path):
    lines = TableFolder(spark, tables_small).lines("access_log")
    landing, live, final = (str(tmp_path / n) for n in ("landing", "live", "final"))
    for half in _split_paths(lines):
        _land(spark, lines, landing, half)
        jobs.await_all([jobs.start_final_hourly_status_stream(spark, landing, final, str(tmp_path / "ck-final"))])
    jobs.await_all([jobs.start_hourly_status_stream(spark, landing, live, str(tmp_path / "ck-live"))])
    every = {tuple(r) for r in jobs.read_table(spark, live).collect()}
    done = [tuple(r) for r in spark.read.parquet(final).collect()]
    assert done and len(done) == len(set(done)) and set(done) < every
    assert max(r[0] for r in done) < max(r[0] for r in every)


def test_keyed_table_rewrites_only_touched_parts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], parts=16)
    assert table.read() is None
    assert table.upsert(spark.range(200).selectExpr("id AS k", "0 AS n"), 0)
    before = table.folders()
    one = spark.createDataFrame([(7, 5)], "k long, n int")
    assert table.upsert(one, 1) and not table.upsert(one, 1)
    assert table.upsert(one.limit(0), 2)
    assert sum(folder != before[part] for part, folder in table.folders().items()) == 1
    assert {r.k: r.n for r in table.read().collect()} == {k: 5 * (k == 7) for k in range(200)}


GEO = "/data/geo/updates/2024-03-{:02d}-a.data"


def _land_rows(spark, rows, landing, name):
    """One file with made-up lines ``(path, line)``."""
    os.makedirs(landing, exist_ok=True)
    table = spark.createDataFrame([(path, k, line) for k, (path, line) in enumerate(rows, 1)], "path string, line_no bigint, line string")
    table.toPandas().to_parquet(os.path.join(landing, f"{name}.parquet"))


def test_location_updates_take_effect_from_their_day_on(spark, tmp_path):
    geo, logs, root = (str(tmp_path / n) for n in ("geo", "logs", "root"))
    hit = lambda day, *ips: [(f"/logs/access/2024/03/{day:02d}/a.log", "\t".join(["1000", ip, "m", "0", "1", "GET / H", "200", "-", "-", "1"])) for ip in ips]

    def stream():
        jobs.await_all([places.start_location_history_stream(spark, geo, root, str(tmp_path / "ck-geo")),
                        places.start_address_hits_stream(spark, logs, root, str(tmp_path / "ck-logs"))])
        return {r[0].day: tuple(r[1:]) for r in places.read_update_effects(spark, root).collect()}

    _land_rows(spark, [("/data/geo/base/a.data", "a\tOld\tTown"), ("/data/geo/base/a.data", "b\tOld\tTown")], geo, "0")
    _land_rows(spark, [(GEO.format(3), "a\tNew\tTown"), (GEO.format(3), "c\tNew\tTown")], geo, "1")
    _land_rows(spark, hit(2, "a", "b", "c", "d"), logs, "0")
    assert stream() == {2: (4, 0, 0)}
    _land_rows(spark, hit(3, "a", "a", "b", "c", "d"), logs, "1")
    _land_rows(spark, hit(5, "a", "b", "c"), logs, "2")
    assert stream() == {2: (4, 0, 0), 3: (5, 3, 1), 5: (3, 2, 1)}
    # A file of an earlier day arrives late: it counts from its own day until the newer one.
    _land_rows(spark, [(GEO.format(2), "a\tLate\tTown")], geo, "2")
    _land_rows(spark, [(GEO.format(4), "a\tOld\tTown")], geo, "3")
    assert stream() == {2: (4, 1, 0), 3: (5, 3, 1), 5: (3, 1, 1)}


def test_a_late_location_file_does_not_overrule_a_newer_one_on_the_stream(spark, tmp_path):
    geo, table = str(tmp_path / "geo"), str(tmp_path / "table")
    for k, (path, place) in enumerate([("/data/geo/base/a.data", "Old"), (GEO.format(10), "New"), (GEO.format(5), "Late")]):
        _land_rows(spark, [(path, f"a\t{place}\tTown")], geo, str(k))
        jobs.await_all([jobs.start_geo_update_stream(spark, geo, table, str(tmp_path / "ck"))])
    assert [(r.province, r.updated_on.day) for r in jobs.read_table(spark, table).collect()] == [("New", 10)]
