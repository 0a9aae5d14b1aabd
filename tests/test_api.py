"""Path-based readers, composed jobs and small helpers."""

from __future__ import annotations

from collections import Counter

from loglens.operators.referers import top_referer_report
from loglens.operators.retention import retention_job_report
from loglens.plans import catalog
from loglens.sources.access import read_clean_access, read_raw_access
from loglens.sources.lines import union_inputs
from loglens.tables import TableFolder


def test_union_inputs_counts_repeated_paths(spark, tables_small):
    path = TableFolder(spark, tables_small).path("geo_lines")
    once = union_inputs(spark, path).count()
    assert union_inputs(spark, f"{path},{path}").count() == 2 * once
    assert union_inputs(spark, [path, path]).count() == 2 * once


def test_composed_jobs_equal_catalog_reports(spark, tables_small):
    clean = catalog.read_clean_access(spark, tables_small)
    assert [tuple(r) for r in top_referer_report(clean, 5).collect()] == [
        tuple(r) for r in catalog.top_referer_job(spark, tables_small, 5).collect()
    ]
    assert Counter(tuple(r) for r in retention_job_report(clean).collect()) == Counter(
        tuple(r) for r in catalog.retention_job(spark, tables_small).collect()
    )


def test_command_line_report(spark, tables_small, tmp_path):
    from loglens.__main__ import main

    out = str(tmp_path / "report")
    main(["report", "top_referers_from_raw", "--tables", tables_small, "--out", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in catalog.top_referers_from_raw(spark, tables_small).collect())
