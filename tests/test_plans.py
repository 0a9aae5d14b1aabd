"""Physical plans: native expressions, broadcast lookups, hash joins, top-k."""

from __future__ import annotations

from loglens.operators.cleaning import clean_access_logs
from loglens.plans import catalog
from loglens.tables import TableFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_and_broadcasts_lookup(spark, tables_small):
    plan = _plan(clean_access_logs(TableFolder(spark, tables_small).lines("access_log"), catalog.read_geo_table(spark, tables_small)))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan


def test_range_lookup_is_a_hash_join(spark, tables_small):
    plan = _plan(catalog.geo_range_lookup(spark, tables_small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan


def test_top_referers_use_take_ordered(spark, tables_small):
    plan = _plan(catalog.top_referers_from_raw(spark, tables_small))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, tables_small):
    plan = _plan(catalog.read_geo_table(spark, tables_small))
    assert "ReadSchema: struct<path:string,line_no:bigint,line:string>" in plan
    ranges = _plan(catalog.geo_range_lookup(spark, tables_small))
    assert "ReadSchema: struct<line:string>" in ranges
