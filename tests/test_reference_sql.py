"""Every catalog report equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from compare import diff, duckdb_over

from loglens.plans import catalog
from loglens.plans.catalog_sql import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


def _check(spark, tables_dir: str, name: str) -> None:
    got = [tuple(r) for r in getattr(catalog, name)(spark, tables_dir).collect()]
    want = duckdb_over(tables_dir).sql(REFERENCE_SQL[name]).fetchall()
    extra, missing = diff(got, want, 6)
    assert not extra and not missing, f"{name}: spark-only {list(extra)[:3]} reference-only {list(missing)[:3]}"


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, tables_small, name):
    _check(spark, tables_small, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, tables_odd, name):
    _check(spark, tables_odd, name)
