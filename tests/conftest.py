"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys

import pytest

from loglens.session import build_session

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="loglens-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tables_small() -> str:
    """The smallest landed table folder."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables_medium() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tables_large() -> str:
    return os.path.join(_data_root(), "sf0.1")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    """Small tables with repeated rows and keys."""
    return os.path.join(_data_root(), "odd")
