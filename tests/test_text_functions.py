"""Field splitting, strict numbers, request targets and path days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.functions.text import field_count, path_day, path_day_or_fail, request_target, split_fields, strict_int


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line,count,fields",
    [
        ("", 1, [""]),
        ("a\tb\t\t", 2, ["a", "b"]),
        ("\t\t", 0, []),
        ("a\t\tb", 3, ["a", "", "b"]),
        ('a\t"b\tc', 3, ["a", '"b', "c"]),
        ("a\tb\t\r", 3, ["a", "b", "\r"]),
    ],
)
def test_field_count_drops_trailing_empty_fields(spark, line, count, fields):
    assert _one(spark, field_count("v"), line) == count
    assert _one(spark, split_fields("v"), line)[:count] == fields


def test_raw_fields_beyond_the_count_are_null(spark):
    from loglens.sources.access import parse_raw_access

    lines = spark.createDataFrame([("/access/2024/03/01/a", 1, "1000\t1.2.3.4\t\t")], "path string, line_no long, line string")
    row = parse_raw_access(lines).first()
    assert row.field_count == 2
    assert (row.app_id, row.ip, row.mid, row.time) == ("1000", "1.2.3.4", None, None)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("+200", 200),
        ("007", 7),
        ("-5", -5),
        ("x", None),
        ("", None),
        ("1.5", None),
        ("2147483648", None),
        (" 200", None),
        ("200 ", None),
        ("2e2", None),
        ("123\r", None),
        ("１２", None),
    ],
)
def test_strict_int(spark, text, expected):
    assert _one(spark, strict_int("v", "int"), text) == expected


def test_strict_bigint_range(spark):
    assert _one(spark, strict_int("v", "bigint"), "9223372036854775807") == 9223372036854775807
    assert _one(spark, strict_int("v", "bigint"), "9223372036854775808") is None


@pytest.mark.parametrize(
    "raw_request,target",
    [
        ("POST /a?id=2 HTTP/1.1", "/a?id=2"),
        ("POST /a?id=2 HTTP/1.1 ", "/a?id=2"),
        ("GET /a", " "),
        ("GET /a b HTTP/1.1", " "),
        ("", " "),
        ("GET  /a", ""),
        (" GET /a", "GET"),
        ("-", " "),
    ],
)
def test_request_target(spark, raw_request, target):
    assert _one(spark, request_target("v"), raw_request) == target


def test_path_day(spark):
    assert _one(spark, path_day("v"), "/x/access/2018/11/22/part") == dt.date(2018, 11, 22)
    assert _one(spark, path_day("v"), "/x/other/2018/11/22/part") is None


def test_path_day_or_fail_names_the_file(spark):
    df = spark.createDataFrame([("/x/no-day/part-1",)], "v string").select(path_day_or_fail("v"))
    with pytest.raises(Exception, match="no-day/part-1"):
        df.collect()


def test_null_line_fields(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(F.size(split_fields("v")).alias("n")).first()["n"] in (None, -1)


def test_event_days_do_not_depend_on_session_zone(spark):
    from loglens.operators.traffic import event_date, event_hour

    # 2024-03-01 15:59:59.999 UTC is 23:59 local; one millisecond later is the next local day.
    df = spark.createDataFrame([(1709308799999,), (1709308800000,), (-1,)], "timestamp_ms long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(event_date().alias("d"), event_hour().alias("h")).collect()
            assert [(str(r.d), r.h) for r in rows] == [("2024-03-01", 23), ("2024-03-02", 0), ("1970-01-01", 7)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
