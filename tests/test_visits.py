"""Visit boundaries and top-ups on made-up rows, with results written by hand."""

from __future__ import annotations

from loglens.operators.visits import revenue_by_entry_referer, visit_sessions

CLEAN = "path string, line_no long, mid string, user_id string, http_referer string, http_request string, timestamp_ms long"
MATCHED = "seid string, ugctype string, result string, head_time long, head struct<mid:string,user_id:string,param:map<string,string>>"


def _visits(spark):
    rows = [
        ("b", 1, "m", "1", "r1", "/a", 95),
        ("b", 1, "m", "1", "r1", "/a", 95),  # delivered again
        ("b", 2, "m", "1", "r2", "/b", 105),  # exactly the gap: same visit
        ("a", 9, "m", "1", "r0", "/first", 95),  # same time, earlier path
        ("b", 3, "m", "1", "r3", " ", 116),  # one more than the gap
        ("b", 4, "m", "2", "r1", "/a", 100),
        ("b", 5, "m", "2", "r1", "/never", -1),
    ]
    return visit_sessions(spark.createDataFrame(rows, CLEAN), 10)


def test_a_longer_pause_starts_a_visit(spark):
    assert {tuple(r) for r in _visits(spark).collect()} == {
        ("m", "1", 95, 105, 3, "r0", "/first", "/b"),
        ("m", "1", 116, 116, 1, "r3", " ", " "),
        ("m", "2", 100, 100, 1, "r1", "/a", "/a"),
    }


def test_topups_go_to_the_visit_they_follow(spark):
    def topup(seid, user, at, rmb, kind="topup", result="ok"):
        return (seid, kind, result, at, ("m", user, {"rmb": rmb}))

    rows = [
        topup("1", "1", 95, "5"),
        topup("2", "1", 115, "12x"),
        topup("3", "1", 116, "7"),
        topup("4", "2", 111, "9"),
        topup("5", "2", 105, "9", result="fail"),
        topup("6", "2", 105, "9", kind="spend"),
        ("7", "topup", "ok", None, None),  # no head row
    ]
    got = revenue_by_entry_referer(_visits(spark), spark.createDataFrame(rows, MATCHED), 10)
    assert {tuple(r) for r in got.collect()} == {("r0", 1, 1, 2, 5), ("r3", 1, 1, 1, 7), ("r1", 1, 0, 0, 0), (None, 0, 0, 1, 9)}
