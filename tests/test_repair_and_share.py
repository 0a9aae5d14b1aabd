"""Saved counts put right from the log, and the log copy for outsiders, on made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest

from loglens.plans.repairs import repair_referer_counts_job
from loglens.plans.sharing import share_access_log_job
from loglens.sources.lines import read_text_lines

LINE = "path string, line_no bigint, line string"
# A key made up for the test.
KEY = b"made-up key for this test only"


def _line(referer: str, mid: str = "m", user: str = "0", ip: str = "10.0.0.1") -> str:
    return f"1000\t{ip}\t{mid}\t{user}\t1\tGET /x?id=7 HTTP/1.1\t200\t{referer}\tagent\t5"


def _save(spark, tmp_path, name: str, rows: list[tuple]) -> str:
    path = str(tmp_path / name)
    spark.createDataFrame(rows, LINE).write.parquet(path)
    return path


def test_wrong_days_are_counted_anew_and_others_keep_their_lines(spark, tmp_path):
    hits = {1: ["a", "a", "b"], 2: ["a", "", "x\r"], 3: ["c"]}
    log = [(f"/l/access/2024/03/0{d}/f", k, _line(r)) for d, rs in hits.items() for k, r in enumerate(rs)]
    counts = {
        "2024-03-01": ["b\t1", "a\t1", "a\t 1 ", "a\tmany", "no count"],  # right, if untidy
        "2024-03-02": ["a\t2", "gone\t0", "\t1"],
        "2024-03-09": ["a\t99"],  # a day without a log
        "notes": ["a\t5"],
    }
    saved = [(f"/s/referer_counts/{day}/part-0", k, line) for day, lines in counts.items() for k, line in enumerate(lines)]
    raw, old, new = _save(spark, tmp_path, "raw", log + log[:2]), _save(spark, tmp_path, "saved", saved), str(tmp_path / "repaired")
    wrong = {(r.log_date.day, r.http_referer): (r.saved_hits, r.logged_hits) for r in repair_referer_counts_job(spark, raw, old, new).collect()}
    assert wrong == {(2, "a"): (2, 1), (2, "gone"): (0, None), (2, "x\r"): (None, 1), (3, "c"): (None, 1)}

    copy = {}
    for r in read_text_lines(spark, new).orderBy("path", "line_no").collect():
        copy.setdefault(r.path.split("referer_counts/")[1].split("/")[0], []).append(r.line)
    assert copy == {
        "2024-03-01": counts["2024-03-01"], "2024-03-02": ["\t1", "a\t1", "x\r\t1"], "2024-03-03": ["c\t1"],
        "2024-03-09": ["a\t99"], "unknown": ["a\t5"],
    }
    assert repair_referer_counts_job(spark, raw, new, str(tmp_path / "again"), counts_fmt="text").isEmpty()


def test_people_get_stand_ins_that_only_the_key_gives(spark, tmp_path):
    people = [("m1", "0", "10.0.0.1 80"), ("m1", "7", "10.0.0.1"), ("7", "", "10.0.0.2"), ("m1", "0", "10.0.0.1 80")]
    rows = [(f"/l/access/2024/03/0{1 + k % 2}/f", k, _line("/r?user=7", *p)) for k, p in enumerate(people)]
    raw = _save(spark, tmp_path, "raw", [*rows, rows[0], ("/l/access/2024/03/01/f", 9, "short")])
    share = lambda name, key: share_access_log_job(spark, raw, str(tmp_path / name), key)
    secret = lambda kind, text: hmac.new(KEY, f"{kind}:{text}".encode(), hashlib.sha256).hexdigest()
    want = [
        (k, secret("device", m), None if u == "0" else secret("account", u), secret("address", ip.split(" ")[0]), "/x", "/r")
        for k, (m, u, ip) in [*enumerate(people), (0, people[0])]
    ]
    columns = ["line_no", "device", "account", "address", "page", "referer"]
    got = share("one", KEY)
    assert sorted(map(tuple, got.select(columns).collect()), key=str) == sorted(want, key=str)
    assert {r.log_date for r in got.collect()} == {dt.date(2024, 3, 1), dt.date(2024, 3, 2)}
    assert (tmp_path / "one" / "log_date=2024-03-02").is_dir()
    assert not {r.device for r in got.collect()} & {r.device for r in share("two", None).collect()}
    with pytest.raises(ValueError):
        share("three", b"short")


def test_the_key_shows_in_no_plan(spark):
    from loglens.plans.sharing import BLOCK, INNER, OUTER, stand_ins

    shared = spark.range(3)
    shared = shared.withColumn("device", stand_ins(spark, KEY)("device", shared.id.cast("string")))
    assert len(set(r.device for r in shared.collect())) == 3
    text = shared._jdf.queryExecution().toString().lower()
    for pad in (0, INNER, OUTER):
        hidden = bytes(b ^ pad for b in KEY.ljust(BLOCK, b"\0"))[: len(KEY)]
        assert hidden.hex() not in text and " ".join(f"{b:02x}" for b in hidden) not in text and hidden.decode("latin-1").lower() not in text
