"""File-writing jobs: layouts, round trips, reruns and refusals."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from loglens.sources.lines import read_text_lines


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _text_lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_read_text_lines_numbers_every_line(spark, tmp_path):
    folder = tmp_path / "logs" / "access" / "2024" / "03" / "01"
    folder.mkdir(parents=True)
    big = [f"line {i}\twith\ttabs" for i in range(1, 3001)] + ["", "last"]
    (folder / "a.log").write_text("\n".join(big) + "\n", encoding="utf-8")
    (folder / "b.log").write_text("x\ny\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, str(tmp_path / "logs")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.path), []).append((r.line_no, r.line))
    assert sorted(by_file["a.log"]) == list(enumerate(big, start=1))
    assert sorted(by_file["b.log"]) == [(1, "x"), (2, "y")]
