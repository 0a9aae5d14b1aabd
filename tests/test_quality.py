"""Line hygiene operators against direct computations on made-up files."""

from __future__ import annotations

import random

from loglens.operators.quality import dedupe_lines, duplicate_sends


def _made_up_lines(seed: int = 3):
    # Made-up log files: repeated neighbours, empty lines and a re-delivered file.
    rng = random.Random(seed)
    rows = []
    for f in range(3):
        path = f"/logs/access/2024/03/0{f + 1}/h.log"
        prev = None
        for n in range(1, 60):
            text = prev if prev is not None and rng.random() < 0.3 else rng.choice(["a", "b", "", "c\td"])
            rows.append((path, n, text))
            prev = text
    rows += [r for r in rows if r[0].endswith("01/h.log")]
    return rows


def _brute_force(rows):
    by_pos = {(p, n): t for p, n, t in rows}
    return sorted((p, n, t) for (p, n), t in by_pos.items() if t != "" and by_pos.get((p, n - 1)) == t)


def test_duplicate_sends_across_block_edges(spark):
    rows = _made_up_lines()
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    want = _brute_force(rows)
    for block in (1, 2, 7, 4096):
        got = sorted(tuple(r) for r in duplicate_sends(df, block_lines=block).collect())
        assert got == want, block


def test_dedupe_counts_copies(spark):
    rows = _made_up_lines()
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = {(r.path, r.line_no): (r.line, r.copies) for r in dedupe_lines(df).collect()}
    assert len(got) == 3 * 59
    assert all(c == (2 if p.endswith("01/h.log") else 1) for (p, _), (_, c) in got.items())
