"""Funnels and shared likes against plain re-computations on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from loglens.operators.journeys import items_liked_together, page_funnel


def test_funnel_finds_the_best_chain(spark):
    rng, pages, window = random.Random(3), ("/a", "/b", "/a"), 6
    rows = [(f"m{rng.randrange(40)}", "0", rng.choice(["/a?x=1", "/a", "/b", "/c"]), rng.randrange(-1, 15)) for _ in range(160)]
    got = [tuple(r)[:3] for r in page_funnel(spark.createDataFrame(rows, "mid string, user_id string, http_request string, timestamp_ms bigint"), pages, window).orderBy("step").collect()]
    want = []
    for k in range(1, 4):
        reached = 0
        for mid in {r[0] for r in rows}:
            times = [[r[3] for r in rows if r[0] == mid and r[3] >= 0 and r[2].split("?")[0] == page] for page in pages[:k]]
            reached += any(all(a < b for a, b in zip(c, c[1:])) and c[-1] - c[0] <= window for c in product(*times))
        want.append((k, pages[k - 1], reached))
    assert got == want


@pytest.mark.parametrize("part_likes", [1000, 2])
def test_items_liked_together(spark, part_likes):
    rng = random.Random(5)
    likes = [("head", "like", str(rng.randrange(12)), {"item": f"i{rng.randrange(8)}"}) for _ in range(60)]
    rows = [*likes, ("tail", "like", "1", {"item": "i9"}), ("head", "like", "2", {"coin": "1"}), ("head", "spend", "2", {"item": "i9"})]
    found = items_liked_together(spark.createDataFrame(rows, "kind string, ugctype string, user_id string, param map<string,string>"), 3, part_likes)
    fans = {(user, p["item"]) for _, _, user, p in likes if user != "0"}
    both = Counter((a, b) for user, a in fans for other, b in fans if user == other and a != b)
    want = set()
    for item in {a for a, _ in both}:
        ranked = sorted((-n, b) for (a, b), n in both.items() if a == item)[:3]
        want |= {(item, rank, b, -n) for rank, (n, b) in enumerate(ranked, 1)}
    assert {tuple(r) for r in found.collect()} == want
