"""The prefix trie of conversations against one built turn by turn in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from loglens.llm import prefixes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        rows.add((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_a_plain_one(spark, seed):
    rng = random.Random(seed)
    conversations = {}
    for conv in rng.sample(range(-50, 2000), 160):
        start = rng.choice([*conversations.values(), []])[: rng.randrange(30)]
        own = [(rng.choice(["user", "bot"]), rng.choice(["", "hi", "né", "漢字 long"])) for _ in range(rng.choice([0, 0, 1, 3, 9, 20]))]
        conversations[conv] = start + own
    rows = [(c, None if k == 0 else k, r or None, t or None, "x", 5) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, a string, depth int")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefixes.prefix_trie(turns, everyone).select(COLUMNS).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(conversations)


def test_repeated_rows_missing_keys_and_no_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "a"), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {tuple(r) for r in prefixes.prefix_trie(turns).select(COLUMNS).collect()}
    assert got == plain({1: [("user", "a")] * 2, 2: [("", ""), ("user", "a")]})
    assert prefixes.prefix_trie(turns.limit(0)).isEmpty()
    only = prefixes.prefix_trie(turns.limit(0), spark.createDataFrame([(4,), (30,), (None,)], "conv_id long"))
    assert {tuple(r) for r in only.select(COLUMNS).collect()} == plain({4: [], 30: []})


def test_lists_of_ids_are_hashed_across_parts(spark):
    ids = [k for k in range(-700, 3000) if k % 3]
    ends = spark.createDataFrame([(k % 2, 7, k) for k in ids], "a long, b long, conv long")
    got = {r.a: r.ends_sha256 for r in prefixes.hash_id_lists(ends).collect()}
    assert got == {half: sha256(",".join(str(k) for k in ids if k % 2 == half).encode()).hexdigest() for half in (0, 1)}
