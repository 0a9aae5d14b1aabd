"""Identity groups and page rank against direct computations."""

from __future__ import annotations

import numpy as np

from loglens.operators.graph import identity_groups, page_rank
from loglens.plans import catalog


def _union_find_groups(pairs, devices):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d in devices:
        find(("m", d))
    for mid, user in pairs:
        a, b = find(("m", mid)), find(("u", user))
        if a != b:
            parent[a] = b
    members = {}
    for d in devices:
        members.setdefault(find(("m", d)), []).append(d)
    accounts = {}
    for mid, user in pairs:
        accounts.setdefault(find(("m", mid)), set()).add(user)
    out = {}
    for root, mids in members.items():
        gid = min(mids, key=lambda s: s.encode())
        for m in mids:
            out[m] = (gid, len(mids), len(accounts.get(root, ())))
    return out


def test_identity_groups_made_up_chain(spark):
    # Made-up devices and accounts: d1-u1-d2-u2-d3 is one chain, d4 is alone.
    rows = [("d3", "u2"), ("d2", "u2"), ("d2", "u1"), ("d1", "u1"), ("d4", "0"), ("d5", "u9"), ("d5", "u9")]
    kept = spark.createDataFrame(rows, "mid string, user_id string")
    got = {r.mid: (r.group_id, r.group_devices, r.group_accounts) for r in identity_groups(kept).collect()}
    assert got == {
        "d1": ("d1", 3, 2),
        "d2": ("d1", 3, 2),
        "d3": ("d1", 3, 2),
        "d4": ("d4", 1, 0),
        "d5": ("d5", 1, 1),
    }


def test_identity_groups_on_logs(spark, tables_small):
    got = {r.mid: (r.group_id, r.group_devices, r.group_accounts) for r in catalog.visitor_identity_groups(spark, tables_small).collect()}
    kept = catalog.read_raw_access(spark, tables_small).filter("field_count >= 10")
    devices = [r.mid for r in kept.select("mid").distinct().collect()]
    pairs = [(r.mid, r.user_id) for r in kept.filter("user_id <> '0'").select("mid", "user_id").distinct().collect()]
    assert got == _union_find_groups(pairs, devices)


def _dense_page_rank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
        out[idx[s]] += w
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
        if np.abs(nxt - r).sum() < 1e-14:
            r = nxt
            break
        r = nxt
    return dict(zip(nodes, r))


def test_page_rank_matches_power_iteration(spark):
    # Made-up pages: a cycle, a weighted fork and a dangling page.
    edges = [("/a", "/b", 2), ("/b", "/c", 1), ("/c", "/a", 1), ("/a", "/d", 1), ("/b", "/d", 3), ("/a", "/b", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.page: r.rank for r in page_rank(df).collect()}
    want = _dense_page_rank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for page, rank in want.items():
        assert abs(got[page] - rank) < 1e-9


def test_page_rank_on_logs(spark, tables_small):
    from loglens.operators.graph import page_links

    clean = catalog.clean_access_logs(spark, tables_small)
    edges = [tuple(r) for r in page_links(clean).collect()]
    got = {r.page: r.rank for r in catalog.page_rank_of_pages(spark, tables_small).collect()}
    want = _dense_page_rank(edges)
    assert set(got) == set(want)
    assert max(abs(got[p] - want[p]) for p in want) < 1e-8


def test_identity_groups_long_chain(spark):
    # Made-up chain of devices linked by accounts, smallest device at the far end.
    n = 80
    rows = []
    for i in range(n):
        rows.append((f"d{n - i:04d}", f"u{i:04d}"))
        rows.append((f"d{n - i - 1:04d}", f"u{i:04d}"))
    got = identity_groups(spark.createDataFrame(rows, "mid string, user_id string")).collect()
    assert {(r.group_id, r.group_devices, r.group_accounts) for r in got} == {("d0000", n + 1, n)}
