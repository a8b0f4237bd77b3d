"""Graph jobs are checked against small brute-force versions computed in plain Python."""
import random

import numpy as np
import pytest

from vaultflow.operators import graph
from vaultflow.plans import graph_jobs as gj
from tests.sql_compare import assert_same, duck


def union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, g in edges:
        parent[find(("u", u))] = find(("g", g))
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    out = {}
    for nodes in comps.values():
        low = min(n[1] for n in nodes if n[0] == "g")
        for kind, i in nodes:
            out[("user" if kind == "u" else "group", i)] = low
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    edges = duck(folder).sql("SELECT DISTINCT user_id, group_id FROM group_log "
                             "WHERE event IN ('add', 'create')").fetchall()
    expected = union_find_components(edges)
    got = {(r.node_type, r.node_id): r.component_id
           for r in gj.user_group_components(spark, folder).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = duck(folder).sql("""
        SELECT message_from, message_to, count(*) FROM (SELECT DISTINCT message_id, message_from, message_to
        FROM dialogs WHERE message_to IS NOT NULL AND message_from <> message_to) GROUP BY 1, 2""").fetchall()
    nodes = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in rows:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (w.T @ share + dangling / n)
    got = {row.user_id: row.pagerank for row in gj.user_message_pagerank(spark, folder).collect()}
    assert len(got) == n
    for node, i in idx.items():
        assert got[node] == pytest.approx(r[i], rel=1e-7, abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def brute_roots(parents):
    out = {}
    for (g, u), p in parents.items():
        path = [u]
        seen = {u: 0}
        cur = u
        while (g, cur) in parents:
            cur = parents[(g, cur)]
            if cur in seen:
                cycle = path[seen[cur]:]
                root = min(cycle)
                out[(g, u)] = (root, path.index(root))
                break
            seen[cur] = len(path)
            path.append(cur)
        else:
            out[(g, u)] = (cur, len(path) - 1)
    return out


def test_chain_roots_with_cycles_match_brute_force(spark):
    rng = random.Random(3)
    parents = {}
    for g in range(4):
        for u in range(1, 40):
            if rng.random() < 0.8:
                parents[(g, u)] = rng.randint(1, 45)
    parents[(9, 5)] = 5  # a self-invite
    df = spark.createDataFrame([(g, u, p) for (g, u), p in parents.items()],
                               "group_id bigint, user_id bigint, inviter_id bigint")
    got = {(r.group_id, r.node): (r.root, r.depth)
           for r in graph.chain_roots(df, ["group_id"], "user_id", "inviter_id").collect()}
    assert got == brute_roots(parents)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_invite_roots_match_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = duck(folder).sql("""
        SELECT group_id, user_id, arg_min(user_id_from, (datetime, user_id_from)) FROM group_log
        WHERE event = 'add' AND user_id_from IS NOT NULL GROUP BY 1, 2""").fetchall()
    parents = {(g, u): p for g, u, p in rows}
    expected = {k: (p, *brute_roots(parents)[k]) for k, p in parents.items()}
    got = {(r.group_id, r.user_id): (r.inviter_id, r.root_id, r.depth)
           for r in gj.invite_chain_roots(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_groups_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(gj.similar_groups(spark, folder), duck(folder), gj.SIMILAR_GROUPS_SQL)


def test_rank_within_spreads_a_large_group(spark):
    from pyspark.sql import functions as F
    # made-up rows: one group holds most of them, as a hot group would
    df = spark.range(0, 20000).select((F.when(F.col("id") < 15000, 1).otherwise(F.col("id") % 7 + 2)).alias("g"),
                                      (F.col("id") * 7919 % 100003).alias("v"))
    got = graph.rank_within(df.repartition(8), "g", ["v"])
    rows = got.collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.g, []).append((r.v, r.pos))
    for items in by_group.values():
        items.sort()
        assert [p for _, p in items] == list(range(1, len(items) + 1))


def test_core_levels_match_peeling(spark):
    import random
    rng = random.Random(8)
    edges = [(rng.randrange(40), rng.randrange(40) if i % 3 else 0) for i in range(200)] + [(100, 101), (101, 100), (7, 7)]
    left = {}
    for a, b in edges:
        if a != b:
            left.setdefault(a, set()).add(b)
            left.setdefault(b, set()).add(a)
    links, want, k = {n: len(o) for n, o in left.items()}, {}, 0
    while left:    # take away the node with fewest neighbours
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        want[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    got = graph.core_levels(spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: (r.links, r.core_level) for r in got.collect()} == {n: (links[n], c) for n, c in want.items()}


def test_only_sets_that_can_be_similar_are_compared_in_full(spark, monkeypatch):
    """Large sets that share one rare item are told apart by their first items."""
    stored, store = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: stored.append(store(df)) or stored[-1])
    rows = [(s, s * 1000 + i) for s in range(20) for i in range(60)] + [(s, 1_000_000 + s // 2) for s in range(20)]
    rows += [(s, i) for s in (100, 101) for i in range(2_000_000, 2_000_010)]
    found = graph.similar_sets(spark.createDataFrame(rows, "s long, i long"), "s", "i", 0.5).collect()
    assert [tuple(r) for r in found] == [(100, 101, 10, 1.0)]
    pairs = [df for df in stored if {"set_a", "set_b"} <= set(df.columns)]
    assert [df.count() for df in pairs] == [1]
