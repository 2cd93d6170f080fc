"""Graph jobs against recursive SQL and brute-force walks in plain Python."""

import pytest

from tests.conftest import assert_same_rows, duck
from topicflow.operators import graph
from topicflow.operators.graph import connected_components, follow_to_root, pagerank
from topicflow.plans import graph as G


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_repost_cascades(spark, root):
    assert_same_rows(G.repost_cascades(spark, root), root, G.REPOST_CASCADES_SQL)


def test_mention_graph_components(spark, sf0001):
    assert_same_rows(G.mention_graph_components(spark, sf0001), sf0001, G.MENTION_COMPONENTS_SQL)


def test_components_on_small_made_up_graph(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 11)], "id BIGINT")
    # a chain 9-7-5-3-1, a pair 2-4, a self-loop on 6 and isolated nodes
    edges = spark.createDataFrame([(9, 7), (7, 5), (5, 3), (3, 1), (4, 2), (6, 6)], "src BIGINT, dst BIGINT")
    got = dict(connected_components(spark, nodes, edges).select("id", "component").collect())
    assert got == {1: 1, 3: 1, 5: 1, 7: 1, 9: 1, 2: 2, 4: 2, 6: 6, 8: 8, 10: 10}


def _pagerank_brute(nodes, edges, d=0.85, rounds=500):
    idx = {v: i for i, v in enumerate(sorted(nodes))}
    n = len(idx)
    out = {}
    for s, t, w in edges:
        out[s] = out.get(s, 0) + w
    score = [1.0 / n] * n
    for _ in range(rounds):
        dang = sum(score[idx[v]] for v in idx if v not in out)
        new = [(1 - d) / n + d * dang / n] * n
        for s, t, w in edges:
            new[idx[t]] += d * score[idx[s]] * w / out[s]
        score = new
    return {v: score[i] for v, i in idx.items()}


def test_mention_influence_rank_matches_power_iteration(spark, sf0001):
    con = duck(sf0001)
    edges = con.execute(
        "SELECT user_id, m, count(*) FROM (SELECT user_id, unnest(mention_ids) AS m FROM post_log) "
        "WHERE m IS NOT NULL AND m <> user_id GROUP BY ALL"
    ).fetchall()
    nodes = {r[0] for r in con.execute(
        "SELECT user_id FROM post_log UNION SELECT m FROM (SELECT unnest(mention_ids) AS m FROM post_log) WHERE m IS NOT NULL"
    ).fetchall()}
    want = _pagerank_brute(nodes, edges)
    got = dict(G.mention_influence_rank(spark, sf0001).collect())
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_pagerank_dangling_mass(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "id BIGINT")
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 2)], "src BIGINT, dst BIGINT, w BIGINT")
    got = dict(pagerank(spark, nodes, edges).collect())
    want = _pagerank_brute({1, 2, 3}, [(1, 2, 1), (2, 3, 2)])
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_pagerank_writes_once_for_several_rounds(spark, monkeypatch):
    # a made-up graph: four nodes that lead to each other, one that leads to many, and one without an id
    edges = [(a, b, a + b) for a in range(1, 5) for b in range(1, 5) if a != b] + [(5, k, k) for k in range(1, 12) if k != 5] + [(1, 5, 1)]
    ids = range(1, 14)
    writes = []
    for name in ("_ckpt", "saved"):
        write = getattr(graph, name)
        monkeypatch.setattr(graph, name, lambda *args, write=write: writes.append(1) or write(*args))
    monkeypatch.setattr(graph, "EDGES_PER_LIST", 2, raising=False)
    nodes = spark.createDataFrame([(i,) for i in [*ids, None]], "id BIGINT")
    got = dict(pagerank(spark, nodes, spark.createDataFrame(edges, "src BIGINT, dst BIGINT, w BIGINT")).collect())
    want = _pagerank_brute({*ids, 0}, edges)
    want[None] = want.pop(0)
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9
    assert len(writes) <= 10


def _walk_brute(parent, present):
    out = {}
    for p, r in parent.items():
        if r is None:
            continue
        seen, cur, depth = {p}, p, 0
        while True:
            nxt = parent.get(cur)
            if nxt is None:
                out[p] = (cur, depth, False)
                break
            if nxt not in present:
                out[p] = (cur, depth, True)
                break
            if nxt in seen:
                out[p] = (None, None, None)
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
    return out


def test_reply_thread_roots_match_brute_force(spark, root):
    rows = duck(root).execute("SELECT post_id, max(reply_to) FROM post_log GROUP BY post_id").fetchall()
    parent = dict(rows)
    want = _walk_brute(parent, set(parent))
    got = {r.post_id: (r.root_id, r.depth, r.missing_parent) for r in G.reply_thread_roots(spark, root).collect()}
    want = {k: (v if v[0] is not None else (None, None, False)) for k, v in want.items()}
    assert got == want


def test_follow_to_root_handles_loops(spark):
    # made-up links: 1 -> 2 -> 3 (end), a loop 4 -> 5 -> 4 and 6 -> 4 entering it
    links = spark.createDataFrame([(1, 2), (2, 3), (3, None), (4, 5), (5, 4), (6, 4)], "id BIGINT, next BIGINT")
    got = {r.id: (r.root, r.depth) for r in follow_to_root(spark, links).collect()}
    assert got == {1: (3, 2), 2: (3, 1), 3: (3, 0), 4: (None, None), 5: (None, None), 6: (None, None)}


def test_reply_thread_roots_match_sql(spark, root):
    assert_same_rows(G.reply_thread_roots(spark, root), root, G.REPLY_ROOTS_SQL)


def test_mention_graph_components_on_odd_rows(spark, odd):
    assert_same_rows(G.mention_graph_components(spark, odd), odd, G.MENTION_COMPONENTS_SQL)
