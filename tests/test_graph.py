"""Graph operators against plain-Python versions on small made-up graphs."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from socialake.operators import graph as gr
from socialake import schemas

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _edges(spark, rows):
    return spark.createDataFrame([(a, b, t, T0 + dt.timedelta(days=d) if d is not None else None) for a, b, t, d in rows], schemas.RELATIONSHIPS)


def _random_graph(seed, n=40, m=120):
    rng = random.Random(seed)
    types = ["FRIEND", "FRIEND", "FOLLOW", "BLOCKED", "friend"]
    return [(rng.randint(1, n), rng.randint(1, n), rng.choice(types), rng.choice([None, 1, 2, 3])) for _ in range(m)]


def test_components_match_union_find(spark):
    rows = _random_graph(1, n=60, m=70) + [(100, 101, "FRIEND", 1), (101, 102, "FRIEND", 1), (103, 103, "FRIEND", 1)]
    got = {r.user_id: (r.component_id, r.component_size) for r in gr.friend_components(_edges(spark, rows)).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, t, _ in rows:
        if t == "FRIEND" and a != b:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(members), len(members)) for members in groups.values() for v in members}
    assert got == want
    assert 103 not in got


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1, "FRIEND", 1) for i in range(1, 400)]
    hub = [(1000, 1000 + i, "FRIEND", 1) for i in range(1, 300)]
    rows = gr.friend_components(_edges(spark, chain + hub)).collect()
    assert {(r.component_id, r.component_size) for r in rows} == {(1, 400), (1000, 300)}
    assert len(rows) == 700


def test_pagerank_matches_power_iteration(spark):
    rows = _random_graph(2)
    got = {r.user_id: r.rank for r in gr.user_pagerank(spark, _edges(spark, rows)).collect()}
    pairs = sorted({(a, b) for a, b, t, _ in rows if t in ("FRIEND", "FOLLOW") and a != b})
    nodes = sorted({v for p in pairs for v in p})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for a, b in pairs:
        out.setdefault(a, []).append(b)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n)
        dangling = sum(rank[index[v]] for v in nodes if v not in out)
        new += 0.85 * dangling / n
        for a, targets in out.items():
            for b in targets:
                new[index[b]] += 0.85 * rank[index[a]] / len(targets)
        rank = new
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - rank[index[v]]) <= 1e-6 * rank[index[v]]


def test_pagerank_settles_soon_where_pairs_link_only_to_each_other(spark):
    # Rank that enters such a pair never leaves it by a link, so plain rounds settle slowly.
    pairs = [(0, 1), (1, 0), (2, 3), (3, 2), (4, 0), (4, 5), (5, 2), (6, 4), (5, 6), (7, 3), (6, 8)]
    flow = np.zeros((9, 9))
    for a, b in pairs:
        flow[b, a] = 0.85 / sum(a == other for other, _ in pairs)
    exact = np.linalg.solve(np.eye(9) - flow, np.full(9, 0.15 / 9))
    got = gr.pagerank(spark, spark.createDataFrame(pairs, "src long, dst long"), max_iterations=60)
    assert np.allclose([r.rank for r in got.orderBy("user_id").collect()], exact / exact.sum(), rtol=1e-8, atol=0)
    alone = gr.pagerank(spark, spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long"), max_iterations=60)
    assert np.allclose([r.rank for r in alone.collect()], [0.5, 0.5])


def test_mutual_friendships_and_recommendations(spark):
    rows = _random_graph(3, n=25, m=160)
    edges = _edges(spark, rows)
    friend_dirs = {}
    for a, b, t, d in rows:
        if t == "FRIEND" and a != b:
            friend_dirs.setdefault((a, b), []).append(None if d is None else T0 + dt.timedelta(days=d))
    want_mutual = {}
    for (a, b), times in friend_dirs.items():
        if a < b and (b, a) in friend_dirs:
            ab = min([x for x in times if x is not None], default=None)
            ba = min([x for x in friend_dirs[(b, a)] if x is not None], default=None)
            want_mutual[(a, b)] = None if ab is None or ba is None else max(ab, ba)
    got_mutual = {(r.user_a, r.user_b): r.since for r in gr.mutual_friendships(edges).collect()}
    norm = {k: (None if v is None else v.replace(tzinfo=dt.timezone.utc)) for k, v in got_mutual.items()}
    assert norm == want_mutual

    friends, blocked = {}, set()
    for a, b, t, _ in rows:
        if t == "FRIEND" and a != b:
            friends.setdefault(a, set()).add(b)
            friends.setdefault(b, set()).add(a)
        if t == "BLOCKED":
            blocked |= {(a, b), (b, a)}
    want = {}
    for u in friends:
        cands = []
        for v in friends:
            if v == u or v in friends[u] or (u, v) in blocked:
                continue
            common = len(friends[u] & friends[v])
            if common >= 2:
                cands.append((-common, v))
        for rank, (negc, v) in enumerate(sorted(cands)[:5], start=1):
            want[(u, v)] = (-negc, rank)
    got = {(r.user_id, r.candidate_id): (r.common_friends, r.rank) for r in gr.friend_recommendations(edges).collect()}
    assert got == want


def test_recommendations_are_the_same_whoever_counts_as_a_hub(spark):
    edges = _edges(spark, _random_graph(8, n=50, m=400))
    want = sorted(map(tuple, gr.friend_recommendations(edges, hub_friends=50).collect()))
    assert want
    for hub_friends in (0, 6, 12):
        assert sorted(map(tuple, gr.friend_recommendations(edges, hub_friends=hub_friends).collect())) == want


def test_people_who_share_only_hubs_are_not_paired_with_each_other(spark):
    fans = 50_000  # 5 billion pairs, were they made
    edges = spark.range(10, 10 + fans).select(
        F.explode(F.expr("array(1L, 2L)")).alias("from_user_id"), F.col("id").alias("to_user_id"),
        F.lit("FRIEND").alias("relationship_type"), F.lit(None).cast("timestamp").alias("created_at"),
    )
    got = gr.friend_recommendations(edges).groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "candidate_id", "common_friends"))).alias("found"))
    got = {r.user_id: [tuple(f) for f in r.found] for r in got.where("user_id < 13 OR user_id = 50009").collect()}
    first = {1: [2], 2: [1], 10: [11, 12, 13, 14, 15], 11: [10, 12, 13, 14, 15], 12: [10, 11, 13, 14, 15], 50009: [10, 11, 12, 13, 14]}
    assert got == {user: [(i + 1, other, fans if user < 3 else 2) for i, other in enumerate(others)] for user, others in first.items()}


def test_add_relationships_keeps_repeats_and_rejects_unknown_types(spark):
    existing = _edges(spark, [(1, 2, "FRIEND", 1)])
    batch = _edges(spark, [(1, 2, "FRIEND", 2), (3, 3, "FOLLOW", 2), (4, 5, "LIKES", 2), (5, 6, "friend", 2)])
    vertices, edges, rejected = gr.add_relationships(gr.graph_nodes(existing), existing, batch)
    assert edges.count() == 3
    assert sorted(r.id for r in vertices.collect()) == [1, 2, 3]
    assert sorted(r.relationship_type for r in rejected.collect()) == ["LIKES", "friend"]


def test_communities_group_dense_clusters(spark):
    rows = [(a, b, "FRIEND", 1) for a in range(1, 6) for b in range(1, 6) if a < b]
    rows += [(a, b, "FOLLOW", 1) for a in range(10, 15) for b in range(10, 15) if a < b]
    rows += [(5, 10, "BLOCKED", 1)]
    got = {r.user_id: r.community_id for r in gr.community_detection(_edges(spark, rows)).collect()}
    assert len({got[v] for v in range(1, 6)}) == 1
    assert len({got[v] for v in range(10, 15)}) == 1
    assert got[1] != got[10]


def test_flatten_node_properties(spark):
    nodes = spark.createDataFrame([(1, {"id": "1", "name": "a"}), (2, {"id": "2"}), (3, {})], "id bigint, properties map<string,string>")
    got = gr.flatten_node_properties(nodes)
    assert got.columns == ["node_id", "id", "name"]
    assert [tuple(r) for r in got.orderBy("node_id").collect()] == [(1, "1", "a"), (2, "2", None), (3, None, None)]
