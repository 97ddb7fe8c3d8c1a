"""The user graph: node export, edge batches, one-hop matches, friendships and graph algorithms.

Edges are ``relationships`` rows (from_user_id, to_user_id, relationship_type, created_at).
Friendship is undirected: a FRIEND row in either direction links two users. Iterative
algorithms keep their state in small per-node tables, cut lineage with reliable
checkpoints in the session's checkpoint folder, and stop at a fixed point.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialake.operators.topk import top_k_per_key
from socialake.session import ensure_checkpoint_dir

# Relationship types the graph accepts, exactly as written.
RELATIONSHIP_TYPES = ("FRIEND", "FOLLOW", "BLOCKED")


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every user id found at either end of an edge, once, as ``id``."""
    ends = edges.select(F.col("from_user_id").alias("id")).unionByName(edges.select(F.col("to_user_id").alias("id")))
    return ends.where(F.col("id").isNotNull()).distinct()


def add_relationships(vertices: DataFrame, edges: DataFrame, new: DataFrame):
    """Append a batch of edges; returns (vertices, edges, rejected).

    A batch row is accepted when its type is exactly FRIEND, FOLLOW or BLOCKED and both
    ends are present; it is appended even if an equal edge exists, self-loops included.
    Endpoints not yet present become vertices. Rejected rows carry a ``reason``.
    """
    cols = ["from_user_id", "to_user_id", "relationship_type", "created_at"]
    ok = F.col("relationship_type").isin(list(RELATIONSHIP_TYPES)) & F.col("from_user_id").isNotNull() & F.col("to_user_id").isNotNull()
    accepted = new.where(ok).select(*cols)
    rejected = new.where(~F.coalesce(ok, F.lit(False))).select(
        *cols,
        F.when(~F.coalesce(F.col("relationship_type").isin(list(RELATIONSHIP_TYPES)), F.lit(False)), F.lit("unknown_type"))
        .otherwise(F.lit("missing_endpoint")).alias("reason"),
    )
    all_edges = edges.select(*cols).unionByName(accepted)
    all_vertices = vertices.select("id").unionByName(graph_nodes(accepted)).distinct()
    return all_vertices, all_edges, rejected


def match_relationships(edges: DataFrame, rel_type: str = "FRIEND", k: int = 25) -> DataFrame:
    """The first k edges of one type by (from, to, created_at with nulls last)."""
    return edges.where(F.col("relationship_type") == rel_type).orderBy(
        F.col("from_user_id").asc(), F.col("to_user_id").asc(), F.col("created_at").asc_nulls_last()
    ).limit(k)


def mutual_friendships(edges: DataFrame) -> DataFrame:
    """Unordered pairs with FRIEND edges in both directions, and since when both directions existed.

    Each edge is keyed by its unordered pair with a direction flag, so a single
    aggregation finds both directions without a self-join.
    """
    friends = edges.where(
        (F.col("relationship_type") == "FRIEND") & (F.col("from_user_id") != F.col("to_user_id"))
    )
    forward = F.col("from_user_id") < F.col("to_user_id")
    keyed = friends.select(
        F.least("from_user_id", "to_user_id").alias("user_a"),
        F.greatest("from_user_id", "to_user_id").alias("user_b"),
        forward.alias("_fwd"),
        "created_at",
    )
    per_pair = keyed.groupBy("user_a", "user_b").agg(
        F.max(F.col("_fwd").cast("int")).alias("_has_ab"),
        F.max((~F.col("_fwd")).cast("int")).alias("_has_ba"),
        F.min(F.when(F.col("_fwd"), F.col("created_at"))).alias("_ab"),
        F.min(F.when(~F.col("_fwd"), F.col("created_at"))).alias("_ba"),
    )
    both = per_pair.where((F.col("_has_ab") == 1) & (F.col("_has_ba") == 1))
    since = F.when(F.col("_ab").isNotNull() & F.col("_ba").isNotNull(), F.greatest("_ab", "_ba"))
    return both.select("user_a", "user_b", since.alias("since"))


def friendships(edges: DataFrame) -> DataFrame:
    """Undirected friendships as both directed pairs (src, dst), each once, no self-loops."""
    friends = edges.where(
        (F.col("relationship_type") == "FRIEND") & (F.col("from_user_id") != F.col("to_user_id"))
    ).select(F.col("from_user_id").alias("src"), F.col("to_user_id").alias("dst"))
    return friends.unionByName(friends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


# Links of one middle user that a single task handles on each side of a two-hop join.
HUB_ROWS = 20_000


def two_hops(left: DataFrame, right: DataFrame, middle: str, hub_rows: int | None = None) -> DataFrame:
    """``left`` joined with ``right`` on ``middle``, with the links of hubs split over tasks.

    A middle with more than ``hub_rows`` links on a side has them dealt into blocks. Every block of
    one side meets every block of the other, each pair in its own group of the shuffle, so no pair is
    lost and none is made twice. Both sides hold distinct rows.
    """
    limit = HUB_ROWS if hub_rows is None else hub_rows
    sides = {"_left": left, "_right": right}
    hubs = None
    for side, links in sides.items():
        sizes = links.groupBy(middle).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
        sizes = sizes.select(middle, F.ceil(F.col("_n") / limit).cast("int").alias(side))
        hubs = sizes if hubs is None else hubs.join(sizes, middle, "full_outer")
    split = {}
    for (side, links), other in zip(sides.items(), ("_right", "_left")):
        dealt = links.join(hubs, middle, "left").na.fill(1, ["_left", "_right"])
        own = F.pmod(F.xxhash64(*links.columns), F.col(side)).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        split[side] = dealt.select(*links.columns, own.alias(f"{side}_block"), copies.alias(f"{other}_block"))
    return split["_left"].join(split["_right"], [middle, "_left_block", "_right_block"]).drop("_left_block", "_right_block")


# Suggestions of one combination of hubs that travel together to its users.
PAGE_ROWS = 16


def _hub_suggestions(users: DataFrame, combinations: DataFrame, members: DataFrame, k: int, min_common: int) -> DataFrame:
    """For each user, those who share most hubs with the user: at least ``k`` beyond the user's own exclusions.

    ``users`` holds (user_id, combination, excluded), ``combinations`` the hubs of each combination,
    which is named by its smallest member, and ``members`` its (combination, candidate_id). Combinations
    are compared instead of users. One of them can only add to the first n suggestions if its smallest
    member is among the first n smallest members.
    """
    depth = users.withColumn("_depth", F.lit(k) + F.col("excluded"))
    deepest = depth.groupBy("combination").agg(F.max("_depth").alias("_deepest"))
    hubs = combinations.select("combination", F.explode("hubs").alias("_hub"))
    others = hubs.withColumnRenamed("combination", "_other")
    shared = hubs.join(others, "_hub").groupBy("combination", "_other").agg(F.count(F.lit(1)).alias("common_friends"))
    best = Window.partitionBy("combination").orderBy(F.desc("common_friends"), "_other")
    near = shared.where(F.col("common_friends") >= min_common).join(deepest, "combination")
    near = near.withColumn("_place", F.row_number().over(best)).where("_place <= _deepest").drop("_place")
    placed = members.select(
        F.col("combination").alias("_other"), "candidate_id", F.row_number().over(Window.partitionBy("combination").orderBy("candidate_id")).alias("_place")
    )
    found = near.join(placed, "_other").where("_place <= _deepest")
    order = Window.partitionBy("combination").orderBy(F.desc("common_friends"), "candidate_id")
    found = found.withColumn("_rank", F.row_number().over(order)).where("_rank <= _deepest")
    pages = found.select("combination", F.floor((F.col("_rank") - 1) / PAGE_ROWS).alias("_page"), "_rank", "candidate_id", "common_friends")
    last = F.floor((F.col("_depth") - 1) / PAGE_ROWS)
    wanted = depth.select("user_id", "combination", "_depth", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("_page"))
    return wanted.join(pages, ["combination", "_page"]).where("_rank <= _depth").select("user_id", "candidate_id", "common_friends")


def friend_recommendations(edges: DataFrame, k: int = 5, min_common: int = 2, hub_friends: int | None = None) -> DataFrame:
    """Up to k non-friend, non-blocked candidates per user, ranked by shared friends.

    A friend with more than ``hub_friends`` friends (by default the square root of the number of
    friendships) is a hub. Pairs of users are only made through other friends; the hubs that both
    know are added to their count. Users who share nothing but hubs are ranked once for each
    combination of hubs, as deep as one of its users may have to look.
    """
    fr = _checkpointed(friendships(edges))
    blocks = edges.where(F.col("relationship_type") == "BLOCKED").select(
        F.col("from_user_id").alias("user_id"), F.col("to_user_id").alias("candidate_id")
    )
    blocked = blocks.unionByName(blocks.select(F.col("candidate_id").alias("user_id"), F.col("user_id").alias("candidate_id")))
    closed = fr.select(F.col("src").alias("user_id"), F.col("dst").alias("candidate_id")).unionByName(blocked).distinct()

    limit = math.isqrt(fr.count()) if hub_friends is None else hub_friends
    sizes = fr.groupBy("src").agg(F.count(F.lit(1)).alias("_n"))
    hubs = _checkpointed(sizes.where(F.col("_n") > limit).select(F.col("src").alias("dst")))
    known = fr.join(hubs, "dst").groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("hubs"))
    known = _checkpointed(known.select(F.col("src").alias("user_id"), "hubs"))
    combinations = _checkpointed(known.groupBy("hubs").agg(F.min("user_id").alias("combination")))
    members = _checkpointed(known.join(combinations, "hubs").select("user_id", "combination"))

    # Users with fewer friends than a suggestion needs can't be part of one.
    able = fr.join(sizes.where(F.col("_n") >= min_common).select("src"), "src", "left_semi").join(hubs, "dst", "left_anti")
    able = able.select(F.col("src").alias("user_id"), F.col("dst").alias("_mid")).join(members, "user_id", "left")
    right = able.select("_mid", F.col("user_id").alias("candidate_id"), F.col("combination").alias("_other"))
    paths = able.join(right, "_mid").where(F.col("user_id") != F.col("candidate_id"))
    met = paths.groupBy("user_id", "candidate_id").agg(F.count(F.lit(1)).alias("_n"), F.max("combination").alias("combination"), F.max("_other").alias("_other"))
    met = met.join(combinations, "combination", "left").join(combinations.select(F.col("combination").alias("_other"), F.col("hubs").alias("_hubs")), "_other", "left")
    both = F.coalesce(F.size(F.array_intersect("hubs", "_hubs")), F.lit(0))
    met = met.select("user_id", "candidate_id", (F.col("_n") + F.when(F.col("hubs").isNotNull() & F.col("_hubs").isNotNull(), both).otherwise(0)).alias("common_friends"))

    several = combinations.where(F.size("hubs") >= min_common)
    users = members.join(several.select("combination"), "combination", "left_semi")
    excluded = closed.groupBy("user_id").agg((F.count(F.lit(1)) + 1).alias("excluded"))
    through_hubs = _hub_suggestions(
        users.join(excluded, "user_id"), several, users.select("combination", F.col("user_id").alias("candidate_id")), k, min_common
    )
    common = met.where(F.col("common_friends") >= min_common).unionByName(through_hubs).where(F.col("user_id") != F.col("candidate_id"))
    common = common.groupBy("user_id", "candidate_id").agg(F.max("common_friends").alias("common_friends"))
    ranked = top_k_per_key(
        common.join(closed, ["user_id", "candidate_id"], "left_anti"), ["user_id"], [F.col("common_friends").desc(), F.col("candidate_id").asc()], k, "candidate_id"
    )
    return ranked.select(
        "user_id", "candidate_id", F.col("common_friends").cast("bigint").alias("common_friends"), F.col("rank").cast("int").alias("rank")
    )


def group_recommendations(edges: DataFrame, bridge: DataFrame, groups: DataFrame, k: int = 5) -> DataFrame:
    """Up to k groups per user that the user is not in, ranked by how many of the user's friends are.

    Only groups of ``groups`` are suggested; repeated memberships and friendships count once.
    """
    members = bridge.where("groups_id IS NOT NULL AND users_id IS NOT NULL").select(
        F.col("users_id").alias("_mid"), F.col("groups_id").alias("group_id")
    )
    members = members.join(groups.select(F.col("id").alias("group_id")), "group_id", "left_semi").distinct()
    friends = friendships(edges).select(F.col("src").alias("user_id"), F.col("dst").alias("_mid"))
    counted = two_hops(friends, members, "_mid").groupBy("user_id", "group_id").agg(F.count(F.lit(1)).alias("friends_in_group"))
    joined = members.select(F.col("_mid").alias("user_id"), "group_id")
    ranked = top_k_per_key(
        counted.join(joined, ["user_id", "group_id"], "left_anti"), ["user_id"], [F.desc("friends_in_group"), F.asc("group_id")], k, "group_id"
    )
    return ranked.select("user_id", "group_id", "friends_in_group", F.col("rank").cast("int"))


def _checkpointed(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def component_labels(links: DataFrame) -> DataFrame:
    """Smallest reachable node id of every node that has a link: columns ``id`` and ``label``.

    ``links`` holds (src, dst) pairs in either direction; repeats and self-loops do no harm.
    Each round rewires every node to the smallest id among its neighbours, first from the
    larger side of its links and then from the smaller, until each component is a star
    around its smallest id. A chain of n nodes takes about log n rounds. Rounds join on
    node ids, never on the label that a whole component shares, and the loop ends only when
    nothing changes, so no partial labels are ever returned.
    """
    hi, lo = F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    stars = _checkpointed(links.where(F.col("src") != F.col("dst")).select(hi, lo).distinct())
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        lowest = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("_m"))
        outward = both.join(lowest, "hi").where(F.col("lo") > F.col("hi")).select(F.col("lo").alias("hi"), F.col("_m").alias("lo")).distinct()
        centre = outward.groupBy("hi").agg(F.min("lo").alias("_m"))
        inward = outward.join(centre, "hi").where(F.col("lo") != F.col("_m")).select(F.col("lo").alias("hi"), F.col("_m").alias("lo"))
        stars = _checkpointed(centre.withColumnRenamed("_m", "lo").unionByName(inward).distinct())
        now = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    return stars.select(F.col("hi").alias("id"), F.col("lo").alias("label")).unionByName(
        stars.select(F.col("lo").alias("id"), F.col("lo").alias("label")).distinct()
    )


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Component and component size of every node of an undirected graph, by :func:`component_labels`."""
    labels = component_labels(adjacency)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("user_id"), F.col("label").alias("component_id"), F.col("component_size").cast("bigint")
    )


def friend_components(edges: DataFrame) -> DataFrame:
    """Connected components of the friendship graph, labelled by their smallest user id."""
    return connected_components(friendships(edges))


# Steps of the ranks that an extrapolation combines.
_STEPS = 5


def _step_weights(products: np.ndarray) -> list[float]:
    """Weights with sum 1 that make the weighted sum of steps shortest, from the steps' inner products."""
    size = np.trace(products)
    if size == 0:
        return [1.0] + [0.0] * (len(products) - 1)
    weights = np.linalg.lstsq(products / size, np.ones(len(products)), rcond=1e-14)[0]
    return [float(w) for w in weights / weights.sum()]


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 400,
    rounds_per_check: int = 10,
) -> DataFrame:
    """PageRank of a directed graph given as distinct (src, dst) pairs without self-loops.

    Nodes without out-edges spread their rank evenly over all nodes, like the teleport
    step. With both spreads uniform, the ranks are the normalized solution of
    ``x = damping * P^T x + (1 - damping) / N`` where P has no rows for those nodes, so
    each round is one join and one aggregation with no global value; rounds are chained
    lazily and checkpointed every ``rounds_per_check`` rounds (at least 5).

    Plain rounds only shrink the error by ``damping`` each where a few nodes link to each other
    alone. So every check combines the last rounds into the ranks that one more round would
    change least (reduced rank extrapolation). Stops when their L1 distance from the solution is
    surely below ``tolerance`` and no rank would change by more than ten times that part of itself.
    """
    nodes = _checkpointed(
        edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("user_id"), F.lit(0.0).alias("rank")).limit(0)
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = edges.join(outdeg, "src").select("src", "dst", (F.lit(damping) / F.col("_deg")).alias("_w"))
    # A row without weight leads from each node to itself: it brings the teleport share and earlier ranks along.
    weighted = _checkpointed(weighted.unionByName(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(None).cast("double").alias("_w"))))
    teleport = F.lit((1.0 - damping) / n)
    x = nodes.select("id", F.lit(1.0 / n).alias("x0"))
    for _ in range(0, max_iterations, rounds_per_check):
        for left in reversed(range(rounds_per_check)):
            # x0 is the newest rank, x1 the one before, and so on.
            earlier = [F.max(F.when(F.col("_w").isNull(), F.col(f"x{i}"))).alias(f"x{i + 1}") for i in range(_STEPS - left)]
            # Ranks are summed per target within each task before they move, so a popular node is no hot key.
            flow = weighted.join(x.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id"))
            x = flow.agg(F.sum(F.coalesce(F.col("x0") * F.col("_w"), teleport)).alias("x0"), *earlier)
        x = _checkpointed(x)
        steps = [F.col(f"x{i}") - F.col(f"x{i + 1}") for i in range(_STEPS)]
        products = x.agg(*[F.sum(a * b / F.greatest("x0", teleport)) for a in steps for b in steps]).first()
        weights = _step_weights(np.array(products, dtype=float).reshape(_STEPS, _STEPS))
        best = sum(F.lit(w) * F.col(f"x{i}") for i, w in enumerate(weights))
        change = F.abs(sum(F.lit(w) * step for w, step in zip(weights, steps)))
        x = x.select("id", best.alias("x0"), change.alias("_change"))
        total, moved, most = x.agg(F.sum("x0"), F.sum("_change"), F.max(F.col("_change") / F.greatest("x0", teleport))).first()
        # Normalizing at most doubles the distance.
        if 2 * damping / (1 - damping) * moved < tolerance * total and most < 10 * tolerance:
            return x.select(F.col("id").alias("user_id"), (F.col("x0") / F.lit(total)).alias("rank"))
        x = x.drop("_change")
    raise RuntimeError(f"ranks were not within {tolerance} of the solution after {max_iterations} rounds")


def user_pagerank(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Influence over distinct FRIEND and FOLLOW pairs, self-loops dropped."""
    directed = edges.where(
        F.col("relationship_type").isin("FRIEND", "FOLLOW") & (F.col("from_user_id") != F.col("to_user_id"))
    ).select(F.col("from_user_id").alias("src"), F.col("to_user_id").alias("dst")).distinct()
    return pagerank(spark, directed)


def label_propagation(adjacency: DataFrame, max_iterations: int = 10) -> DataFrame:
    """Communities by label propagation: each node adopts its neighbours' most common label.

    Ties go to the smallest label; a node's own label counts as one vote, which damps the
    oscillation of synchronous updates. Stops when no label changes.
    """
    nodes = adjacency.select(F.col("src").alias("id")).distinct()
    labels = _checkpointed(nodes.select("id", F.col("id").alias("label")))
    for _ in range(max_iterations):
        votes = adjacency.join(labels.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "label")
        tally = votes.unionByName(labels).groupBy("id", "label").agg(F.count(F.lit(1)).alias("_votes"))
        best = tally.groupBy("id").agg(F.max(F.struct(F.col("_votes"), (-F.col("label")).alias("_neg"))).alias("_b"))
        new_labels = _checkpointed(best.select("id", (-F.col("_b._neg")).alias("label")))
        changed = new_labels.join(labels.withColumnRenamed("label", "_old"), "id").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("user_id"), F.col("label").alias("community_id"), F.col("community_size").cast("bigint")
    )


def community_detection(edges: DataFrame) -> DataFrame:
    """Communities of the social graph: FRIEND and FOLLOW links as undirected, BLOCKED ignored."""
    linked = edges.where(
        F.col("relationship_type").isin("FRIEND", "FOLLOW") & (F.col("from_user_id") != F.col("to_user_id"))
    ).select(F.col("from_user_id").alias("src"), F.col("to_user_id").alias("dst"))
    adjacency = linked.unionByName(linked.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return label_propagation(adjacency)


def flatten_node_properties(nodes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Nodes with open properties (``id``, ``properties`` map) as ``node_id`` plus one column per property.

    A property a node lacks is null.

    Without ``keys`` the property names are found with one distinct aggregation; their
    number is the number of distinct property names, not of nodes.
    """
    if keys is None:
        found = nodes.select(F.explode(F.map_keys("properties")).alias("k")).distinct().orderBy("k").collect()
        keys = [r["k"] for r in found]
    return nodes.select(F.col("id").alias("node_id"), *[F.try_element_at("properties", F.lit(k)).alias(k) for k in keys])
