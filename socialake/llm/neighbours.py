"""Approximate nearest neighbours by multi-probe hashing with random projections.

Each hash function projects a vector on a random direction and cuts the line into cells of
equal width; several functions together name a bucket of a table. A query looks into its own
bucket and then into neighbouring ones, in the order of how likely they are to hold close
vectors, which depends on how near the query lies to each cell border. What all tables return
is merged and ranked by exact distance.

Vectors are dealt into shards of bounded size by their id, so equal vectors spread evenly;
each shard is indexed and searched by one task, and the shards' best are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialake.session import ensure_checkpoint_dir

SHARD_ROWS = 100_000


def probe_order(functions: int, probes: int) -> list[list[int]]:
    """Sets of perturbations, most promising first, as ranks 0..2m-1 of a query's border distances.

    Rank r and rank 2m-1-r are the two borders of one function, so no set has both. The order
    follows the expected squared distance of each rank; the empty set (the own bucket) is first.
    """
    m = functions
    near = [(j * (j + 1)) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    cost = near + [1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2)) for j in range(m + 1, 2 * m + 1)]
    found: list[list[int]] = [[]]
    heap = [(cost[0], [0])]
    while heap and len(found) < probes:
        score, chosen = heapq.heappop(heap)
        if not any(2 * m - 1 - r in chosen for r in chosen):
            found.append(chosen)
        last = chosen[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (score - cost[last] + cost[last + 1], chosen[:-1] + [last + 1]))
            heapq.heappush(heap, (score + cost[last + 1], chosen + [last + 1]))
    return found


def search_shard(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, tables: int, functions: int, probes: int, width: float, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query_id, vec_id, distance) of each query's k nearest candidates among the vectors of one shard."""
    rng = np.random.default_rng(seed)
    scale = width * float(np.sqrt((vectors**2).sum(1).mean() / vectors.shape[1]))
    order = probe_order(functions, probes)
    ranks = np.zeros((len(order), 2 * functions), dtype=np.int8)
    for row, chosen in enumerate(order):
        ranks[row, chosen] = 1
    index = []
    for _ in range(tables):
        directions, shift = rng.normal(size=(vectors.shape[1], functions)), rng.random(functions)
        names = rng.integers(1, 1 << 62, functions, dtype=np.int64) | 1
        buckets = np.floor(vectors @ directions / scale + shift).astype(np.int64) @ names
        rows = np.argsort(buckets, kind="stable")
        place = queries @ directions / scale + shift
        cell = np.floor(place)
        inside = place - cell
        borders = np.concatenate([inside, 1 - inside], axis=1)  # to the cell below, then above
        moves = np.concatenate([-names, names])
        index.append((buckets[rows], rows, cell.astype(np.int64) @ names, moves[np.argsort(borders, axis=1)]))
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q in range(len(queries)):
        seen = np.zeros(len(ids), dtype=bool)
        for buckets, rows, own, moves in index:
            probed = np.unique(own[q] + ranks.astype(np.int64) @ moves[q])
            low, high = np.searchsorted(buckets, probed, "left"), np.searchsorted(buckets, probed, "right")
            sizes = high - low
            at = np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
            seen[rows[at]] = True
        seen &= ids != query_ids[q]
        if seen.sum() < k:  # too few in all probed buckets: the whole shard is compared
            seen = ids != query_ids[q]
        rows = np.flatnonzero(seen)
        distance = np.sqrt(((vectors[rows] - queries[q]) ** 2).sum(1))
        best = np.lexsort((ids[rows], distance))[:k]
        out.append((np.full(len(best), query_ids[q]), ids[rows[best]], distance[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 10, functions: int = 8, probes: int = 200, width: float = 16.0, seed: int = 5
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance) of each query's k nearest vectors found.

    Both tables hold (vec_id, embedding); a query's own id is no candidate. Ties go to the
    smaller vec_id. Vectors that are null, all zero, or hold a null or non-finite component
    take no part, nor do rows with a null id; vectors of different lengths are never compared.
    Ids must be unique within a table. ``width`` is the cell width as a multiple of the
    vectors' root mean square component.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = "vec_id IS NOT NULL AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false)) AND exists(embedding, x -> x != 0)"
    base = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("dims")).where(usable)
    asked = queries.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("dims")).where(usable)
    shards = -(-base.count() // SHARD_ROWS) or 1
    parts = max(shards, min(8, vectors.sparkSession.sparkContext.defaultParallelism))
    dealt = base.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    sent = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    schema = "query_id long, vec_id long, score double"

    def search(data: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(data) or not len(wanted):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = search_shard(
            data["vec_id"].to_numpy(), np.stack(data["embedding"]), wanted["vec_id"].to_numpy(), np.stack(wanted["embedding"]), k, tables, functions, probes, width, seed
        )
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    best = dealt.groupBy("dims", "shard").cogroup(sent.groupBy("dims", "shard")).applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
