"""Hard negatives against scoring every pair."""

import math

import numpy as np
import pytest

from socialake.llm import hard_negatives as module
from socialake.llm.hard_negatives import SortedLists, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def every_pair(rows, anchors, scale=256, k=5):
    """The expected rows, by scoring every row with every anchor."""
    usable = [(i, [math.floor(scale * x) for x in v], c) for i, v, c, _ in rows if c is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in usable:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, c) for i, v, c in usable if i != anchor and len(v) == len(vector))
        for p_score, positive, _ in [s for s in scored if s[2] == label][:k]:
            near = [s for s in scored if s[2] != label and 80 * -p_score <= 100 * -s[0] <= 100 * -p_score][:k]
            out |= {(anchor, positive, rank, i, -p_score, -score) for rank, (score, i, _) in enumerate(near, 1)}
    return out


def rows_of(count, dims, seed, labels=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(labels, dims))
    picked = rng.integers(0, labels, count)
    vectors = 0.2 * (centres[picked] + rng.normal(size=(count, dims)))
    return [(i, vectors[i].tolist(), int(c if i % 5 else (c + 1) % labels), "x") for i, c in enumerate(picked)]


@pytest.mark.parametrize("shard_rows", [10**6, 60])
def test_equals_scoring_every_pair(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(module, "SHARD_ROWS", shard_rows)
    rows = rows_of(400, 6, 1)
    rows += [(1000 + i, rows[7][1], i % 2, "copy") for i in range(30)]  # ties
    # Made-up rows that take no part, or have other lengths.
    rows += [(2000, None, 1, "x"), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x"), (2002, [math.nan] * 6, 1, "x"), (2003, [math.inf] * 6, 0, "x"), (2004, rows[0][1], None, "x")]
    rows += [(2005, [], 1, "x"), (2006, [0.0] * 6, 1, "x"), (2007, [0.3, 0.4], 1, "x"), (2008, [0.3, 0.4], 1, "x"), (2009, [0.3, 0.35], 2, "x")]
    anchors = {i for i, *_ in rows if i % 20 == 0} | {7, 1001, 2007}
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(vectors, vectors.where(vectors.vec_id.isin(anchors)))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    wanted = every_pair(rows, anchors)
    assert {tuple(r) for r in found.collect()} == wanted and len(wanted) > 100


def test_whole_numbers_stay_exact_where_doubles_do_not(spark):
    rows = [(i, [3e6 + i / 512, -2e6 + i / 256], i % 2, "x") for i in range(40)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(vectors, vectors.where("vec_id < 6"))
    assert {tuple(r) for r in found.collect()} == every_pair(rows, set(range(6)))


def test_no_vectors_and_no_anchors(spark):
    vectors = spark.createDataFrame(rows_of(20, 3, 2), SCHEMA)
    assert hard_negatives(vectors, vectors.limit(0)).count() == 0
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_search_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * rng.normal(size=(20_000, 3)))
    lists, scored = SortedLists(np.arange(20_000), vectors), []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray) and key.ndim == 1:
                scored.append(len(key))
            return np.asarray(super().__getitem__(key))

    lists.vectors = vectors.view(Watched)
    [best] = lists.search(vectors[5], np.ones(20_000, bool), [(-(2**60), 2**60)], 5)
    products = vectors @ vectors[5]
    assert best[1].tolist() == sorted(products, reverse=True)[:5]
    assert 0 < sum(scored) < 5_000
