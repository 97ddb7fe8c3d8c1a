"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

A hard negative scores nearly as high with the anchor as a row of the anchor's own label does, but
has another label. Vectors are dealt into shards of bounded size. In a shard every dimension has a
list of its rows in the order of that component. A search walks all lists at once, each from the end
that the sign of the anchor's component favours, and scores every row it meets in whole numbers. No
row further down can score more than the threshold, the anchor's product with the components reached.
The search ends when the threshold has fallen strictly below the last score that each window needs, so
that ties are complete. What the shards find is merged by anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialake.session import ensure_checkpoint_dir

# Vectors in a shard, and anchors in a block, on average: what one task compares at a time.
SHARD_ROWS = 16_384
FIRST_DEPTH = 32
_LONG = 2**63 - 1


def as_integers(matrix: np.ndarray) -> np.ndarray:
    """The whole numbers of a matrix as Python integers, whose products never overflow."""
    out = np.empty(matrix.shape, object)
    out[:] = [[int(x) for x in row] for row in matrix]
    return out


def whole_components(vectors: np.ndarray, anchors: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * x) of both matrices: as doubles where all their products are exact, else as Python integers."""
    rows, asked = np.floor(vectors * float(scale)), np.floor(anchors * float(scale))
    exact = float(np.abs(rows).max()) * float(np.abs(asked).max()) * rows.shape[1] < 2**53
    return (rows, asked) if exact else (as_integers(rows), as_integers(asked))


class SortedLists:
    """The rows of a shard in the order of each dimension's component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rising = np.argsort(vectors, axis=0, kind="stable")
        self.depths = [0]
        while self.depths[-1] < len(ids):
            self.depths.append(min(len(ids), max(FIRST_DEPTH, 2 * self.depths[-1])))
        reached = np.array(self.depths[1:], np.int64) - 1
        dims = np.arange(vectors.shape[1])
        self.low = vectors[self.rising[reached], dims]
        self.high = vectors[self.rising[len(ids) - 1 - reached], dims]

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each (lowest, highest) score, the k allowed rows that score highest within it, ties by smaller id."""
        count, used = len(self.ids), anchor != 0
        anchor, rising = anchor[used], self.rising[:, used]
        upward = anchor > 0
        thresholds = np.where(upward, self.high[:, used], self.low[:, used]) @ anchor
        seen = np.zeros(count, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        needed = min(low for low, _ in windows)
        for start, end, threshold in zip(self.depths, self.depths[1:], thresholds):
            fresh = np.zeros(count, bool)
            fresh[rising[start:end, ~upward]] = True
            fresh[rising[count - end : count - start, upward]] = True
            if not len(anchor):  # all products are zero: every row is met at once
                fresh[:] = True
            fresh &= ~seen
            seen |= fresh
            new = np.flatnonzero(fresh & allowed)
            found = self.vectors[new][:, used] @ anchor
            near = found >= needed
            rows, scores = np.concatenate([rows, new[near]]), np.concatenate([scores, found[near]])
            if all(threshold < self._last(scores, window, k) for window in windows):
                break
        best = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            best.append(np.stack([rows[inside], scores[inside]])[:, np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]])
        return best

    @staticmethod
    def _last(scores: np.ndarray, window: tuple[int, int], k: int) -> float:
        """The k-th highest score within the window, or the lowest that counts while there are fewer."""
        inside = scores[(scores >= window[0]) & (scores <= window[1])]
        return np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else window[0]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _searched(
    vectors: DataFrame, anchors: DataFrame, scale: int, k: int, same_label: bool, windows: Callable[[pa.Table, int], list[tuple[int, int, int]]], top: str
) -> DataFrame:
    """anchor_id, window, id (named ``top``), score and rank of the k best rows of each window.

    ``windows`` gives an anchor's windows as lowest score, highest score and name.
    """

    def find(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, int]] = []
        if len(rows) and len(wanted):
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            components, asked = whole_components(_matrix(rows["embedding"]), _matrix(wanted["anchor"]), scale)
            whole = None if same_label else SortedLists(ids, components)
            own: dict[int, SortedLists] = {}
            for place, (anchor_id, label) in enumerate(zip(wanted["anchor_id"].to_pylist(), wanted["anchor_label"].to_pylist())):
                if same_label and label not in own:
                    own[label] = SortedLists(ids[labels == label], components[labels == label])
                lists = whole or own[label]
                allowed = lists.ids != anchor_id if same_label else labels != label
                limits = windows(wanted, place)
                if len(lists.ids) and limits:
                    for (*_, window), (at, scores) in zip(limits, lists.search(asked[place], allowed, [limit[:2] for limit in limits], k)):
                        out += [(anchor_id, window, int(lists.ids[int(i)]), max(-_LONG, min(int(s), _LONG))) for i, s in zip(at, scores)]
        names = ["anchor_id", "window", "vec_id", "score"]
        return pa.table({name: pa.array([row[i] for row in out], pa.int64()) for i, name in enumerate(names)})

    keys = ["dims", "shard", "part"]
    found = vectors.groupBy(*keys).cogroup(anchors.groupBy(*(f"anchor_{key}" for key in keys))).applyInArrow(find, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).withColumnRenamed("vec_id", top)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Both tables hold (vec_id long, embedding, label); anchors are rows of ``vectors``. A component x
    counts as floor(scale * x), a score is the inner product of two such vectors; higher ones come
    first, ties go to the smaller vec_id. An anchor's positives are the ``positives`` best other rows
    of its label. Each gets the ``negatives`` best rows of other labels whose score lies between
    ``low_percent`` and ``high_percent`` of its own; a positive without any has no row, and nor has
    one with a negative score, whose bounds cross.

    Rows with a null id or label, or with a vector that is null, empty or holds null or non-finite
    components, take no part. Vectors of different lengths are never compared. Ids should be unique:
    rows that share one are told apart neither as anchors nor in the result. Other columns are not
    read. Scores beyond the range of a long are reported as its ends.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    vector, dims = F.col("embedding").cast("array<double>"), F.size("embedding")
    base = vectors.where(usable).select("vec_id", "label", vector.alias("embedding"), dims.alias("dims"))
    asked = anchors.where(usable).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), vector.alias("anchor"), dims.alias("anchor_dims")
    )
    shards, parts = (max(1, -(-df.count() // SHARD_ROWS)) for df in (base, asked))

    def dealt(key: str, count: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Every block of anchors meets every shard, each pair in a task of its own.
    base = base.select("*", dealt("vec_id", shards).alias("shard"), each(parts).alias("part"))
    asked = asked.select("*", dealt("anchor_id", parts).alias("anchor_part"), each(shards).alias("anchor_shard"))
    any_score = [(-_LONG, _LONG, 0)]
    best = _searched(base, asked, scale, positives, True, lambda wanted, place: any_score, "positive_id")
    best = best.select("anchor_id", "positive_id", F.col("score").alias("positive_score")).checkpoint()
    scores = best.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))  # at most `positives` values

    def limits(wanted: pa.Table, place: int) -> list[tuple[int, int, int]]:
        bounds = [(-(-low_percent * score // 100), high_percent * score // 100, score) for score in wanted["scores"][place].as_py()]
        return [(low, high, score) for low, high, score in bounds if low <= high]

    found = _searched(base, asked.join(scores, "anchor_id"), scale, negatives, False, limits, "negative_id")
    return best.join(found.withColumnRenamed("window", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", F.col("score").alias("negative_score")
    )
