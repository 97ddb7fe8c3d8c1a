"""Text quality learned from trusted positives and unlabelled text, without any negatives.

The network minimises the non-negative unbiased risk of positive-unlabelled learning: the
loss of calling positives negative, which unlabelled text contains in the proportion of the
class prior, is taken out of the unlabelled loss, and a batch in which that difference falls
below zero is stepped back instead of being overfitted. The prior is estimated from the same
two samples, as the smallest ratio of unlabelled to positive rows above any score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from socialake.llm.text import blocks, find_words, text_bytes
from socialake.llm.training import Adam, bounded_sample

# Kinds of bytes whose shares describe a text.
_KINDS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"|", b"#$%&*@^~+=<>/\\_[]{}`", b"\n", b" \t\r",
    bytes(range(128, 256)),
]
_KIND = np.zeros((256, len(_KINDS)))
for _column, _members in enumerate(_KINDS):
    _KIND[list(_members), _column] = 1.0
_LETTER = np.zeros(256, dtype=bool)
_LETTER[list(_KINDS[0] + _KINDS[1] + _KINDS[2] + _KINDS[9])] = True
FEATURES = len(_KINDS) + 7


def describe(column: pa.Array) -> np.ndarray:
    """One row of features per text: shares of kinds of bytes, and repetition and shape of its words."""
    out = np.zeros((len(column), FEATURES))
    data, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        words = find_words(data, offsets[first : last + 1])
        raw = data[offsets[first] : offsets[last]]
        for row in range(first, last):
            low, high = offsets[row] - offsets[first], offsets[row + 1] - offsets[first]
            a, b = words.bounds[row - first], words.bounds[row - first + 1]
            if a == b:
                continue
            out[row, : len(_KINDS)] = np.bincount(raw[low:high], minlength=256) @ _KIND / (high - low)
            hashes, n = words.hashes[a:b], b - a
            ordered = np.sort(hashes)
            changes = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
            out[row, len(_KINDS) :] = (
                np.log1p(n),
                (words.ends[a:b] - words.starts[a:b]).mean(),
                (len(changes) - 1) / n,
                np.count_nonzero(hashes[1:] == hashes[:-1]) / n,
                np.diff(changes).max() / n,
                np.count_nonzero(~_LETTER[raw[words.ends[a:b] - 1]]) / n,
                np.log1p(len(changes) - 1) / np.log1p(n),
            )
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of one hidden layer over standardised features, and the estimated share of good text."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1 per row of features; higher means better text."""
        x = np.clip((features - self.centre) / self.scale, -6, 6)
        return _sigmoid(np.tanh(x @ self.weights["in"] + self.weights["shift"]) @ self.weights["out"] + self.weights["bias"][0])


def _train(x: np.ndarray, positives: int, prior: float | None, hidden: int, steps: int, seed: int) -> dict[str, np.ndarray]:
    """Weights after Adam steps; rows before ``positives`` are trusted, the rest unlabelled.

    With a prior, the non-negative risk under the sigmoid loss; without one, the plain
    logistic loss of telling the two samples apart, for estimating the prior.
    """
    rng = np.random.default_rng(seed)
    w = {"in": rng.normal(0, 0.3, (x.shape[1], hidden)), "shift": np.zeros(hidden), "out": rng.normal(0, 0.3, hidden), "bias": np.zeros(1)}
    adam, half = Adam(w), 1024
    for _ in range(steps):
        p, u = rng.integers(0, positives, half), rng.integers(positives, len(x), half)
        batch = x[np.concatenate([p, u])]
        h = np.tanh(batch @ w["in"] + w["shift"])
        s = _sigmoid(h @ w["out"] + w["bias"][0])
        if prior is None:
            slope = np.concatenate([s[:half] - 1, s[half:]]) / (2 * half)
        else:
            steep = s * (1 - s) / half
            negative = s[half:].mean() - prior * s[:half].mean()
            if negative >= 0:
                slope = np.concatenate([-2 * prior * steep[:half], steep[half:]])
            else:
                slope = np.concatenate([prior * steep[:half], -steep[half:]])
        back = np.outer(slope, w["out"]) * (1 - h**2)
        adam.update({
            "in": batch.T @ back + 1e-4 * w["in"], "shift": back.sum(0), "out": h.T @ slope + 1e-4 * w["out"], "bias": np.array([slope.sum()]),
        })
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives in the unlabelled rows, from the scores of both.

    Above any score, unlabelled text holds at least the prior times the share of positives
    found there, so the smallest such ratio, with a margin for sampling, bounds the prior.
    """
    cuts = np.quantile(positive, np.linspace(0.02, 0.7, 60))
    p = np.array([(positive >= c).mean() for c in cuts])
    u = np.array([(unlabelled >= c).mean() for c in cuts])
    margin = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(positive)) + 1 / np.sqrt(len(unlabelled)))
    best = np.argmin((u + margin) / p)
    return float(np.clip(u[best] / p[best], 0.05, 0.98))


def fit_quality(docs: DataFrame, positives: DataFrame, unlabelled: DataFrame, sample: int = 20_000, hidden: int = 16, steps: int = 1_500, seed: int = 7) -> QualityModel | None:
    """Fit the model on at most ``sample`` documents of each kind, given by doc_id; None if either has none."""
    schema = ", ".join(f"f{i} double" for i in range(FEATURES))

    def features(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in describe(batch.column("text")).T], names=[f"f{i}" for i in range(FEATURES)])

    both = [bounded_sample(docs, ids, sample).select("text").mapInArrow(features, schema).toPandas().to_numpy() for ids in (positives, unlabelled)]
    if not len(both[0]) or not len(both[1]):
        return None
    both = [np.random.default_rng(seed).permutation(x[np.lexsort(x.T)]) for x in both]
    centre, scale = both[1].mean(0), both[1].std(0) + 1e-3
    x = np.clip((np.concatenate(both) - centre) / scale, -6, 6)
    n = len(both[0])
    # Scores of rows that a network was not trained on, for either half in turn.
    held = np.arange(len(x)) % 2 == 1
    scores = np.zeros(len(x))
    for part in (held, ~held):
        if part[:n].any() and part[n:].any():
            weights = _train(x[part], int(part[:n].sum()), None, 4, steps // 4, seed)
            scores[~part] = QualityModel(centre, scale, weights, 0.5).score(np.concatenate(both)[~part])
    prior = estimate_prior(scores[:n], scores[n:])
    return QualityModel(centre, scale, _train(x, n, prior, hidden, steps, seed), prior)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Every row with ``quality_score`` (0 to 1), from its whole text; a column of that name is replaced.

    Null and blank texts are scored like any other, from features that are all zero. Without
    a model (no training text) every score is 0.5. Rows are scored where they lie, without a join.
    """

    def score(batches):
        for batch in batches:
            features = describe(batch.column("text"))
            values = model.score(features) if model else np.full(len(features), 0.5)
            yield batch.append_column("quality_score", pa.array(values, pa.float64()))

    docs = docs.drop("quality_score")
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("quality_score", DoubleType())]))
