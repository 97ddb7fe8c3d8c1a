"""Bounded samples of rows for fitting models, and a small Adam optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(docs: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Rows of at most ``limit`` of the documents that ``ids`` names, those whose ids hash lowest.

    The same rows are chosen on every run. Only ids are moved and compared; the other columns
    are read for the chosen rows alone. Null ids are left out.
    """
    order = F.xxhash64("doc_id")
    chosen = docs.select("doc_id").join(ids, "doc_id", "left_semi").distinct().orderBy(order, "doc_id").limit(limit)
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")  # at most `limit` ids


class Adam:
    """Adam steps over a dictionary of named arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for name, gradient in gradients.items():
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.001 * (gradient**2 - self.square[name])
            self.weights[name] -= scale * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)
