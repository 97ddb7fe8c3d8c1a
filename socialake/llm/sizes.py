"""Joins whose small side is sent to every task only after its rows have been counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers each that may be broadcast: about 16 MB.
BROADCAST_ROWS = 500_000


def sendable(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else unchanged for a shuffled join.

    ``df`` should be cheap to count (checkpointed or a small table) and hold short columns only.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
