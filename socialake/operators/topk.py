"""Exact top-k per key that never sorts a whole hot key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Up to this k, Spark cuts each key's rows to k within every task before they move (its default
# for spark.sql.optimizer.windowGroupLimitThreshold).
_CUT_EARLY = 1000


def top_k_per_key(df: DataFrame, keys: list[str], order: list[Column], k: int, spread_col: str, spread: int = 16) -> DataFrame:
    """The first k rows per key by ``order``, with a ``rank`` column (1..k).

    For a small k, every task sends at most k rows of a key, and they move once. For a larger
    one, rows are first ranked within (key, hash(spread_col) mod spread) and cut to k, then the
    at most ``spread * k`` survivors per key are ranked again. The answer equals a single
    ranking per key because every row of the global top k is in the top k of its part.
    ``order`` must be a total order (end it with a unique column).
    """
    if k > _CUT_EARLY:
        part = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spread))
        first = Window.partitionBy(*keys, part).orderBy(*order)
        df = df.withColumn("_part_rank", F.row_number().over(first)).where(F.col("_part_rank") <= k).drop("_part_rank")
    final = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
