"""Approximate distinct counts and quantiles with bounded error, in one pass and small state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialake.functions.time import interval_micros, utc_date

# Size of the distinct-count sketches as a power of two. They hold few values exactly and grow
# with what they hold, so small groups stay exact and cheap; large ones are off by under 1%.
SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC date: estimated distinct users among events with a user and a time (any type)."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy(utc_date("event_time").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).cast("bigint").alias("approx_users")
    )


def approx_session_duration_quantiles(sessions: DataFrame) -> DataFrame:
    """Per session_date: exact session count and approximate 50th, 90th and 99th percentile durations in seconds."""
    seconds = (interval_micros("duration").cast("double") / F.lit(1_000_000.0)).alias("_s")
    q = F.percentile_approx(seconds, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return sessions.groupBy("session_date").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "session_date",
        "sessions",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p90_seconds"),
        F.col("_q")[2].alias("p99_seconds"),
    )


def approx_group_senders(messages: DataFrame) -> DataFrame:
    """Per group: exact message rows and estimated distinct senders."""
    return messages.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).cast("bigint").alias("approx_senders")
    )
