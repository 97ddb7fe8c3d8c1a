"""Daily user activity: sessions, active span, messages sent and money spent per user and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialake.functions.numeric import money
from socialake.functions.time import interval_from_micros, utc_date
from socialake.operators.sessions import daily_session_micros, daily_sessions

__all__ = ["daily_sessions", "daily_messages", "daily_spend", "merge_daily_metrics", "user_activity_per_day", "ACTIVITY_COLUMNS"]

ACTIVITY_COLUMNS = [
    "user_id",
    "date",
    "total_nbr_connexion",
    "total_spend_time",
    "total_message_send_this_day",
    "total_money_spend",
]


def daily_messages(messages: DataFrame) -> DataFrame:
    """Per (user_id, UTC date of created_at): number of cleaned message rows (repeats count)."""
    timed = messages.where(F.col("created_at").isNotNull())
    return timed.groupBy("user_id", utc_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).cast("int").alias("total_message_send_this_day")
    )


def _daily_spend_exact(purchases: DataFrame) -> DataFrame:
    timed = purchases.where(F.col("purchase_time").isNotNull())
    return timed.groupBy("user_id", utc_date("purchase_time").alias("date")).agg(
        F.sum(money("amount")).alias("spend")
    )


def daily_spend(purchases: DataFrame) -> DataFrame:
    """Per (user_id, UTC date of purchase_time): sum of amount; refunds subtract, currencies add as numbers."""
    return _daily_spend_exact(purchases).select(
        "user_id", "date", F.col("spend").cast("double").alias("total_money_spend")
    )


def merge_daily_metrics(sessions: DataFrame, messages: DataFrame, purchases: DataFrame) -> DataFrame:
    """Merge per-(user_id, date) session, message and spend tables into one row per key.

    Equivalent to two full outer joins on (user_id, date) when each input is unique on the
    key, but done as one stacked aggregation. Inputs have the columns of
    :func:`daily_sessions`, :func:`daily_messages` and :func:`daily_spend`.
    """
    s = sessions.select(
        "user_id", "date", F.col("total_nbr_connexion").cast("bigint").alias("c"),
        (F.col("total_spend_time").cast("decimal(24,6)") * F.lit(1_000_000)).cast("bigint").alias("s"),
        F.lit(None).cast("bigint").alias("m"), F.lit(None).cast("decimal(38,9)").alias("p"),
    )
    m = messages.select(
        "user_id", "date", F.lit(None).cast("bigint").alias("c"), F.lit(None).cast("bigint").alias("s"),
        F.col("total_message_send_this_day").cast("bigint").alias("m"), F.lit(None).cast("decimal(38,9)").alias("p"),
    )
    p = purchases.select(
        "user_id", "date", F.lit(None).cast("bigint").alias("c"), F.lit(None).cast("bigint").alias("s"),
        F.lit(None).cast("bigint").alias("m"), money("total_money_spend").alias("p"),
    )
    return _sum_stacked(s.unionByName(m).unionByName(p))


def _sum_stacked(stacked: DataFrame) -> DataFrame:
    merged = stacked.groupBy("user_id", "date").agg(
        F.sum("c").alias("c"), F.sum("s").alias("s"), F.sum("m").alias("m"), F.sum("p").alias("p")
    )
    return merged.select(
        "user_id",
        "date",
        F.coalesce(F.col("c"), F.lit(0)).cast("int").alias("total_nbr_connexion"),
        interval_from_micros(F.coalesce(F.col("s"), F.lit(0))).alias("total_spend_time"),
        F.coalesce(F.col("m"), F.lit(0)).cast("int").alias("total_message_send_this_day"),
        F.coalesce(F.col("p"), F.lit(0)).cast("double").alias("total_money_spend"),
    )


def user_activity_per_day(events: DataFrame, messages: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per (user_id, date) found in any input, zero where a user has no such activity.

    Inputs are the cleaned session events, group messages and purchases. Each side is
    aggregated on its own (with map-side partial aggregation), then the three keyed
    results are stacked and summed in one more aggregation. That equals a full outer
    join of the three on (user_id, date), because each side is unique on the key, but
    needs a single shuffle and no join, so a busy user cannot skew a join task.
    """
    sessions = daily_session_micros(events).select(
        "user_id", "date", F.col("sessions").alias("c"), F.col("span_micros").alias("s"),
        F.lit(None).cast("bigint").alias("m"), F.lit(None).cast("decimal(38,9)").alias("p"),
    )
    msgs = daily_messages(messages).select(
        "user_id", "date", F.lit(None).cast("bigint").alias("c"), F.lit(None).cast("bigint").alias("s"),
        F.col("total_message_send_this_day").cast("bigint").alias("m"), F.lit(None).cast("decimal(38,9)").alias("p"),
    )
    spend = _daily_spend_exact(purchases).select(
        "user_id", "date", F.lit(None).cast("bigint").alias("c"), F.lit(None).cast("bigint").alias("s"),
        F.lit(None).cast("bigint").alias("m"), F.col("spend").cast("decimal(38,9)").alias("p"),
    )
    return _sum_stacked(sessions.unionByName(msgs).unionByName(spend))
