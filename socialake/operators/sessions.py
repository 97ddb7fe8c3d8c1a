"""Sessions rebuilt from START and END events, and per-day session activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialake.functions.time import interval_from_micros, micros_between, utc_date


def session_bounds(events: DataFrame) -> DataFrame:
    """Per session_id: earliest START (with its user, lowest id on ties) and latest END.

    ``events`` are cleaned session events. One aggregation keyed by session_id; partial
    minima and maxima are taken before the shuffle.
    """
    timed = events.where(F.col("event_time").isNotNull())
    start = F.min(F.when(F.col("event_type") == "START", F.struct(F.col("event_time").alias("t"), F.col("user_id").alias("u"))))
    end = F.max(F.when(F.col("event_type") == "END", F.col("event_time")))
    return timed.groupBy("session_id").agg(start.alias("_start"), end.alias("session_end")).select(
        "session_id",
        F.col("_start.u").alias("user_id"),
        F.col("_start.t").alias("session_start"),
        "session_end",
    )


def session_pairs(events: DataFrame) -> DataFrame:
    """Sessions with both a START and an END: owner, bounds, duration (may be negative), start date."""
    return pairs_from_bounds(session_bounds(events))


def pairs_from_bounds(bounds: DataFrame) -> DataFrame:
    """Keep sessions that have both bounds; add duration and start date."""
    bounds = bounds.where(F.col("session_start").isNotNull() & F.col("session_end").isNotNull())
    return bounds.select(
        "session_id",
        "user_id",
        "session_start",
        "session_end",
        interval_from_micros(micros_between("session_start", "session_end")).alias("duration"),
        utc_date("session_start").alias("session_date"),
    )


def daily_session_micros(events: DataFrame) -> DataFrame:
    """Per (user_id, UTC date): distinct sessions and the first-to-last event span in microseconds."""
    timed = events.where(F.col("event_time").isNotNull())
    return timed.groupBy("user_id", utc_date("event_time").alias("date")).agg(
        F.count_distinct("session_id").alias("sessions"),
        (F.max(F.unix_micros("event_time")) - F.min(F.unix_micros("event_time"))).alias("span_micros"),
    )


def daily_sessions(events: DataFrame) -> DataFrame:
    """Per (user_id, date): ``total_nbr_connexion`` (distinct sessions) and ``total_spend_time`` (span)."""
    daily = daily_session_micros(events)
    return daily.select(
        "user_id",
        "date",
        F.col("sessions").cast("int").alias("total_nbr_connexion"),
        interval_from_micros("span_micros").alias("total_spend_time"),
    )
