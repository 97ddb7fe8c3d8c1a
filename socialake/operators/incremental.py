"""Incremental refresh of the gold tables: dates that new rows touch, or one business date.

Only the dates that the new rows touch are recomputed, from every row of those dates;
other dates keep their stored rows. Because each activity row depends only on its own
date's events, the result equals a full recomputation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialake.functions.time import utc_date, utc_timestamp
from socialake.operators import activity as act
from socialake.operators.notifications import notif_impact_per_day, notifications_with_success, sessions_after_notification
from socialake.operators.sessions import session_pairs

TIME_COLUMNS = {"sessions": "event_time", "messages": "created_at", "purchases": "purchase_time"}


def within_days(sessions: DataFrame, messages: DataFrame, purchases: DataFrame, first, last=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows from the UTC date ``first`` to ``last`` (included; open-ended without it).

    A half-open range on the bare time columns, which Parquet sources use to skip files and row groups.
    """
    frames = []
    for kind, frame in (("sessions", sessions), ("messages", messages), ("purchases", purchases)):
        column = F.col(TIME_COLUMNS[kind])
        frame = frame.where(column >= utc_timestamp(first.isoformat()))
        frames.append(frame if last is None else frame.where(column < utc_timestamp((last + timedelta(days=1)).isoformat())))
    return tuple(frames)


def touched_dates(sessions: DataFrame, messages: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct UTC dates of the given (cleaned) rows that carry a time."""
    parts = [
        frame.where(F.col(TIME_COLUMNS[kind]).isNotNull()).select(utc_date(TIME_COLUMNS[kind]).alias("date"))
        for kind, frame in (("sessions", sessions), ("messages", messages), ("purchases", purchases))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def activity_for_dates(sessions: DataFrame, messages: DataFrame, purchases: DataFrame, dates: DataFrame) -> DataFrame:
    """Activity rows of the given dates, recomputed from every input row of those dates.

    ``dates`` holds one row per calendar day, so its size is bounded by the span of time
    covered, not by the data volume; it is broadcast to filter the inputs.
    """
    days = F.broadcast(dates.select("date").distinct())
    first, last = dates.agg(F.min("date"), F.max("date")).first()
    if first is not None:
        sessions, messages, purchases = within_days(sessions, messages, purchases, first, last)

    def on_days(frame: DataFrame, kind: str) -> DataFrame:
        keyed = frame.withColumn("_d", utc_date(TIME_COLUMNS[kind]))
        return keyed.join(days, keyed["_d"] == days["date"], "left_semi").drop("_d")

    return act.user_activity_per_day(on_days(sessions, "sessions"), on_days(messages, "messages"), on_days(purchases, "purchases"))


def merge_dates(base: DataFrame, refreshed: DataFrame, dates: DataFrame) -> DataFrame:
    """``base`` without the given dates, plus the refreshed rows of those dates."""
    days = F.broadcast(dates.select("date").distinct())
    kept = base.join(days, "date", "left_anti")
    return kept.unionByName(refreshed.select(*base.columns))


def impact_for_day(notifications: DataFrame, states: DataFrame, events: DataFrame, day) -> DataFrame:
    """Notification impact rows of the UTC date ``day``, equal to those of a full recomputation.

    Inputs are cleaned. Notifications and session starts are read for that day alone. A session's other
    events may lie on any date, so they are looked up by the ids of the sessions that have a start that
    day; read receipts are matched by key, as they arrive at any time.
    """
    first, after = utc_timestamp(day.isoformat()), utc_timestamp((day + timedelta(days=1)).isoformat())
    sent = notifications.where((F.col("notification_time") >= first) & (F.col("notification_time") < after))
    started = events.where((F.col("event_type") == "START") & (F.col("event_time") >= first) & (F.col("event_time") < after))
    sessions = session_pairs(events.join(started.select("session_id").distinct(), "session_id", "left_semi"))
    flagged = notifications_with_success(sent, states)
    return notif_impact_per_day(sessions_after_notification(flagged, sessions.where(F.col("session_date") == F.lit(day))))
