"""Notification success and the session time that follows notifications.

A notification succeeds when its state is CLICKED or a read receipt for it says ``read``
(any case). Read receipts key users and notifications by integer ids; they are mapped to
the event tables' UUIDs before the join. Session time after a notification counts every
session its user started at or after the notification on the same UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialake.functions.ids import entity_uuid
from socialake.functions.time import interval_from_micros, interval_micros, utc_date
from socialake.operators.timeline import AFTER_INCLUSIVE, range_totals


def state_uuids(states: DataFrame) -> DataFrame:
    """Read states with their integer ids mapped to event-table UUIDs (null stays null)."""
    return states.select(
        "id",
        entity_uuid("user", "user_id").alias("user_uuid"),
        entity_uuid("notification", "notification_id").alias("notification_uuid"),
        "status",
    )


def success_flag(state, status):
    """True when state is exactly CLICKED or status lower-cased (not trimmed) is 'read'."""
    return F.coalesce(state == F.lit("CLICKED"), F.lit(False)) | F.coalesce(F.lower(status) == F.lit("read"), F.lit(False))


def notifications_with_success(notifications: DataFrame, states: DataFrame) -> DataFrame:
    """One row per (cleaned notification row, matching state), or one row when no state matches.

    Repeated states multiply rows, as a left join does. The join keys are (user, notification),
    so they are as spread as the notifications themselves.
    """
    mapped = state_uuids(states).select(
        F.col("user_uuid").alias("_su"), F.col("notification_uuid").alias("_sn"), F.col("status").alias("_status")
    )
    joined = notifications.join(
        mapped,
        (notifications["user_id"] == mapped["_su"]) & (notifications["notification_id"] == mapped["_sn"]),
        "left",
    )
    return joined.select(
        "user_id",
        "notification_id",
        F.col("content").alias("content_notif"),
        F.col("notification_time").alias("notif_ts"),
        utc_date("notification_time").alias("notif_date"),
        success_flag(F.col("state"), F.col("_status")).alias("is_success"),
    )


def sessions_after_notification(flagged: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each flagged notification row with the number and total duration of later same-day sessions.

    ``flagged`` is :func:`notifications_with_success` output and ``sessions`` is
    :func:`socialake.operators.sessions.session_pairs` output. A session matches when it
    has the same user, its start date equals the notification date and it starts at or
    after the notification time. Failed notifications get their time too.
    """
    evs = sessions.select(
        "user_id",
        F.col("session_date").alias("notif_date"),
        "session_start",
        interval_micros("duration").alias("_dur"),
    )
    totals = range_totals(
        flagged,
        evs,
        keys=["user_id", "notif_date"],
        probe_time="notif_ts",
        event_time="session_start",
        measures={"sessions_after": F.lit(1), "_micros": F.col("_dur")},
        direction=AFTER_INCLUSIVE,
    )
    joined = flagged.join(totals, ["user_id", "notif_date", "notif_ts"], "left")
    return joined.select(
        "user_id",
        "notification_id",
        "content_notif",
        "notif_ts",
        "notif_date",
        "is_success",
        F.coalesce(F.col("sessions_after"), F.lit(0)).cast("bigint").alias("sessions_after"),
        interval_from_micros(F.coalesce(F.col("_micros"), F.lit(0))).alias("time_after"),
    )


def notif_impact_per_day(after: DataFrame, only_successful: bool = False) -> DataFrame:
    """Gold impact rows: per (user, content, date, success flag), the summed time after notifications.

    ``after`` is :func:`sessions_after_notification` output. With ``only_successful`` the
    failed groups keep their rows but get zero time.
    """
    keyed = after.where(F.col("notif_date").isNotNull())
    grouped = keyed.groupBy("user_id", "content_notif", "notif_date", "is_success").agg(
        F.sum(interval_micros("time_after")).alias("_micros")
    )
    micros = F.coalesce(F.col("_micros"), F.lit(0))
    if only_successful:
        micros = F.when(F.col("is_success"), micros).otherwise(F.lit(0))
    return grouped.select(
        "user_id",
        "content_notif",
        "notif_date",
        "is_success",
        interval_from_micros(micros).alias("time_spend_after_success"),
    )
