"""Record validation as a write interface applies it, listing every error of a record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialake.functions.ids import is_uuid
from socialake.functions.text import is_well_formed_email


def error_list(checks: list[tuple[str, Column]]) -> Column:
    """Sorted codes of the checks whose condition holds (a null condition does not hold)."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def with_errors(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """All input columns plus ``errors`` and ``is_valid``."""
    errors = error_list(checks)
    return df.select("*", errors.alias("errors")).withColumn("is_valid", F.size("errors") == 0)


def user_checks() -> list[tuple[str, Column]]:
    """Account checks: an email that is present and well formed, and a password. Names are optional."""
    return [
        ("email_missing", F.col("email").isNull()),
        ("email_malformed", F.col("email").isNotNull() & ~F.coalesce(is_well_formed_email("email"), F.lit(False))),
        ("password_missing", F.col("password").isNull()),
    ]


def message_checks() -> list[tuple[str, Column]]:
    """Message checks: UUID conversation, message and sender ids; content and time present."""
    return [
        ("conversation_invalid", ~is_uuid("group_id")),
        ("message_id_invalid", ~is_uuid("message_id")),
        ("sender_invalid", ~is_uuid("user_id")),
        ("content_missing", F.col("content").isNull()),
        ("created_at_missing", F.col("created_at").isNull()),
    ]


def notification_checks() -> list[tuple[str, Column]]:
    """Notification checks: UUID notification and user ids; content, state and time present."""
    return [
        ("notification_id_invalid", ~is_uuid("notification_id")),
        ("user_invalid", ~is_uuid("user_id")),
        ("content_missing", F.col("content").isNull()),
        ("state_missing", F.col("state").isNull()),
        ("time_missing", F.col("notification_time").isNull()),
    ]


USER_KEYS = ["id"]
MESSAGE_KEYS = ["group_id", "message_id"]
NOTIFICATION_KEYS = ["notification_id", "state"]


def validate_user_records(users: DataFrame) -> DataFrame:
    """Per account: validity and sorted error codes."""
    return with_errors(users, user_checks()).select(*USER_KEYS, "is_valid", "errors")


def validate_message_records(messages: DataFrame) -> DataFrame:
    """Per message row: validity and sorted error codes."""
    return with_errors(messages, message_checks()).select(*MESSAGE_KEYS, "is_valid", "errors")


def validate_notification_records(notifications: DataFrame) -> DataFrame:
    """Per notification row: validity and sorted error codes."""
    return with_errors(notifications, notification_checks()).select(*NOTIFICATION_KEYS, "is_valid", "errors")
