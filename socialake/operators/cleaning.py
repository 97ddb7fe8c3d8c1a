"""Bronze-to-silver cleaning of the nine operational tables.

Each table has an ordered list of rules. ``annotate_rejections`` tags every row with the
first rule that removes it; the ``clean_*`` functions keep the rows no rule removes; and
``cleaning_rejections`` counts and quarantines the removed rows. Deduplication keeps the
lowest id per key and runs before the date check, so an email whose first account has a
bad creation time disappears rather than falling back to a later account.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialake.functions.text import has_visible_text
from socialake.functions.time import utc_timestamp
from socialake.operators.quality import all_present, keep_lowest

NOTIFICATION_STATES_ALLOWED = ("SEEN", "DELETED", "CLICKED")
SESSION_EVENT_TYPES = ("START", "END")

MISSING = "missing_required"
BLANK = "blank_content"
NOT_ALLOWED = "value_not_allowed"
DUPLICATE = "duplicate_key"
BAD_DATE = "bad_date"


def _as_of(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return utc_timestamp(as_of)


def _not_allowed(col: str, values) -> Column:
    return ~F.col(col).isin(list(values))


def _late(col: str, as_of: Column) -> Column:
    return F.col(col).isNull() | (F.col(col) > as_of)


# ---------------------------------------------------------------- clean_* (kept rows)

def clean_users(df: DataFrame, as_of) -> DataFrame:
    """Require an email, keep the lowest id per exact email, then drop null or future ``created_at``."""
    cutoff = _as_of(as_of)
    first = keep_lowest(df.where(F.col("email").isNotNull()), ["email"], "id")
    return first.where(~_late("created_at", cutoff))


def clean_groups(df: DataFrame, as_of) -> DataFrame:
    """Require a name, keep the lowest id per exact name, then drop null or future ``created_at``."""
    cutoff = _as_of(as_of)
    first = keep_lowest(df.where(F.col("name").isNotNull()), ["name"], "id")
    return first.where(~_late("created_at", cutoff))


def clean_memberships(df: DataFrame) -> DataFrame:
    """Require both ids and store them as plain decimal text; repeated pairs stay."""
    kept = df.where(all_present(df, ["groups_id", "users_id"]))
    return kept.select(
        F.col("groups_id").cast("string").alias("groups_id"),
        F.col("users_id").cast("string").alias("users_id"),
    )


def clean_activities(df: DataFrame, as_of) -> DataFrame:
    """Require a title and a schedule; drop activities scheduled after ``as_of``."""
    cutoff = _as_of(as_of)
    return df.where(all_present(df, ["title", "scheduled_at"]) & (F.col("scheduled_at") <= cutoff))


def clean_notification_states(df: DataFrame) -> DataFrame:
    """Require a user and a status; any status value passes."""
    return df.where(all_present(df, ["user_id", "status"]))


def clean_group_messages(df: DataFrame) -> DataFrame:
    """Require keys, author and content; drop content that is only white space."""
    return df.where(all_present(df, ["group_id", "user_id", "message_id", "content"]) & has_visible_text("content"))


def clean_user_notifications(df: DataFrame) -> DataFrame:
    """Require keys, content and state; keep the states SEEN, DELETED and CLICKED exactly."""
    return df.where(
        all_present(df, ["user_id", "notification_id", "content", "state"])
        & F.col("state").isin(list(NOTIFICATION_STATES_ALLOWED))
    )


def clean_user_purchases(df: DataFrame) -> DataFrame:
    """Require user, purchase id, product type and amount (NaN counts as missing)."""
    return df.where(all_present(df, ["user_id", "purchase_id", "product_type", "amount"]))


def clean_session_events(df: DataFrame) -> DataFrame:
    """Require user, session and type; keep START and END exactly."""
    return df.where(
        all_present(df, ["user_id", "session_id", "event_type"]) & F.col("event_type").isin(list(SESSION_EVENT_TYPES))
    )


def clean_users_minimal(df: DataFrame) -> DataFrame:
    """Demo cleaning: keep every account that has an email."""
    return df.where(F.col("email").isNotNull())


# ---------------------------------------------------------------- rejection reasons

def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    expr = F.lit(None).cast("string")
    for reason, removed in reversed(rules):
        expr = F.when(F.coalesce(removed, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def _flag_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Add ``_first``: true for the lowest id of each non-null key.

    The join is on (key, id), so a key shared by many rows still spreads over partitions by id.
    """
    firsts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("id").alias("id"))
        .withColumn("_first", F.lit(True))
    )
    return df.join(firsts, [key, "id"], "left").select(*df.columns, "_first")


def annotate_rejections(table: str, df: DataFrame, as_of=None) -> DataFrame:
    """The input rows with ``reason``: the first cleaning rule that removes the row, or null if kept."""
    cutoff = _as_of(as_of) if as_of is not None else None
    if table in ("app_users", "user_groups"):
        key = "email" if table == "app_users" else "name"
        flagged = _flag_duplicates(df, key)
        rules = [
            (MISSING, F.col(key).isNull()),
            (DUPLICATE, F.col("_first").isNull()),
            (BAD_DATE, _late("created_at", cutoff)),
        ]
        return flagged.withColumn("reason", _first_reason(rules)).drop("_first")
    if table == "groups_users_user":
        rules = [(MISSING, ~all_present(df, ["groups_id", "users_id"]))]
    elif table == "activities":
        rules = [(MISSING, ~all_present(df, ["title", "scheduled_at"])), (BAD_DATE, F.col("scheduled_at") > cutoff)]
    elif table == "notification_states":
        rules = [(MISSING, ~all_present(df, ["user_id", "status"]))]
    elif table == "group_messages":
        rules = [
            (MISSING, ~all_present(df, ["group_id", "user_id", "message_id", "content"])),
            (BLANK, ~has_visible_text("content")),
        ]
    elif table == "user_notifications":
        rules = [
            (MISSING, ~all_present(df, ["user_id", "notification_id", "content", "state"])),
            (NOT_ALLOWED, _not_allowed("state", NOTIFICATION_STATES_ALLOWED)),
        ]
    elif table == "user_purchases":
        rules = [(MISSING, ~all_present(df, ["user_id", "purchase_id", "product_type", "amount"]))]
    elif table == "user_session_events":
        rules = [
            (MISSING, ~all_present(df, ["user_id", "session_id", "event_type"])),
            (NOT_ALLOWED, _not_allowed("event_type", SESSION_EVENT_TYPES)),
        ]
    else:
        raise ValueError(f"no cleaning rules for table {table!r}")
    return df.withColumn("reason", _first_reason(rules))


CLEANERS = {
    "app_users": lambda df, as_of: clean_users(df, as_of),
    "user_groups": lambda df, as_of: clean_groups(df, as_of),
    "groups_users_user": lambda df, as_of: clean_memberships(df),
    "activities": lambda df, as_of: clean_activities(df, as_of),
    "notification_states": lambda df, as_of: clean_notification_states(df),
    "group_messages": lambda df, as_of: clean_group_messages(df),
    "user_notifications": lambda df, as_of: clean_user_notifications(df),
    "user_purchases": lambda df, as_of: clean_user_purchases(df),
    "user_session_events": lambda df, as_of: clean_session_events(df),
}


def clean_table(table: str, df: DataFrame, as_of: datetime | str | Column | None = None) -> DataFrame:
    """Apply the cleaning of one named table."""
    return CLEANERS[table](df, as_of)


def rejection_counts(annotated: dict[str, DataFrame]) -> DataFrame:
    """``table_name, reason, rows_removed`` over annotated tables (only reasons that remove rows)."""
    parts = [
        df.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows_removed"))
        .select(F.lit(name).alias("table_name"), "reason", "rows_removed")
        for name, df in annotated.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
