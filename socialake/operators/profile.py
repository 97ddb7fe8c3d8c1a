"""Data-quality checks: column profiles, orphan references and shared mailboxes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType, TimestampType

from socialake.functions.ids import entity_uuid
from socialake.functions.text import normalize_email

# Name of the pseudo column that stands for the whole row in a profile.
_ROW = "\u0000row"


def _value_text(df: DataFrame, name: str) -> Column:
    """An exact text form of a value for distinct counting; null for null or NaN."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(F.isnan(c), F.lit(None)).when(c == 0, F.lit("0")).otherwise(c.cast("string"))
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, BinaryType):
        return F.hex(c)
    return c.cast("string")


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column of one table: rows, nulls (NaN included), distinct non-null values, duplicate whole rows.

    The table is unpivoted to (column, value) and reduced by (column, value) with map-side
    partial counts, so one aggregation profiles every column. The whole row, in the same
    exact text form, is profiled as one more pseudo column to count repeated rows.
    """
    names = df.columns
    texts = [_value_text(df, n) for n in names]
    whole_row = F.to_json(F.array(*texts))
    cells = [F.struct(F.lit(n).alias("column_name"), t.alias("v")) for n, t in zip(names, texts)]
    cells.append(F.struct(F.lit(_ROW).alias("column_name"), whole_row.alias("v")))
    stacked = df.select(F.explode(F.array(*cells)).alias("cv")).select("cv.column_name", "cv.v")
    per_value = stacked.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("v").alias("distinct_count"),
    )
    # per_column has one row per column of this table, so this window spans a handful of rows.
    table_rows = Window.partitionBy("table_name")
    distinct_rows = F.max(F.when(F.col("column_name") == _ROW, F.col("distinct_count"))).over(table_rows)
    return per_column.withColumn("table_name", F.lit(table_name)).select(
        "table_name",
        "column_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        (F.col("row_count") - distinct_rows).cast("bigint").alias("duplicate_rows"),
    ).where(F.col("column_name") != _ROW)


def _orphans(values: DataFrame, references: DataFrame, table: str, column: str) -> DataFrame:
    """Counts of non-null ``value`` rows and of those absent from ``references.ref``.

    Values are first counted per distinct value (partial counts before the shuffle), so a
    value repeated in a third of the rows is one row by the time it meets the references.
    """
    per_value = values.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    refs = references.where(F.col("ref").isNotNull()).select(F.col("ref").alias("value")).distinct().withColumn("_hit", F.lit(1))
    matched = per_value.join(refs, "value", "left")
    return matched.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows_checked", "orphan_rows")


def orphan_references(t: dict[str, DataFrame]) -> DataFrame:
    """References to accounts, groups or notifications that exist nowhere, per checked column."""
    user_ids = t["app_users"].select(F.col("id").alias("ref"))
    user_uuids = t["app_users"].select(entity_uuid("user", "id").alias("ref"))
    group_ids = t["user_groups"].select(F.col("id").alias("ref"))
    group_uuids = t["user_groups"].select(entity_uuid("group", "id").alias("ref"))
    notif_ids = t["user_notifications"].select(F.col("notification_id").alias("ref"))
    checks = [
        ("groups_users_user", "users_id", t["groups_users_user"].select(F.col("users_id").alias("value")), user_ids),
        ("activities", "user_id", t["activities"].select(F.col("user_id").alias("value")), user_ids),
        ("notification_states", "user_id", t["notification_states"].select(F.col("user_id").alias("value")), user_ids),
        ("relationships", "from_user_id", t["relationships"].select(F.col("from_user_id").alias("value")), user_ids),
        ("relationships", "to_user_id", t["relationships"].select(F.col("to_user_id").alias("value")), user_ids),
        ("user_notifications", "user_id", t["user_notifications"].select(F.col("user_id").alias("value")), user_uuids),
        ("group_messages", "user_id", t["group_messages"].select(F.col("user_id").alias("value")), user_uuids),
        ("user_purchases", "user_id", t["user_purchases"].select(F.col("user_id").alias("value")), user_uuids),
        ("user_session_events", "user_id", t["user_session_events"].select(F.col("user_id").alias("value")), user_uuids),
        ("groups_users_user", "groups_id", t["groups_users_user"].select(F.col("groups_id").alias("value")), group_ids),
        ("activities", "group_id", t["activities"].select(F.col("group_id").alias("value")), group_ids),
        ("group_messages", "group_id", t["group_messages"].select(F.col("group_id").alias("value")), group_uuids),
        (
            "notification_states",
            "notification_id",
            t["notification_states"].select(entity_uuid("notification", "notification_id").alias("value")),
            notif_ids,
        ),
    ]
    parts = [_orphans(values, refs, table, column) for table, column, values, refs in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_email_accounts(users: DataFrame) -> DataFrame:
    """Mailboxes (trimmed, lower-cased) held by two or more accounts, with their ids and spellings."""
    keyed = users.where(F.col("email").isNotNull()).select("id", "email", normalize_email("email").alias("email_norm"))
    grouped = keyed.groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.count_distinct("email").alias("spellings"),
    )
    return grouped.where(F.col("account_count") >= 2).select("email_norm", "account_count", "ids", "spellings")
