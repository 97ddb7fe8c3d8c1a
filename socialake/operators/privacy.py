"""Pseudonymization, erasure and export of accounts across the user data tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialake.functions.ids import entity_uuid
from socialake.functions.text import normalize_email


def mask_personal_data(users: DataFrame) -> DataFrame:
    """Accounts without names or passwords; the email becomes the SHA-256 of its normalized form."""
    return users.select(
        "id",
        F.sha2(normalize_email("email"), 256).alias("email_hash"),
        "created_at",
        "updated_at",
    )


# How each table refers to an account: (column, kind) where kind is "id" for integer
# account ids and "uuid" for the event tables' user UUIDs.
ERASE_REFERENCES = {
    "app_users": [("id", "id")],
    "groups_users_user": [("users_id", "id")],
    "activities": [("user_id", "id")],
    "notification_states": [("user_id", "id")],
    "relationships": [("from_user_id", "id"), ("to_user_id", "id")],
    "group_messages": [("user_id", "uuid")],
    "user_notifications": [("user_id", "uuid")],
    "user_purchases": [("user_id", "uuid")],
    "user_session_events": [("user_id", "uuid")],
}


def erase_users(tables: dict[str, DataFrame], account_ids: DataFrame) -> dict[str, DataFrame]:
    """Each table without the rows that refer to the given accounts (``account_ids.id``).

    Rows are removed with anti joins against the distinct erased ids (or their UUIDs), so
    every other row passes through unchanged.
    """
    ids = account_ids.where(F.col("id").isNotNull()).select(F.col("id").cast("bigint").alias("_erase")).distinct()
    uuids = ids.select(entity_uuid("user", "_erase").alias("_erase"))
    out = {}
    for name, df in tables.items():
        kept = df
        for i, (column, kind) in enumerate(ERASE_REFERENCES[name]):
            keys = (ids if kind == "id" else uuids).select(F.col("_erase").alias(f"_erase{i}"))
            kept = kept.join(keys, F.col(column) == F.col(f"_erase{i}"), "left_anti")
        out[name] = kept
    return out


def rows_of_accounts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table's rows that belong to an account of ``app_users``, with its id as ``account_id`` in front.

    A row that names two accounts appears once for each; rows of unknown users are left out. Passwords
    are dropped, all other values stay as they are.
    """
    accounts = tables["app_users"].where("id IS NOT NULL").select(F.col("id").cast("bigint").alias("account_id")).distinct()
    by_uuid = accounts.select("account_id", entity_uuid("user", "account_id").alias("_uuid"))
    out = {}
    for name, df in tables.items():
        kept = [c for c in df.columns if c != "password"]
        columns, kinds = zip(*ERASE_REFERENCES[name])
        if kinds[0] == "uuid":
            out[name] = df.join(by_uuid, F.col(columns[0]) == F.col("_uuid")).select("account_id", *kept)
        else:
            named = F.explode(F.array_distinct(F.array(*[F.col(c).cast("bigint") for c in columns])))
            out[name] = df.select(named.alias("account_id"), *kept).join(accounts, "account_id", "left_semi")
    return out


def account_survivors(users: DataFrame) -> DataFrame:
    """Accounts that share a mailbox with an older one: merged_id, and survivor_id, the mailbox's lowest id.

    Emails compare trimmed and lower-cased; accounts without one stand for themselves.
    """
    held = users.where("id IS NOT NULL").select(F.col("id").cast("bigint").alias("merged_id"), normalize_email("email").alias("_mailbox")).where("_mailbox != ''")
    lowest = held.groupBy("_mailbox").agg(F.min("merged_id").alias("survivor_id"), F.max("merged_id").alias("_last")).where("survivor_id != _last")
    return held.join(lowest, "_mailbox").where("merged_id != survivor_id").select("merged_id", "survivor_id").distinct()


def move_references(name: str, rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """A table's rows with every reference to a merged account replaced by its survivor's.

    Merged rows of ``app_users`` go. ``_moved`` lists the merged accounts that a row referred to, each once.
    """
    if name == "app_users":
        return rows.join(survivors.select(F.col("merged_id").alias("_old")), F.col("id") == F.col("_old"), "left_anti").withColumn("_moved", F.array().cast("array<bigint>"))
    moved, replaced = [], {}
    for place, (column, kind) in enumerate(ERASE_REFERENCES[name]):
        old, new, merged = f"_old{place}", f"_new{place}", f"_merged{place}"
        ids = [F.col("merged_id"), F.col("survivor_id")] if kind == "id" else [entity_uuid("user", "merged_id"), entity_uuid("user", "survivor_id")]
        rows = rows.join(survivors.select(ids[0].alias(old), ids[1].alias(new), F.col("merged_id").alias(merged)), F.col(column) == F.col(old), "left")
        replaced[column] = F.coalesce(new, column)
        moved.append(F.col(merged))
    added = [f"_{part}{place}" for place in range(len(moved)) for part in ("old", "new", "merged")]
    return rows.withColumns({**replaced, "_moved": F.array_compact(F.array_distinct(F.array(*moved)))}).drop(*added)
