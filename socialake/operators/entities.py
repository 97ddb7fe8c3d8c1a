"""Table-scale lookups and writes of accounts, groups, messages and notifications.

Each operation takes a DataFrame of keys or of new rows instead of one request, and each
write returns the resulting table, so a batch of any size is one distributed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from socialake.operators.quality import keep_latest
from socialake.operators.validation import user_checks
from socialake.session import ensure_checkpoint_dir

PUBLIC_USER_COLUMNS = ["id", "first_name", "last_name", "email"]


def lookup_users(users: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Accounts without passwords: all of them, or those whose id is in ``ids.id`` (unknown ids give nothing)."""
    if ids is None:
        return users.select(*PUBLIC_USER_COLUMNS)
    wanted = ids.select(F.col("id").cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()
    return users.join(wanted, "id", "left_semi").select(*PUBLIC_USER_COLUMNS)


def groups_with_members(groups: DataFrame, bridge: DataFrame, users: DataFrame) -> DataFrame:
    """Every group with its members (id, names, email) ordered by id, once each; empty when none."""
    pairs = bridge.where(F.col("groups_id").isNotNull() & F.col("users_id").isNotNull()).select(
        F.col("groups_id").alias("_gid"), F.col("users_id").alias("id")
    ).distinct()
    members = pairs.join(users.select(*PUBLIC_USER_COLUMNS), "id").groupBy("_gid").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in PUBLIC_USER_COLUMNS]))).alias("members")
    )
    empty = F.array().cast("array<struct<id:bigint,first_name:string,last_name:string,email:string>>")
    return groups.join(members, groups["id"] == members["_gid"], "left").select(
        groups["id"], "name", "description", F.coalesce("members", empty).alias("members")
    )


class UnknownIds(LookupError):
    """Raised when a strict lookup names ids that do not exist."""


def lookup_groups(groups: DataFrame, bridge: DataFrame, users: DataFrame, ids: DataFrame, strict: bool = True) -> DataFrame:
    """Groups with the given ids (``ids.id``) and their members.

    With ``strict``, ids that name no group raise :class:`UnknownIds` (found with an anti
    join; only those unknown ids reach the driver, and at most 100 of them).
    """
    wanted = ids.select(F.col("id").cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()
    if strict:
        unknown = [r["id"] for r in wanted.join(groups.select("id"), "id", "left_anti").limit(100).collect()]
        if unknown:
            raise UnknownIds(f"unknown group ids: {sorted(unknown)}")
    picked = groups.join(wanted, "id", "left_semi")
    return groups_with_members(picked, bridge.join(wanted.withColumnRenamed("id", "groups_id"), "groups_id", "left_semi"), users)


def conversation_messages(messages: DataFrame, conversation_ids: DataFrame) -> DataFrame:
    """Distinct messages of the given conversations, in clustering order (conversation, message id)."""
    wanted = conversation_ids.select(F.col("group_id")).where(F.col("group_id").isNotNull()).distinct()
    picked = messages.join(wanted, "group_id", "left_semi").select("group_id", "message_id", "user_id", "content", "created_at")
    return picked.distinct().orderBy("group_id", "message_id")


def notifications_for_users(notifications: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Distinct notification rows of the given users; versions of one notification stay apart."""
    wanted = user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return notifications.join(wanted, "user_id", "left_semi").distinct()


def assign_ids(df: DataFrame, order_col: str, start_after: int) -> DataFrame:
    """Add ``id``: consecutive integers after ``start_after`` in ``order_col`` order, without a single-task sort.

    Rows are range-partitioned on ``order_col`` and checkpointed so that partition contents
    are fixed; the row count of each partition (one small row per partition) gives its
    offset, and rows are numbered within their partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(parts, F.col(order_col)).sortWithinPartitions(order_col)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = {r["_pid"]: r["n"] for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], start_after
    for pid in sorted(counts):
        offsets.append((pid, running))
        running += counts[pid]
    offset_schema = StructType([StructField("_pid", LongType()), StructField("_offset", LongType())])
    offset_df = spark.createDataFrame([(int(p), int(o)) for p, o in offsets], offset_schema)
    numbered = tagged.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_pid").orderBy(order_col))
    )
    # One offset row per partition: bounded by the partition count, safe to broadcast.
    joined = numbered.join(F.broadcast(offset_df), numbered["_pid"].cast("bigint") == offset_df["_pid"])
    return joined.select(*[numbered[c] for c in df.columns], (F.col("_offset") + F.col("_n")).cast("bigint").alias("id"))


def _max_id(table: DataFrame) -> int:
    value = table.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def insert_users(existing: DataFrame, batch: DataFrame):
    """Append accounts; returns (accepted with new ids, rejected with a reason, resulting table).

    ``batch`` has ``source_id`` (arrival order), first_name, last_name, email and password.
    A row is rejected for a missing or malformed email, a missing password, an email
    already in ``existing`` (exact), or an email taken by an earlier accepted batch row.
    """
    checks = user_checks()
    reason = F.lit(None).cast("string")
    for code, cond in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(code)).otherwise(reason)
    checked = batch.withColumn("reason", reason)
    taken = existing.where(F.col("email").isNotNull()).select("email").distinct().withColumn("_taken", F.lit(True))
    checked = checked.join(taken, "email", "left").withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("_taken"), F.lit("email_exists")))
    ).drop("_taken")
    candidates = checked.where(F.col("reason").isNull())
    firsts = candidates.groupBy("email").agg(F.min("source_id").alias("source_id")).withColumn("_first", F.lit(True))
    decided = checked.join(firsts, ["email", "source_id"], "left").withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("_first").isNull(), F.lit("email_duplicate_in_batch")))
    ).drop("_first")
    cols = ["source_id", "first_name", "last_name", "email", "password"]
    accepted_rows = decided.where(F.col("reason").isNull()).select(*cols)
    accepted = assign_ids(accepted_rows, "source_id", _max_id(existing)).select(
        "source_id", "id", "first_name", "last_name", "email", "password"
    )
    rejected = decided.where(F.col("reason").isNotNull()).select(*cols, "reason")
    table = existing.unionByName(accepted.drop("source_id"), allowMissingColumns=True).select(*existing.columns)
    return accepted, rejected, table


def insert_groups(existing: DataFrame, bridge: DataFrame, batch: DataFrame):
    """Append groups with their members; returns (accepted, rejected, groups table, bridge table).

    ``batch`` has source_id, name, description and member_ids (array of account ids).
    Only a missing name rejects a row; names need not be unique.
    """
    cols = ["source_id", "name", "description", "member_ids"]
    accepted_rows = batch.where(F.col("name").isNotNull()).select(*cols)
    rejected = batch.where(F.col("name").isNull()).select(*cols, F.lit("name_missing").alias("reason"))
    numbered = assign_ids(accepted_rows, "source_id", _max_id(existing))
    accepted = numbered.select(
        "source_id",
        "id",
        "name",
        "description",
        F.array_sort(F.array_distinct(F.filter(F.coalesce("member_ids", F.array().cast("array<bigint>")), lambda x: x.isNotNull()))).alias("members"),
    )
    new_links = accepted.select(F.col("id").alias("groups_id"), F.explode("members").alias("users_id"))
    groups_table = existing.unionByName(accepted.select("id", "name", "description"), allowMissingColumns=True).select(*existing.columns)
    bridge_table = bridge.unionByName(new_links.select(*[F.col(c).cast(bridge.schema[c].dataType) for c in bridge.columns]))
    return accepted, rejected, groups_table, bridge_table


def upsert_messages(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Messages after applying ``batch`` over ``base``: last write per (group_id, message_id) wins.

    Writes without a group_id are rejected. Later batch rows win over earlier ones when a
    ``seq`` column orders the batch.
    """
    cols = ["group_id", "message_id", "user_id", "content", "created_at"]
    old = base.select(*cols, F.lit(0).cast("bigint").alias("_seq"))
    seq = F.col("seq").cast("bigint") + F.lit(1) if "seq" in batch.columns else F.lit(1).cast("bigint")
    new = batch.select(*cols, seq.alias("_seq"))
    writes = old.unionByName(new).where(F.col("group_id").isNotNull() & F.col("message_id").isNotNull())
    latest = keep_latest(writes, ["group_id", "message_id"], [F.col("_seq")])
    return latest.select(*cols)


def upsert_notifications(notifications: DataFrame) -> DataFrame:
    """One row per notification_id: the version with the latest modified_at (null counts as earliest)."""
    keyed = notifications.where(F.col("notification_id").isNotNull())
    latest = keep_latest(keyed, ["notification_id"], [F.col("modified_at")])
    return latest.select(*notifications.columns)
