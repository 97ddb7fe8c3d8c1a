"""Jobs over whole tables: data quality, privacy, graph, cache, file store, validation and sketches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialake.operators import approx as ap
from socialake.operators import blobs as bl
from socialake.operators import entities as en
from socialake.operators import graph as gr
from socialake.operators import kv
from socialake.operators import privacy as pv
from socialake.operators import profile as pf
from socialake.operators import reports as rp
from socialake.operators import validation as va
from socialake.plans import analytics, defaults
from socialake.plans.parallel import each
from socialake.schemas import RAW_TABLES
from socialake.session import ensure_checkpoint_dir, lake_root_for
from socialake.sources.lake import layer_path, write_layer
from socialake.sources.tables import read_table


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


# ------------------------------------------------------------------ quality and privacy

def raw_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, distinct values and repeated rows for every column of the twelve raw tables."""
    parts = [pf.column_profile(name, read_table(spark, root, name)) for name in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References to accounts, groups or notifications that exist nowhere, per column."""
    names = ["app_users", "user_groups", "groups_users_user", "activities", "notification_states",
             "user_notifications", "group_messages", "user_purchases", "user_session_events", "relationships"]
    return pf.orphan_references(_tables(spark, root, names))


def duplicate_email_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Mailboxes (trimmed, lower-cased) held by two or more accounts."""
    return pf.duplicate_email_accounts(read_table(spark, root, "app_users"))


def mask_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Accounts without names or passwords, the email replaced by its SHA-256."""
    return pv.mask_personal_data(read_table(spark, root, "app_users"))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every raw table, of both gold tables and of the graph's nodes."""
    tables = {name: read_table(spark, root, name) for name in RAW_TABLES}
    tables["gold_user_activity_per_day"] = analytics.activity_frame(spark, root)
    tables["gold_notif_impact_per_day"] = analytics.impact_frame(spark, root)
    tables["graph_nodes"] = gr.graph_nodes(read_table(spark, root, "relationships"))
    return rp.row_counts(tables)


# ------------------------------------------------------------------ graph

def export_graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Every user node as one row (its only property is ``id``), written to the fixed path ``graph/nodes``."""
    lake = lake_root_for(spark, root)
    nodes = gr.graph_nodes(read_table(spark, root, "relationships"))
    path = write_layer(nodes, lake, "graph", "nodes")
    return spark.read.parquet(path)


def match_relationships(spark: SparkSession, root: str, rel_type: str = "FRIEND") -> DataFrame:
    """The first 25 edges of one relationship type."""
    return gr.match_relationships(read_table(spark, root, "relationships"), rel_type)


def mutual_friendships(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of users whose friendship is recorded in both directions."""
    return gr.mutual_friendships(read_table(spark, root, "relationships"))


def friend_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to five new friends per user, ranked by shared friends."""
    return gr.friend_recommendations(read_table(spark, root, "relationships"))


def group_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to five groups per user, ranked by how many of the user's friends are members."""
    return gr.group_recommendations(*(read_table(spark, root, t) for t in ("relationships", "groups_users_user", "user_groups")))


def friend_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the friendship graph, labelled by their smallest id."""
    return gr.friend_components(read_table(spark, root, "relationships"))


def user_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of users over follow and friend edges."""
    return gr.user_pagerank(spark, read_table(spark, root, "relationships"))


def community_detection(spark: SparkSession, root: str) -> DataFrame:
    """Communities of the social graph by label propagation."""
    return gr.community_detection(read_table(spark, root, "relationships"))


# ------------------------------------------------------------------ cache and files

def kv_state(spark: SparkSession, root: str, as_of=defaults.STATE_AS_OF) -> DataFrame:
    """Live cache entries at ``as_of``, replayed from the operation log."""
    return kv.kv_state(read_table(spark, root, "cache_ops"), as_of)


def get_cache_entries(spark: SparkSession, root: str, as_of=defaults.STATE_AS_OF) -> DataFrame:
    """The cached profile of every account and the global trends at ``as_of``, null where there is none."""
    return kv.cache_entries(read_table(spark, root, "cache_ops"), kv.profile_keys(read_table(spark, root, "app_users")), as_of)


def ingest_blobs(spark: SparkSession, root: str) -> DataFrame:
    """The file store built from the upload log, written as a table keyed (partitioned and sorted) by name."""
    lake = lake_root_for(spark, root)
    store = bl.ingest_blobs(read_table(spark, root, "file_uploads"))
    path = layer_path(lake, "store", "blobs")
    store.repartition("name").sortWithinPartitions("name").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_notifications(spark: SparkSession, root: str) -> DataFrame:
    """The last version of every notification, applying all rows as writes."""
    return en.upsert_notifications(read_table(spark, root, "user_notifications"))


def groups_with_members(spark: SparkSession, root: str) -> DataFrame:
    """Every group with its nested member list, without passwords."""
    return en.groups_with_members(
        read_table(spark, root, "user_groups"), read_table(spark, root, "groups_users_user"), read_table(spark, root, "app_users")
    )


# ------------------------------------------------------------------ data access

EXPORT_BUCKETS = 64


def _bucket(account_id, buckets: int) -> Column:
    return F.pmod(F.xxhash64(account_id), F.lit(buckets)).cast("int")


def write_export(tables: dict[str, DataFrame], lake: str, buckets: int = EXPORT_BUCKETS) -> DataFrame:
    """Write every account's rows of all tables under ``exports/<table>``, laid out by account; replaces the last export.

    Accounts are dealt into ``buckets`` folders and sorted by id within a file, so one account's rows
    are read from its bucket alone. A bucket that a busy account makes large is split over several
    tasks and files. Returns the rows per account and table: id, table_name, row_count.
    """
    def write(item: tuple[str, DataFrame]) -> DataFrame:
        name, rows = item
        path = layer_path(lake, "exports", name)
        laid_out = rows.withColumn("bucket", _bucket(F.col("account_id"), buckets)).hint("rebalance", "bucket").sortWithinPartitions("bucket", "account_id")
        laid_out.write.mode("overwrite").partitionBy("bucket").parquet(path)
        written = rows.sparkSession.read.schema(laid_out.schema).parquet(path)
        return written.groupBy(F.col("account_id").alias("id")).agg(F.count(F.lit(1)).alias("row_count")).select("id", F.lit(name).alias("table_name"), "row_count")

    return reduce(DataFrame.unionByName, each(write, pv.rows_of_accounts(tables).items()))


def read_export(spark: SparkSession, lake: str, account_id: int, buckets: int = EXPORT_BUCKETS) -> dict[str, DataFrame]:
    """One account's exported rows, by table."""
    own = (F.col("bucket") == _bucket(F.lit(account_id).cast("bigint"), buckets)) & (F.col("account_id") == account_id)
    rows = {}
    for name in pv.ERASE_REFERENCES:
        # The columns are declared: a table without any exported row has no file to infer them from.
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_TABLES[name] if f.name != "password"]
        exported = spark.read.schema(", ".join(["account_id bigint", *columns, "bucket int"])).parquet(layer_path(lake, "exports", name))
        rows[name] = exported.where(own).drop("bucket", "account_id")
    return rows


def export_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Data access export of every account, as row counts per account and table."""
    return write_export(_tables(spark, root, pv.ERASE_REFERENCES), lake_root_for(spark, root))


def merge_accounts(tables: dict[str, DataFrame], lake: str) -> DataFrame:
    """Merge accounts that share a mailbox and write all tables, with references moved, under ``merged/<table>``.

    Returns the rows moved: merged_id, survivor_id, table_name, row_count; an account that is merged
    away counts as one row of ``app_users``. Merging the written tables again changes nothing.
    """
    users = tables["app_users"]
    ensure_checkpoint_dir(users.sparkSession)
    survivors = pv.account_survivors(users).checkpoint()

    def write(item: tuple[str, DataFrame]) -> DataFrame:
        name, rows = item
        moved = pv.move_references(name, rows, survivors)
        write_layer(moved.drop("_moved"), lake, "merged", name)
        return moved.select(F.explode("_moved").alias("merged_id")).groupBy("merged_id").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))

    counts = reduce(DataFrame.unionByName, each(write, tables.items()))
    counts = counts.unionByName(survivors.select("merged_id", F.lit(1).cast("bigint").alias("row_count"), F.lit("app_users").alias("table_name")))
    return counts.join(survivors, "merged_id").select("merged_id", "survivor_id", "table_name", "row_count")


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One account per mailbox, which takes over the rows of the others in every user data table."""
    return merge_accounts(_tables(spark, root, pv.ERASE_REFERENCES), lake_root_for(spark, root))


# ------------------------------------------------------------------ validation

def _validate(spark: SparkSession, root: str, table: str, checks, keys, ds) -> DataFrame:
    """Validity per row; invalid rows, whole and with their errors, go to ``quarantine/<table>_invalid/ds=<day>``."""
    lake = lake_root_for(spark, root)
    annotated = va.with_errors(read_table(spark, root, table), checks)
    write_layer(annotated.where(~F.col("is_valid")).drop("is_valid"), lake, "quarantine", f"{table}_invalid", ds)
    return annotated.select(*keys, "is_valid", "errors")


def validate_user_records(spark: SparkSession, root: str, ds=defaults.RUN_DAY) -> DataFrame:
    """Per account: validity and every error; invalid records are quarantined."""
    return _validate(spark, root, "app_users", va.user_checks(), va.USER_KEYS, ds)


def validate_message_records(spark: SparkSession, root: str, ds=defaults.RUN_DAY) -> DataFrame:
    """Per message row: validity and every error; invalid records are quarantined."""
    return _validate(spark, root, "group_messages", va.message_checks(), va.MESSAGE_KEYS, ds)


def validate_notification_records(spark: SparkSession, root: str, ds=defaults.RUN_DAY) -> DataFrame:
    """Per notification row: validity and every error; invalid records are quarantined."""
    return _validate(spark, root, "user_notifications", va.notification_checks(), va.NOTIFICATION_KEYS, ds)


# ------------------------------------------------------------------ sketches

def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users with session events per UTC day (within 5%)."""
    return ap.approx_daily_active_users(read_table(spark, root, "user_session_events"))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile session duration per day."""
    return ap.approx_session_duration_quantiles(analytics.session_pairs(spark, root))


def approx_group_senders(spark: SparkSession, root: str) -> DataFrame:
    """Messages and estimated distinct senders per group."""
    return ap.approx_group_senders(read_table(spark, root, "group_messages"))


def follow_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: accounts followed, how many of them follow back, and the share."""
    from socialake.operators.engagement import follow_reciprocity as measure

    return measure(read_table(spark, root, "relationships"))
