"""Jobs that apply batches of changes: inserts, upserts, edges, erasure and incremental refresh.

Each takes the current table(s) and a batch as DataFrames, applies the change with the
operators, writes the result under the dataset's lake folder and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from socialake.operators import entities as en
from socialake.operators import graph as gr
from socialake.operators import incremental as inc
from socialake.operators import privacy as pv
from socialake.schemas import GOLD_USER_ACTIVITY
from socialake.sources.lake import layer_path, parquet_rows, write_layer


def apply_user_inserts(spark: SparkSession, lake: str, existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert accounts: the accounts table and the rejected rows (with reasons) are written; returns the accepted rows."""
    accepted, rejected, table = en.insert_users(existing, batch)
    accepted_path = write_layer(accepted, lake, "changes", "app_users_inserted")
    write_layer(rejected, lake, "changes", "app_users_rejected")
    write_layer(table, lake, "entities", "app_users")
    return spark.read.parquet(accepted_path)


def apply_group_inserts(spark: SparkSession, lake: str, groups: DataFrame, bridge: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert groups with their members; groups, memberships and rejected rows are written; returns accepted groups."""
    accepted, rejected, groups_table, bridge_table = en.insert_groups(groups, bridge, batch)
    accepted_path = write_layer(accepted, lake, "changes", "user_groups_inserted")
    write_layer(rejected, lake, "changes", "user_groups_rejected")
    write_layer(groups_table, lake, "entities", "user_groups")
    write_layer(bridge_table, lake, "entities", "groups_users_user")
    return spark.read.parquet(accepted_path)


def apply_message_upserts(spark: SparkSession, lake: str, base: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert messages on (group_id, message_id); the resulting table is written and returned."""
    path = write_layer(en.upsert_messages(base, batch), lake, "entities", "group_messages")
    return spark.read.parquet(path)


def apply_relationships(spark: SparkSession, lake: str, edges: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch of edges; vertices, edges and rejected rows are written; returns the edges."""
    vertices = gr.graph_nodes(edges)
    all_vertices, all_edges, rejected = gr.add_relationships(vertices, edges, batch)
    write_layer(all_vertices, lake, "graph", "vertices")
    write_layer(rejected, lake, "changes", "relationships_rejected")
    path = write_layer(all_edges, lake, "graph", "edges")
    return spark.read.parquet(path)


ERASE_REPORT = StructType(
    [StructField("table_name", StringType()), StructField("rows_before", LongType()), StructField("rows_removed", LongType())]
)


def apply_erasure(spark: SparkSession, lake: str, tables: dict[str, DataFrame], account_ids: DataFrame, tag: str = "current") -> DataFrame:
    """Rewrite each table without the rows of the erased accounts under ``erased/<table>/ds=<tag>``.

    Rows before come from the inputs, rows after from the rewritten files' footers.
    Returns (table_name, rows_before, rows_removed).
    """
    kept = pv.erase_users(tables, account_ids)
    report = []
    for name, frame in tables.items():
        n_before = int(frame.count())
        path = write_layer(kept[name], lake, "erased", name, tag)
        report.append((name, n_before, n_before - parquet_rows(spark, path)))
    return spark.createDataFrame(report, ERASE_REPORT)


def refresh_activity(
    spark: SparkSession, table_path: str, all_inputs: tuple[DataFrame, DataFrame, DataFrame], new_inputs: tuple[DataFrame, DataFrame, DataFrame]
) -> DataFrame:
    """Recompute the dates touched by ``new_inputs`` from ``all_inputs`` and overwrite only those date partitions.

    The table at ``table_path`` is partitioned by ``date``; dynamic partition overwrite
    replaces exactly the recomputed dates, so applying the same increment again leaves
    the table identical. Inputs are cleaned (sessions, messages, purchases).
    """
    dates = inc.touched_dates(*new_inputs).cache()
    refreshed = inc.activity_for_dates(*all_inputs, dates)
    (
        refreshed.select(*GOLD_USER_ACTIVITY.fieldNames())
        .repartitionByRange("date", "user_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(table_path)
    )
    dates.unpersist()
    return spark.read.parquet(table_path).select(*GOLD_USER_ACTIVITY.fieldNames())


def write_activity_table(table: DataFrame, lake: str, name: str) -> str:
    """Write a daily activity table partitioned by date; returns its path."""
    path = layer_path(lake, "tables", name)
    laid_out = table.select(*GOLD_USER_ACTIVITY.fieldNames()).repartitionByRange("date", "user_id").sortWithinPartitions("date", "user_id")
    laid_out.write.mode("overwrite").partitionBy("date").parquet(path)
    return path
