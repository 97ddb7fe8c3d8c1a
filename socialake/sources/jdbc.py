"""Reads from operational databases: partitioned JDBC extracts and connector-based snapshots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession


def extract_day_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    date_col: str,
    ds,
    partition_col: str = "id",
    lower_bound: int = 0,
    upper_bound: int = 1_000_000,
    num_partitions: int = 16,
    properties: dict | None = None,
) -> DataFrame:
    """Rows of ``table`` whose ``date_col`` falls on ``ds`` (UTC), read in ``num_partitions`` ranges of ``partition_col``.

    The day filter is a half-open range on the bare column, which the JDBC source pushes
    into each partition's query.
    """
    day = ds if isinstance(ds, date) else date.fromisoformat(str(ds))
    nxt = day + timedelta(days=1)
    frame = extract_full_jdbc(spark, url, table, partition_col, lower_bound, upper_bound, num_partitions, properties)
    return frame.where(f"{date_col} >= TIMESTAMP '{day.isoformat()} 00:00:00+00:00' AND {date_col} < TIMESTAMP '{nxt.isoformat()} 00:00:00+00:00'")


def extract_full_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_col: str = "id",
    lower_bound: int = 0,
    upper_bound: int = 1_000_000,
    num_partitions: int = 16,
    properties: dict | None = None,
) -> DataFrame:
    """A whole table over JDBC, split into ranges of a numeric column so executors read in parallel."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_col)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
        .option("fetchsize", 10_000)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def extract_snapshot(spark: SparkSession, fmt: str, options: dict) -> DataFrame:
    """A full snapshot of an event table through any Spark connector (format and options as given)."""
    return spark.read.format(fmt).options(**options).load()
