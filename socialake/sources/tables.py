"""Reading the raw tables of a dataset folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from socialake.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table (``<root>/<name>.parquet``) with its declared schema.

    Declaring the schema skips footer inference, and the scan still prunes columns and
    pushes filters down to the Parquet reader.
    """
    schema = RAW_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
