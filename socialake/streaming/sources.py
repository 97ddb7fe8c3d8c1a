"""Streaming reads of table folders: each file that appears is a new piece of the stream."""

from __future__ import annotations

import glob as _glob
import os

from pyspark.sql import DataFrame, SparkSession

from socialake.schemas import RAW_TABLES


def stream_path(root: str, name: str) -> str:
    """The path a stream of table ``name`` reads: its folder, or a pattern matching its single file."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if os.path.isdir(path) or not os.path.exists(path):
        return path
    # A single file is read through a pattern that matches only that file.
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a raw table with its declared schema; ``max_files_per_trigger`` sets the batch size in files."""
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))


def data_files(path: str) -> list[str]:
    return sorted(_glob.glob(os.path.join(path, "*.parquet")))
