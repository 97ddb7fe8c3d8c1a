"""Dated lake layers: bronze CSV and silver / gold Parquet under ``<layer>/<table>/ds=<day>``.

Each day is its own directory, written with overwrite, so rerunning a day replaces exactly
that day's files and a reader can prune to one day by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Timestamps keep microseconds and carry their UTC offset, so a reader in any zone parses them back.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV options shared by writer and reader: quotes are doubled, edge spaces are kept,
# an unquoted empty field is null and a quoted empty field is an empty string.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# While reading, a quoted empty field comes back as this marker so that it stays distinct
# from an unquoted empty field (null); typing turns the marker back into an empty string.
EMPTY_MARKER = "\u0000empty\u0000"

# Extracts repeat whole tables every day, so their files are compressed; plain ones are read as well.
WRITE_OPTIONS = {**CSV_OPTIONS, "compression": "gzip"}
CSV_ENDINGS = (".csv", ".csv.gz")
# Compresses ids and texts, which make up most of a layer, better than the default.
PARQUET_CODEC = "zstd"

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "inferSchema": "false", "mode": "FAILFAST", "emptyValue": EMPTY_MARKER}


def layer_path(lake_root: str, layer: str, table: str, ds=None) -> str:
    base = f"{lake_root.rstrip('/')}/{layer}/{table}"
    return f"{base}/ds={ds}" if ds is not None else base


def write_layer(df: DataFrame, lake_root: str, layer: str, table: str, ds=None) -> str:
    """Write one day of a Parquet layer, replacing that day's files."""
    path = layer_path(lake_root, layer, table, ds)
    df.write.mode("overwrite").parquet(path, compression=PARQUET_CODEC)
    return path


def read_layer(spark: SparkSession, lake_root: str, layer: str, table: str, ds=None) -> DataFrame:
    """Read one day of a Parquet layer (or all days when ``ds`` is None)."""
    return spark.read.parquet(layer_path(lake_root, layer, table, ds))


ROWS_FILE = "_ROWS"


def parquet_rows(spark: SparkSession, path: str) -> int:
    """Rows of a Parquet output, from its file footers (no column data is read)."""
    return spark.read.parquet(path).count()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_bronze(df: DataFrame, lake_root: str, table: str, ds=None, rows: int | None = None, layer: str = "bronze") -> tuple[str, int]:
    """Write a headed CSV extract for the day, replacing that day's files; returns (path, rows).

    Values are written as text in the source's column order; a reader binds them back by
    header name. The row count (``rows``, or counted from ``df``) is kept in a small
    ``_ROWS`` file next to the extract, so later steps need not parse the CSV to count it.
    """
    path = layer_path(lake_root, layer, table, ds)
    count = int(df.count()) if rows is None else int(rows)
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    spark = df.sparkSession
    jvm, _, fs = _fs(spark, path)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{ROWS_FILE}"), True)
    try:
        out.write(bytearray(str(count).encode("ascii")))
    finally:
        out.close()
    return path, count


def bronze_rows(spark: SparkSession, lake_root: str, table: str, ds=None, layer: str = "bronze") -> int:
    """Rows of a bronze extract: from its ``_ROWS`` file, else by counting the CSV records."""
    path = layer_path(lake_root, layer, table, ds)
    jvm, _, fs = _fs(spark, path)
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/{ROWS_FILE}")
    if fs.exists(marker):
        stream = fs.open(marker)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "US-ASCII"))
            return int(reader.readLine())
        finally:
            stream.close()
    return spark.read.options(**READ_OPTIONS).csv(path).count()


def clear_bronze(df: DataFrame, lake_root: str, table: str, ds=None, layer: str = "bronze") -> None:
    """Replace the day's extract by an empty folder: nothing was selected. ``df`` gives the columns only."""
    # Without rows, a partitioned write makes no file at all.
    df.limit(0).withColumn("_none", F.lit(0)).write.mode("overwrite").partitionBy("_none").options(**WRITE_OPTIONS).csv(layer_path(lake_root, layer, table, ds))


def bronze_exists(spark: SparkSession, lake_root: str, table: str, ds=None, layer: str = "bronze") -> bool:
    """True when the day has an extract (looked up through Hadoop's file system)."""
    _, hpath, fs = _fs(spark, layer_path(lake_root, layer, table, ds))
    return fs.exists(hpath) and any(str(st.getPath().getName()).endswith((*CSV_ENDINGS, ROWS_FILE)) for st in fs.listStatus(hpath))


def _typed(col: str, dtype):
    c = F.when(F.col(col) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(col))
    if isinstance(dtype, TimestampType):
        return F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
    if isinstance(dtype, (LongType, IntegerType)):
        # Accept '1.0' as well as '1': integral text goes through a decimal first.
        return c.try_cast("decimal(38,9)").try_cast(dtype)
    if isinstance(dtype, (DoubleType, FloatType, DecimalType, BooleanType, DateType)):
        return c.try_cast(dtype)
    if isinstance(dtype, BinaryType):
        return F.unbase64(c)
    return c


def _header(spark: SparkSession, path: str) -> list[str] | None:
    """Column names from the first line of the first CSV part file, read through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath) if str(st.getPath().getName()).endswith(CSV_ENDINGS))
    if not parts:
        return None
    first = jvm.org.apache.hadoop.fs.Path(f"{path}/{parts[0]}")
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(first)
    stream = fs.open(first)
    try:
        stream = stream if codec is None else codec.createInputStream(stream)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if line is None:
        return None
    return [name.strip('"') for name in line.lstrip("\ufeff").split(",")]


def read_bronze(spark: SparkSession, lake_root: str, table: str, schema: StructType, ds=None, layer: str = "bronze") -> DataFrame:
    """Read one day's bronze CSV into typed columns, bound by header name.

    Only an empty field is null; text such as ``NA`` or ``None`` stays text. A missing
    day is an error. The header is read from the first file, so the columns can be
    declared as text in file order without a schema-inference pass.
    """
    path = layer_path(lake_root, layer, table, ds)
    if not bronze_exists(spark, lake_root, table, ds, layer):
        raise FileNotFoundError(f"no bronze extract at {path}")
    header = _header(spark, path)
    reader = spark.read.options(**READ_OPTIONS)
    if header:
        reader = reader.schema(StructType([StructField(name, StringType()) for name in header]))
    raw = reader.csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"bronze extract {path} lacks columns {missing}")
    return raw.select(*[_typed(f.name, f.dataType).cast(f.dataType).alias(f.name) for f in schema.fields])
