"""The SQL warehouse: catalog tables over date-partitioned Parquet in a warehouse folder.

Publishing writes a new version directory and then points the catalog table at it, so a
reader sees either the old or the new table, never a half-written one. Which dates a table
has follows from its version's folders alone, so dates that a new version lacks are gone.
Earlier versions stay on storage for readers that still use them. A single business date is
replaced by overwriting only that date's partition directory. Backups copy tables to
``backup/<table>/ds=<day>`` and list them in a manifest once all are complete; restoring one
writes new versions of all its tables before the catalog turns to any of them.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from socialake.operators.quality import conform
from socialake.sources.lake import PARQUET_CODEC, layer_path, parquet_rows


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


# Catalog changes from concurrent jobs of one application are applied one at a time.
_CATALOG_LOCK = threading.Lock()


def _columns(schema: StructType) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)


# Table property with the business day whose run published the version.
_RUN_DAY = "published_for"
# Partitions are found in the table's folder, not kept in the catalog beside it.
_CATALOG_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def _create(spark: SparkSession, name: str, path: str, schema: StructType, partition_col: str | None) -> None:
    # The columns are declared: an empty result has no file to infer them from.
    layout = f"PARTITIONED BY (`{partition_col}`)" if partition_col else ""
    before = spark.conf.get(_CATALOG_PARTITIONS)
    spark.conf.set(_CATALOG_PARTITIONS, "false")
    try:
        spark.sql(f"CREATE TABLE {_quote(name)} ({_columns(schema)}) USING parquet {layout} LOCATION '{path}'")
    finally:
        spark.conf.set(_CATALOG_PARTITIONS, before)


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}


def _register(spark: SparkSession, name: str, path: str, schema: StructType, partition_col: str | None = None, run_day=None) -> None:
    """Point the catalog table at a version; with ``run_day``, only if no later day's run has published it."""
    with _CATALOG_LOCK:
        if spark.catalog.tableExists(name):
            if run_day is not None and _properties(spark, name).get(_RUN_DAY, "") > str(run_day):
                return
            described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()}
            if described.get("Partition Provider") == "Catalog":
                spark.sql(f"DROP TABLE {_quote(name)}")  # an entry that keeps its own list of dates; its files stay
                _create(spark, name, path, schema, partition_col)
            else:
                spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
        else:
            _create(spark, name, path, schema, partition_col)
        if run_day is not None:
            spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ('{_RUN_DAY}' = '{run_day}')")
        spark.sql(f"REFRESH TABLE {_quote(name)}")


def write_version(df: DataFrame, name: str, schema: StructType, partition_col: str, warehouse_root: str, cluster_cols: tuple[str, ...] = ()) -> str:
    """Write ``df``, cast to ``schema``, as a new version of a table that no reader sees yet; returns its path.

    Rows are range-partitioned on (partition column, ``cluster_cols``) before writing, so a
    large date is split over several tasks and each task writes few, large files.
    """
    path = f"{warehouse_root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    laid_out = conform(df, schema).repartitionByRange(partition_col, *cluster_cols).sortWithinPartitions(partition_col, *cluster_cols)
    laid_out.write.partitionBy(partition_col).parquet(path, compression=PARQUET_CODEC)
    return path


def publish_table(
    spark: SparkSession, df: DataFrame, name: str, schema: StructType, partition_col: str, warehouse_root: str,
    cluster_cols: tuple[str, ...] = (), run_day=None,
) -> tuple[str, int]:
    """Replace a whole warehouse table with ``df`` cast to ``schema``, partitioned by ``partition_col``.

    With ``run_day`` the version is written, but the table only turns to it if no run of a later day
    has published the table. Returns the version path and the number of rows written.
    """
    path = write_version(df, name, schema, partition_col, warehouse_root, cluster_cols)
    _register(spark, name, path, schema, partition_col, run_day)
    return path, version_rows(spark, path, schema)


def version_rows(spark: SparkSession, path: str, schema: StructType) -> int:
    """Rows of a written version, also of one without any file."""
    return spark.read.schema(schema).parquet(path).count()


def replace_day(spark: SparkSession, df: DataFrame, name: str, schema: StructType, partition_col: str, day) -> str:
    """Replace one business date of a published table with ``df``'s rows of that date; other dates stay.

    Only the ``<partition_col>=<day>`` directory is overwritten, so running it again gives
    the same table.
    """
    location = table_location(spark, name)
    rows = conform(df, schema).where(F.col(partition_col) == F.to_date(F.lit(str(day)))).drop(partition_col)
    path = f"{location.rstrip('/')}/{partition_col}={day}"
    rows.write.mode("overwrite").parquet(path)
    with _CATALOG_LOCK:
        spark.sql(f"REFRESH TABLE {_quote(name)}")
    return path


def create_if_absent(spark: SparkSession, df: DataFrame, name: str, warehouse_root: str) -> bool:
    """Create a table from ``df`` only when no table of that name exists; returns True if created."""
    with _CATALOG_LOCK:
        if spark.catalog.tableExists(name):
            return False
    path = f"{warehouse_root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _register(spark, name, path, df.schema)
    return True


MANIFEST = "table_name string, row_count long"


def _write_manifest(spark: SparkSession, backup_root: str, ds, rows: list[tuple[str, int]]) -> None:
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("overwrite").json(layer_path(backup_root, "backup", "manifest", ds))


def snapshot_tables(spark: SparkSession, names, backup_root: str, ds, versions: dict[str, str] | None = None) -> dict[str, tuple[str, int]]:
    """Copy each table to ``<backup_root>/backup/<name>/ds=<day>``, replacing that day's backup.

    ``versions`` maps a table to the version directory to copy (the one a run just
    published), so concurrent runs of different days never back up each other's tables;
    without it the table's current catalog version is copied. The day's manifest is empty
    until every copy is complete. Returns (path, rows) per table.
    """
    copies = {}
    _write_manifest(spark, backup_root, ds, [])
    for name in names:
        path = layer_path(backup_root, "backup", name, ds)
        source = spark.read.schema(spark.table(name).schema).parquet(versions[name]) if versions and name in versions else spark.table(name)
        source.write.mode("overwrite").parquet(path, compression=PARQUET_CODEC)
        copies[name] = (path, parquet_rows(spark, path))
    _write_manifest(spark, backup_root, ds, [(name, rows) for name, (_, rows) in copies.items()])
    return copies


class IncompleteBackup(RuntimeError):
    """A backup lacks a table, or rows of one."""


def _backed_up(spark: SparkSession, backup_root: str, ds) -> dict[str, int]:
    try:
        return {r["table_name"]: r["row_count"] for r in spark.read.schema(MANIFEST).json(layer_path(backup_root, "backup", "manifest", ds)).collect()}
    except AnalysisException as missing:
        raise IncompleteBackup(f"there is no backup of {ds}") from missing


def restore_tables(spark: SparkSession, tables: dict[str, tuple[StructType, str]], backup_root: str, ds, warehouse_root: str) -> dict[str, tuple[int, int]]:
    """Replace each table, named with its schema and partition column, by its backup of ``ds``.

    All tables are copied from the backup and counted against its manifest first; the backup itself
    is never published, so later reloads can't change it. Only then does the catalog turn to the
    copies, and back again if one of the tables fails to. Raises IncompleteBackup, with the warehouse
    as it was, if anything is missing. Returns the rows before and after of each table.
    """
    saved = _backed_up(spark, backup_root, ds)
    if lacking := [name for name in tables if name not in saved]:
        raise IncompleteBackup(f"the backup of {ds} lacks {', '.join(lacking)}")
    copies = {}
    for name, (schema, partition_col) in tables.items():
        try:
            backup = spark.read.schema(schema).parquet(layer_path(backup_root, "backup", name, ds))
        except AnalysisException as missing:
            raise IncompleteBackup(f"the backup of {ds} lacks the files of {name}") from missing
        copies[name] = write_version(backup, name, schema, partition_col, warehouse_root)
        if (rows := version_rows(spark, copies[name], schema)) != saved[name]:
            raise IncompleteBackup(f"the backup of {ds} has {rows} of {saved[name]} rows of {name}")
    present = [name for name in tables if spark.catalog.tableExists(name)]
    before = {name: spark.table(name).count() if name in present else 0 for name in tables}
    earlier = {name: table_location(spark, name) for name in present}
    try:
        for name, (schema, partition_col) in tables.items():
            _register(spark, name, copies[name], schema, partition_col)
    except Exception:
        for name, path in earlier.items():
            _register(spark, name, path, *tables[name])
        raise
    return {name: (before[name], saved[name]) for name in tables}


def list_tables(spark: SparkSession) -> DataFrame:
    """Tables of the current database."""
    return spark.sql("SHOW TABLES")
