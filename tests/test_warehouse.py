"""Publishing replaces whole tables, late runs of early days don't win, and backups restore wholly or not at all."""

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from socialake.sources import warehouse
from socialake.sources.lake import layer_path

SCHEMA = StructType([StructField("v", IntegerType()), StructField("day", DateType())])


def _table(spark, *rows):
    return spark.createDataFrame([(v, dt.date(2024, 4, d)) for v, d in rows], SCHEMA)


def _rows(spark, name):
    return sorted((r.v, r.day.day) for r in spark.table(name).collect())


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def names():
    return [f"t_{uuid.uuid4().hex[:8]}" for _ in range(2)]


def test_publishing_drops_dates_that_the_new_version_lacks(spark, root, names):
    name = names[0]
    warehouse.publish_table(spark, _table(spark, (1, 1), (2, 2)), name, SCHEMA, "day", root)
    warehouse.publish_table(spark, _table(spark, (9, 1)), name, SCHEMA, "day", root)
    assert _rows(spark, name) == [(9, 1)]
    warehouse.replace_day(spark, _table(spark, (5, 3)), name, SCHEMA, "day", "2024-04-03")
    assert _rows(spark, name) == [(5, 3), (9, 1)]
    assert warehouse.publish_table(spark, _table(spark).limit(0), name, SCHEMA, "day", root)[1] == 0
    assert _rows(spark, name) == []


def test_a_late_run_of_an_early_day_leaves_the_newer_table(spark, root, names):
    name = names[0]
    for day, value, shown in (("2024-04-02", 2, 2), ("2024-04-01", 1, 2), ("2024-04-02", 3, 3), ("2024-04-03", 4, 4)):
        path, rows = warehouse.publish_table(spark, _table(spark, (value, 1)), name, SCHEMA, "day", root, run_day=day)
        assert rows == 1 and spark.read.parquet(path).first().v == value
        assert _rows(spark, name) == [(shown, 1)]


def test_restoring_brings_every_table_back_and_is_repeatable(spark, root, names):
    tables = {name: (SCHEMA, "day") for name in names}
    for name in names:
        warehouse.publish_table(spark, _table(spark, (1, 1), (1, 1), (2, 2)), name, SCHEMA, "day", root)
    warehouse.snapshot_tables(spark, names, root, "2024-04-02")
    for name in names:
        warehouse.publish_table(spark, _table(spark, (7, 7)), name, SCHEMA, "day", root)
    assert warehouse.restore_tables(spark, tables, root, "2024-04-02", root) == {name: (1, 3) for name in names}
    assert warehouse.restore_tables(spark, tables, root, "2024-04-02", root) == {name: (3, 3) for name in names}
    assert all(_rows(spark, name) == [(1, 1), (1, 1), (2, 2)] for name in names)
    # A reload after the restore must not reach into the backup.
    warehouse.replace_day(spark, _table(spark, (8, 1)), names[0], SCHEMA, "day", "2024-04-01")
    assert spark.read.parquet(layer_path(root, "backup", names[0], "2024-04-02")).where("v = 8").count() == 0


def test_an_incomplete_backup_leaves_the_warehouse_as_it_was(spark, root, names):
    tables = {name: (SCHEMA, "day") for name in names}
    for name in names:
        warehouse.publish_table(spark, _table(spark, (1, 1), (2, 2)), name, SCHEMA, "day", root)
    with pytest.raises(warehouse.IncompleteBackup):
        warehouse.restore_tables(spark, tables, root, "2024-04-02", root)  # none at all
    warehouse.snapshot_tables(spark, names[:1], root, "2024-04-02")
    with pytest.raises(warehouse.IncompleteBackup):
        warehouse.restore_tables(spark, tables, root, "2024-04-02", root)  # one table of two
    warehouse.snapshot_tables(spark, names, root, "2024-04-02")
    _table(spark, (1, 1)).write.mode("overwrite").parquet(layer_path(root, "backup", names[1], "2024-04-02"))  # a row is lost
    for name in names:
        warehouse.publish_table(spark, _table(spark, (7, 7)), name, SCHEMA, "day", root)
    with pytest.raises(warehouse.IncompleteBackup):
        warehouse.restore_tables(spark, tables, root, "2024-04-02", root)
    assert all(_rows(spark, name) == [(7, 7)] for name in names)


def test_a_failing_switch_turns_every_table_back(spark, root, names, monkeypatch):
    tables = {name: (SCHEMA, "day") for name in names}
    for name in names:
        warehouse.publish_table(spark, _table(spark, (1, 1)), name, SCHEMA, "day", root)
    warehouse.snapshot_tables(spark, names, root, "2024-04-02")
    for name in names:
        warehouse.publish_table(spark, _table(spark, (7, 7)), name, SCHEMA, "day", root)
    register, calls = warehouse._register, []

    def failing(spark, name, *rest):
        calls.append(name)
        if len(calls) == 2:
            raise OSError("made up for the test")
        register(spark, name, *rest)

    monkeypatch.setattr(warehouse, "_register", failing)
    with pytest.raises(OSError):
        warehouse.restore_tables(spark, tables, root, "2024-04-02", root)
    assert all(_rows(spark, name) == [(7, 7)] for name in names)
