"""Bronze CSV round trips, dated overwrites and the warehouse's publish and day replacement."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from socialake import schemas
from socialake.sources import lake, warehouse

T0 = dt.datetime(2024, 4, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_bronze_round_trip_keeps_text_and_microseconds(spark):
    # Made-up message texts that stress CSV quoting, not real chat content.
    texts = ['say "hi", ok', "line1\nline2", "  edge  ", "NA", "null", "None", "", None, "tab\there", "emoji 🙂 ，、"]
    rows = [(f"g{i}", T0 - dt.timedelta(microseconds=i), f"m{i}", "u", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.GROUP_MESSAGES)
    root = _scratch()
    lake.write_bronze(df, root, "group_messages", "2024-04-30")
    back = lake.read_bronze(spark, root, "group_messages", schemas.GROUP_MESSAGES, "2024-04-30")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[2]) == sorted(map(tuple, df.collect()), key=lambda r: r[2])


def test_bronze_binds_columns_by_header_name(spark):
    root = _scratch()
    df = spark.createDataFrame([("u1", T0, "s1", "START")], schemas.USER_SESSION_EVENTS)
    lake.write_bronze(df.select("event_type", "session_id", "event_time", "user_id"), root, "user_session_events", "2024-04-30")
    back = lake.read_bronze(spark, root, "user_session_events", schemas.USER_SESSION_EVENTS, "2024-04-30")
    assert back.collect() == df.collect()


def test_extracts_are_compressed_and_plain_ones_still_read(spark):
    root = _scratch()
    df = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("user_id"), F.lit(T0).alias("event_time"), F.lit("s1").alias("session_id"), F.lit("START").alias("event_type"))
    path, _ = lake.write_bronze(df, root, "user_session_events", "2024-04-30")
    plain = lake.layer_path(root, "bronze", "user_session_events", "2024-04-29")
    df.write.options(**lake.CSV_OPTIONS).csv(plain)
    size = {p: sum(os.path.getsize(os.path.join(p, f)) for f in os.listdir(p)) for p in (path, plain)}
    assert size[path] < 0.6 * size[plain]
    for day in ("2024-04-29", "2024-04-30"):
        back = lake.read_bronze(spark, root, "user_session_events", schemas.USER_SESSION_EVENTS, day)
        assert back.exceptAll(df.select(back.columns)).isEmpty() and back.count() == 20_000


def test_missing_bronze_day_is_an_error(spark):
    root = _scratch()
    try:
        lake.read_bronze(spark, root, "user_session_events", schemas.USER_SESSION_EVENTS, "2024-01-01")
    except FileNotFoundError:
        return
    raise AssertionError("expected FileNotFoundError")


def test_rerun_replaces_the_day(spark):
    root = _scratch()
    lake.write_layer(spark.range(5), root, "silver", "t", "2024-04-30")
    lake.write_layer(spark.range(2), root, "silver", "t", "2024-04-30")
    lake.write_layer(spark.range(7), root, "silver", "t", "2024-04-29")
    assert lake.read_layer(spark, root, "silver", "t", "2024-04-30").count() == 2
    assert lake.read_layer(spark, root, "silver", "t").count() == 9


def test_publish_replace_day_and_backup(spark):
    root = _scratch()
    name = "test_activity_" + os.path.basename(root).replace("-", "_")
    rows = [(f"u{i}", dt.date(2024, 4, 14 + i % 3), i, dt.timedelta(seconds=i), i, float(i)) for i in range(9)]
    table = spark.createDataFrame(rows, schemas.GOLD_USER_ACTIVITY)
    path, n = warehouse.publish_table(spark, table, name, schemas.GOLD_USER_ACTIVITY, "date", root, ("user_id",))
    assert n == 9 and spark.table(name).count() == 9
    path2, n2 = warehouse.publish_table(spark, table.where("total_nbr_connexion < 4"), name, schemas.GOLD_USER_ACTIVITY, "date", root)
    assert n2 == 4 and spark.table(name).count() == 4 and path2 != path
    fresh = spark.createDataFrame([("new", dt.date(2024, 4, 15), 1, dt.timedelta(0), 1, 1.0)], schemas.GOLD_USER_ACTIVITY)
    for _ in range(2):
        warehouse.replace_day(spark, fresh, name, schemas.GOLD_USER_ACTIVITY, "date", "2024-04-15")
        got = sorted((r.user_id, r.date) for r in spark.table(name).collect())
        assert got == [("new", dt.date(2024, 4, 15)), ("u0", dt.date(2024, 4, 14)), ("u2", dt.date(2024, 4, 16)), ("u3", dt.date(2024, 4, 14))]
    copies = warehouse.snapshot_tables(spark, [name], root, "2024-04-30")
    assert copies[name][1] == 4 and spark.read.parquet(copies[name][0]).count() == 4
    assert spark.table(name).where(F.col("user_id") == "new").count() == 1
