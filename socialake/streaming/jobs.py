"""Streaming jobs over raw tables read as streams of files.

Each job runs its query until every available file is processed (``availableNow``) and
returns the resulting table read back from its sink. Progress lives in a checkpoint
under ``streams/<job>/_checkpoint`` in the dataset's lake folder: running the job again,
or restarting it after a failure, continues from the checkpoint without losing or
repeating rows. ``max_files_per_trigger`` sets how many files make one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from socialake.functions.time import utc_date
from socialake.operators import activity as act
from socialake.operators import cleaning as cl
from socialake.operators import kv
from socialake.operators import sessions as ss
from socialake.schemas import GOLD_USER_ACTIVITY, GROUP_MESSAGES, USER_SESSION_EVENTS
from socialake.session import lake_root_for
from socialake.streaming.sinks import read_updates, run_append, run_updates
from socialake.streaming.sources import read_stream


def _paths(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    base = f"{lake_root_for(spark, root)}/streams/{job}"
    return f"{base}/data", f"{base}/_checkpoint"


def stream_session_events_to_silver(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean session events as they arrive and append them to silver."""
    data, checkpoint = _paths(spark, root, "session_events_silver")
    events = read_stream(spark, root, "user_session_events", max_files_per_trigger)
    run_append(cl.clean_session_events(events), data, checkpoint)
    return spark.read.schema(USER_SESSION_EVENTS).parquet(data)


def stream_messages_deduplicated(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean group messages as they arrive and write each message_id once (seen ids are kept in state)."""
    data, checkpoint = _paths(spark, root, "messages_deduplicated")
    messages = cl.clean_group_messages(read_stream(spark, root, "group_messages", max_files_per_trigger))
    run_append(messages.dropDuplicates(["message_id"]), data, checkpoint)
    return spark.read.schema(GROUP_MESSAGES).parquet(data)


SESSION_BOUNDS = StructType(
    [
        StructField("session_id", StringType()),
        StructField("user_id", StringType()),
        StructField("session_start", TimestampType()),
        StructField("session_end", TimestampType()),
    ]
)


def stream_session_pairs(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Session bounds kept in streaming state per session_id; a session's row is updated when an event changes it."""
    data, checkpoint = _paths(spark, root, "session_pairs")
    events = cl.clean_session_events(read_stream(spark, root, "user_session_events", max_files_per_trigger))
    run_updates(ss.session_bounds(events), data, checkpoint)
    return ss.pairs_from_bounds(read_updates(spark, data, ["session_id"], SESSION_BOUNDS))


NOTIFICATION_COUNTS = StructType(
    [
        StructField("content", StringType()),
        StructField("notif_date", DateType()),
        StructField("notifications", LongType()),
        StructField("clicked", LongType()),
    ]
)


def stream_notification_success(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running notification and click counts per (content, UTC date) of cleaned notifications."""
    data, checkpoint = _paths(spark, root, "notification_success")
    notes = cl.clean_user_notifications(read_stream(spark, root, "user_notifications", max_files_per_trigger))
    counts = notes.groupBy("content", utc_date("notification_time").alias("notif_date")).agg(
        F.count(F.lit(1)).alias("notifications"), F.count_if(F.col("state") == "CLICKED").alias("clicked")
    )
    run_updates(counts, data, checkpoint)
    return read_updates(spark, data, ["content", "notif_date"], NOTIFICATION_COUNTS)


CACHE_LAST = StructType(
    [
        StructField("key", StringType()),
        StructField("ts", TimestampType()),
        StructField("seq", LongType()),
        StructField("op", StringType()),
        StructField("value", StringType()),
        StructField("ttl_seconds", LongType()),
        StructField("seen_until", TimestampType()),
    ]
)


def stream_cache_state(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live cache contents from the operation log as a stream; operations apply in (ts, seq) order.

    State keeps, per key, the last applicable operation by (ts, seq), so an operation that
    arrives after later ones is placed correctly. The contents are evaluated at the
    greatest ts seen in the log.
    """
    data, checkpoint = _paths(spark, root, "cache_state")
    ops = read_stream(spark, root, "cache_ops", max_files_per_trigger)
    applicable = ~((F.col("op") == "set") & F.coalesce(F.col("ttl_seconds") < 0, F.lit(False)))
    last = ops.groupBy("key").agg(
        F.max(F.when(applicable, F.struct("ts", "seq", "op", "value", "ttl_seconds"))).alias("_last"),
        F.max("ts").alias("seen_until"),
    ).select("key", "_last.ts", "_last.seq", "_last.op", "_last.value", "_last.ttl_seconds", "seen_until")
    run_updates(last, data, checkpoint)
    state = read_updates(spark, data, ["key"], CACHE_LAST).cache()
    as_of = state.agg(F.max("seen_until")).first()[0]
    applied = state.where(F.col("op").isNotNull()).drop("seen_until")
    if as_of is None:
        return kv.live_entries(applied, F.current_timestamp()).limit(0)
    return kv.live_entries(applied, F.lit(as_of))


ACTIVITY_ROWS = StructType(
    [
        StructField("kind", StringType()),
        StructField("user_id", StringType()),
        StructField("date", DateType()),
        StructField("ts", TimestampType()),
        StructField("session_id", StringType()),
        StructField("amount", StringType()),
    ]
)


def _activity_rows(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    """The three cleaned inputs as one stream of (kind, user_id, date, ts, session_id, amount)."""
    sessions = cl.clean_session_events(read_stream(spark, root, "user_session_events", max_files_per_trigger)).where(
        F.col("event_time").isNotNull()
    ).select(F.lit("s").alias("kind"), "user_id", F.col("event_time").alias("ts"), "session_id", F.lit(None).cast("string").alias("amount"))
    messages = cl.clean_group_messages(read_stream(spark, root, "group_messages", max_files_per_trigger)).where(
        F.col("created_at").isNotNull()
    ).select(F.lit("m").alias("kind"), "user_id", F.col("created_at").alias("ts"), F.lit(None).cast("string").alias("session_id"), F.lit(None).cast("string").alias("amount"))
    purchases = cl.clean_user_purchases(read_stream(spark, root, "user_purchases", max_files_per_trigger)).where(
        F.col("purchase_time").isNotNull()
    ).select(F.lit("p").alias("kind"), "user_id", F.col("purchase_time").alias("ts"), F.lit(None).cast("string").alias("session_id"), F.col("amount").cast("string").alias("amount"))
    rows = sessions.unionByName(messages).unionByName(purchases)
    return rows.withColumn("date", utc_date("ts")).select(*ACTIVITY_ROWS.fieldNames())


def _activity_from_rows(rows: DataFrame) -> DataFrame:
    sessions = rows.where(F.col("kind") == "s").select("user_id", F.col("ts").alias("event_time"), "session_id")
    messages = rows.where(F.col("kind") == "m").select("user_id", F.col("ts").alias("created_at"))
    purchases = rows.where(F.col("kind") == "p").select(
        "user_id", F.col("ts").alias("purchase_time"), F.col("amount").cast("double").alias("amount")
    )
    return act.user_activity_per_day(sessions, messages, purchases)


def stream_user_activity(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily activity table current as sessions, messages and purchases stream in.

    Each micro-batch appends its cleaned rows to a date-partitioned silver log (one
    directory per batch, replaced on replay), then recomputes the dates it touches from
    every logged row of those dates and overwrites only those date partitions of the gold
    table. Late rows simply touch an older date again.
    """
    lake = lake_root_for(spark, root)
    base = f"{lake}/streams/user_activity"
    silver, gold, checkpoint = f"{base}/silver", f"{base}/gold", f"{base}/_checkpoint"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("date").parquet(f"{silver}/batch={batch_id}")
        touched = batch.select("date").distinct()
        if touched.isEmpty():
            return
        logged = spark.read.schema(StructType(ACTIVITY_ROWS.fields + [StructField("batch", LongType())])).parquet(silver)
        # Touched dates are one row per calendar day, a size bounded by the time span.
        rows = logged.join(F.broadcast(touched), "date", "left_semi")
        refreshed = _activity_from_rows(rows)
        (
            refreshed.select(*GOLD_USER_ACTIVITY.fieldNames()).repartitionByRange("date", "user_id").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(gold)
        )

    query = (
        _activity_rows(spark, root, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply_batch).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    try:
        return spark.read.schema(GOLD_USER_ACTIVITY).parquet(gold).select(*GOLD_USER_ACTIVITY.fieldNames())
    except Exception:
        return spark.createDataFrame([], GOLD_USER_ACTIVITY)


def late_purchase_window_totals(
    spark: SparkSession, root: str, lateness: str = "2 hours", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly purchases and spend per normalized currency, each hour closed once the watermark passes it.

    Purchases are cleaned, each hour is emitted once event time has moved ``lateness``
    past its end, and rows arriving later than that are dropped rather than reopening a
    closed hour. The latest hours stay open until later data moves the watermark.
    """
    data, checkpoint = _paths(spark, root, "purchase_hours")
    purchases = cl.clean_user_purchases(read_stream(spark, root, "user_purchases", max_files_per_trigger)).where(
        F.col("purchase_time").isNotNull()
    )
    hourly = purchases.withWatermark("purchase_time", lateness).groupBy(
        F.window("purchase_time", "1 hour").alias("hour"), F.upper(F.trim("currency")).alias("currency")
    ).agg(F.count(F.lit(1)).alias("purchases"), F.sum(F.col("amount").cast("decimal(20,2)")).alias("amount"))
    run_append(
        hourly.select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "currency", "purchases", "amount"),
        data,
        checkpoint,
    )
    schema = StructType(
        [
            StructField("hour_start", TimestampType()),
            StructField("hour_end", TimestampType()),
            StructField("currency", StringType()),
            StructField("purchases", LongType()),
            StructField("amount", DecimalType(30, 2)),
        ]
    )
    return spark.read.schema(schema).parquet(data)
