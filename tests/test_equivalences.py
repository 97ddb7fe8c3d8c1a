"""Swapped methods give the same answers as their textbook forms."""

import datetime as dt
import random
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from collections import Counter
from socialake import schemas
from socialake.operators import cleaning as cl
from socialake.operators import entities as en
from socialake.operators.quality import keep_latest, keep_lowest
from socialake.sources.tables import read_table
from socialake.streaming import jobs


def test_keep_lowest_equals_row_number_on_a_hot_key(spark):
    rng = random.Random(11)
    # A third of the rows share one key, as a hot mailbox would.
    rows = [("hot" if i % 3 == 0 else f"k{rng.randint(0, 40)}", rng.randint(0, 10_000) * 10 + i % 10, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, id bigint, v string").repartition(7)
    got = keep_lowest(df, ["k"], "id")
    ranked = df.withColumn("_r", F.row_number().over(Window.partitionBy("k").orderBy("id", "v"))).where("_r = 1").drop("_r")
    assert Counter(spark_rows(got)) == Counter(spark_rows(ranked))
    latest = keep_latest(df, ["k"], [F.col("id")])
    ranked_last = df.withColumn("_r", F.row_number().over(Window.partitionBy("k").orderBy(F.col("id").desc(), F.col("v").desc()))).where("_r = 1").drop("_r")
    assert Counter(spark_rows(latest)) == Counter(spark_rows(ranked_last))


def test_generated_ids_do_not_change_between_runs(spark):
    df = spark.range(0, 300).select(((F.col("id") * 37) % 300).alias("source_id"))
    first = sorted((r.source_id, r.id) for r in en.assign_ids(df, "source_id", 10).collect())
    second = sorted((r.source_id, r.id) for r in en.assign_ids(df.repartition(5), "source_id", 10).collect())
    assert first == second


def _hourly_batch(purchases):
    return purchases.groupBy(
        F.window("purchase_time", "1 hour").alias("h"), F.upper(F.trim("currency")).alias("currency")
    ).agg(F.count(F.lit(1)).alias("purchases"), F.sum(F.col("amount").cast("decimal(20,2)")).alias("amount")).select(
        F.col("h.start").alias("hour_start"), F.col("h.end").alias("hour_end"), "currency", "purchases", "amount"
    )


def test_closed_purchase_hours_equal_batch_totals_when_rows_arrive_in_time(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = read_table(spark, data_dir("sf0.01"), "user_purchases")
    cuts = [dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc), dt.datetime(2024, 4, 10, tzinfo=dt.timezone.utc)]
    t = F.col("purchase_time")
    slices = [t.isNull() | (t < cuts[0]), (t >= cuts[0]) & (t < cuts[1]), t >= cuts[1]]
    for part in slices:
        source.where(part).coalesce(1).write.mode("append").parquet(f"{root}/user_purchases.parquet")
    streamed = jobs.late_purchase_window_totals(spark, root, max_files_per_trigger=1)
    purchases = cl.clean_user_purchases(source).where(t.isNotNull())
    latest = purchases.agg(F.max("purchase_time")).first()[0]
    closed = F.col("hour_end") <= F.lit(latest - dt.timedelta(hours=2))
    assert Counter(spark_rows(streamed)) == Counter(spark_rows(_hourly_batch(purchases).where(closed)))


def test_late_rows_never_add_to_a_closed_hour(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = read_table(spark, data_dir("sf0.01"), "user_purchases")
    # Rows scattered over files arrive out of time order; those behind the watermark are dropped.
    source.repartition(3).write.parquet(f"{root}/user_purchases.parquet")
    streamed = {(r.hour_start, r.currency): r.purchases for r in jobs.late_purchase_window_totals(spark, root, max_files_per_trigger=1).collect()}
    batch = {(r.hour_start, r.currency): r.purchases for r in _hourly_batch(cl.clean_user_purchases(source).where(F.col("purchase_time").isNotNull())).collect()}
    assert streamed and all(key in batch and n <= batch[key] for key, n in streamed.items())
