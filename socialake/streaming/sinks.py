"""Exactly-once sinks for streaming results.

Append-only results use Spark's file sink, whose metadata log makes a restart from the
checkpoint neither lose nor repeat a file. Results that update keys use an update log:
each micro-batch writes its changed rows to ``<path>/batch=<id>`` with overwrite, so a
batch replayed after a failure replaces its own output, and the current table is the
latest row of each key across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from socialake.operators.quality import keep_latest


def run_append(stream: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Append a stream to Parquet at ``path`` until all available input is processed."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start(path) if trigger_once else writer.start(path)
    if trigger_once:
        query.awaitTermination()
    return query


def write_update_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch of changed rows to its own directory (replacing it on replay)."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def run_updates(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "update"):
    """Run a stream whose rows update keys into an update log at ``path``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_update_batch(df, batch_id, path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_updates(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """Current table of an update log: per key, the row of the latest batch (empty when no batch ran)."""
    if not _has_batches(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = StructType(schema.fields + [StructField("batch", LongType())])
    log = spark.read.schema(with_batch).parquet(path)
    latest = keep_latest(log, keys, [F.col("batch")])
    return latest.select(*schema.fieldNames())


def _has_batches(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(status.getPath().getName().startswith("batch=") for status in fs.listStatus(hpath))
