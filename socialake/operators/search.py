"""Full-text search: an index from words to messages, and searches that read it alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialake.operators.topk import top_k_per_key

# A longest run of letters, combining marks and decimal digits.
_WORD = r"([\p{L}\p{M}\p{Nd}]+)"
INDEX_BUCKETS = 64


def distinct_words(text) -> Column:
    """The different words of a text, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(1)), lambda word: F.lower(word)))


def _bucket(word, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_word_index(messages: DataFrame, path: str, buckets: int = INDEX_BUCKETS) -> None:
    """Write one row per word of a message: word, message_id, group_id, created_at; replaces the index at ``path``.

    Words are dealt into ``buckets`` folders and sorted within a file, so a search reads few row
    groups. A bucket that a frequent word makes large is split over several tasks and files.
    """
    once = messages.dropDuplicates(["message_id"])
    found = once.select(F.explode(distinct_words("content")).alias("word"), "message_id", "group_id", "created_at")
    laid_out = found.withColumn("bucket", _bucket("word", buckets)).hint("rebalance", "bucket").sortWithinPartitions("bucket", "word")
    laid_out.write.mode("overwrite").partitionBy("bucket").parquet(path)


def search_index(spark: SparkSession, path: str, searches: list[str], k: int = 20, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """The ``k`` newest messages that hold every word of a search, for each of ``searches``.

    Returns search, rank, message_id, group_id, created_at and matches, the number of all messages
    that match. Messages without a time come last. A search without words matches nothing. Only the
    folders and row groups of the searched words are read.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").withColumn("_words", distinct_words("search"))
    terms = asked.select("search", F.size("_words").alias("_needed"), F.explode("_words").alias("word"))
    # As many rows as the searches have words.
    named = terms.select("word", _bucket("word", buckets).alias("bucket")).distinct().collect()
    index = spark.read.schema("word string, message_id string, group_id string, created_at timestamp, bucket int").parquet(path)
    postings = index.where(F.col("bucket").isin([r.bucket for r in named]) & F.col("word").isin([r.word for r in named]))
    matched = (
        postings.join(F.broadcast(terms), "word")
        .groupBy("search", "_needed", "message_id", "group_id", "created_at").agg(F.count(F.lit(1)).alias("_found"))
        .where("_found = _needed")
    )
    totals = matched.groupBy("search").agg(F.count(F.lit(1)).alias("matches"))
    newest = top_k_per_key(matched, ["search"], [F.col("created_at").desc_nulls_last(), F.col("message_id").asc()], k, "message_id")
    return newest.join(F.broadcast(totals), "search").select("search", F.col("rank").cast("int"), "message_id", "group_id", "created_at", "matches")
