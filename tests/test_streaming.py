"""Streaming jobs: any batching gives the batch result, and a restart repeats nothing."""

import tempfile

import pytest
from compare import data_dir

from socialake.operators import cleaning as cl
from socialake.operators import kv
from socialake.operators import sessions as ss
from socialake.sources.tables import read_table
from socialake.streaming import jobs
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def split_root(spark):
    """The small tables rewritten as folders of several files, so a stream sees several batches."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = data_dir("sf0.001")
    for table in ("user_session_events", "group_messages", "user_purchases", "user_notifications", "cache_ops"):
        read_table(spark, source, table).repartition(4).write.parquet(f"{root}/{table}.parquet")
    return root


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_to_silver_equals_cleaning_and_restart_adds_nothing(spark, split_root):
    first = jobs.stream_session_events_to_silver(spark, split_root, max_files_per_trigger=1)
    _same(first, cl.clean_session_events(read_table(spark, split_root, "user_session_events")))
    n = first.count()
    assert jobs.stream_session_events_to_silver(spark, split_root, max_files_per_trigger=1).count() == n


def test_stream_dedup_and_pairs_equal_batch(spark, split_root):
    dedup = jobs.stream_messages_deduplicated(spark, split_root, max_files_per_trigger=1)
    cleaned = cl.clean_group_messages(read_table(spark, split_root, "group_messages"))
    assert dedup.count() == cleaned.select("message_id").distinct().count()
    _same(dedup.distinct(), cleaned.distinct())
    pairs = jobs.stream_session_pairs(spark, split_root, max_files_per_trigger=1)
    _same(pairs, ss.session_pairs(cl.clean_session_events(read_table(spark, split_root, "user_session_events"))))


def test_stream_cache_state_equals_replay_at_last_ts(spark, split_root):
    ops = read_table(spark, split_root, "cache_ops")
    last = ops.agg(F.max("ts")).first()[0]
    _same(jobs.stream_cache_state(spark, split_root, max_files_per_trigger=1), kv.kv_state(ops, F.lit(last)))


def test_stream_user_activity_equals_batch(spark, split_root):
    from socialake.operators import activity as act

    got = jobs.stream_user_activity(spark, split_root, max_files_per_trigger=1)
    want = act.user_activity_per_day(
        cl.clean_session_events(read_table(spark, split_root, "user_session_events")),
        cl.clean_group_messages(read_table(spark, split_root, "group_messages")),
        cl.clean_user_purchases(read_table(spark, split_root, "user_purchases")),
    )
    _same(got, want)
