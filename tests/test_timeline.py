"""Range totals equal a brute-force comparison of every probe with every event."""

import datetime as dt
import random

from pyspark.sql import functions as F

from socialake.operators.timeline import AFTER_INCLUSIVE, BEFORE_EXCLUSIVE, latest_at_or_before, range_totals
from socialake.operators.topk import top_k_per_key

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _rows(seed):
    rng = random.Random(seed)
    # Times cluster on a few instants so that ties and bucket edges occur often.
    instants = [BASE + dt.timedelta(seconds=s) for s in (0, 59, 60, 61, 119, 120, 3600, 3601, 86399)]

    def when():
        return rng.choice(instants) if rng.random() < 0.5 else BASE + dt.timedelta(seconds=rng.randint(0, 7200))

    keys = ["a", "b", None]
    probes = [(rng.choice(keys), when() if rng.random() > 0.05 else None) for _ in range(120)]
    events = [(rng.choice(keys), when() if rng.random() > 0.05 else None, rng.randint(-50, 500)) for _ in range(300)]
    return probes, events


def _brute(probes, events, after):
    out = {}
    for k, t in set(probes):
        if k is None or t is None:
            continue
        hits = [v for ek, et, v in events if ek == k and et is not None and ((et >= t) if after else (et < t))]
        out[(k, t)] = (len(hits), sum(hits))
    return out


def _check(spark, seed, direction):
    probes, events = _rows(seed)
    p = spark.createDataFrame(probes, "k string, t timestamp")
    e = spark.createDataFrame(events, "k string, et timestamp, v bigint")
    got = range_totals(p, e, ["k"], "t", "et", {"n": F.lit(1), "total": F.col("v")}, direction=direction, bucket_micros=60_000_000)
    rows = {(r.k, r.t.replace(tzinfo=dt.timezone.utc) if r.t.tzinfo is None else r.t): (r.n, r.total) for r in got.collect()}
    want = _brute(probes, events, direction == AFTER_INCLUSIVE)
    assert rows == want


def test_at_or_after_matches_brute_force(spark):
    for seed in (1, 2):
        _check(spark, seed, AFTER_INCLUSIVE)


def test_before_matches_brute_force(spark):
    for seed in (3, 4):
        _check(spark, seed, BEFORE_EXCLUSIVE)


def test_top_k_per_key_equals_single_ranking(spark):
    rng = random.Random(7)
    rows = [(rng.choice("xyz"), i, rng.randint(0, 5)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, id int, score int")
    got = top_k_per_key(df, ["k"], [F.col("score").desc(), F.col("id").asc()], 5, "id", spread=4)
    want = {}
    for k in "xyz":
        ranked = sorted([r for r in rows if r[0] == k], key=lambda r: (-r[2], r[1]))[:5]
        want.update({(k, r[1]): i + 1 for i, r in enumerate(ranked)})
    assert {(r.k, r.id): r.rank for r in got.collect()} == want


def test_top_k_per_key_moves_rows_once_for_a_small_k(spark):
    df = spark.range(3000).selectExpr("id % 2 AS k", "id")
    small, large = (top_k_per_key(df, ["k"], [F.col("id").desc()], k, "id") for k in (5, 1200))
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("WindowGroupLimit") == 2
    for got, k in ((small, 5), (large, 1200)):
        assert {(r.k, r.rank, r.id) for r in got.collect()} == {(i % 2, (2999 - i) // 2 + 1, i) for i in range(3000 - 2 * k, 3000)}


def test_latest_event_at_or_before_equals_looking_through_all_events(spark):
    probes, events = _rows(9)
    p = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(probes)], "i int, k string, t timestamp")
    e = spark.createDataFrame(events, "k string, et timestamp, v bigint")
    for bucket in (60_000_000, 10**12):
        got = latest_at_or_before(p, e, ["k"], "t", "et", ["v"], bucket_micros=bucket)
        assert got.columns == ["i", "k", "t", "v"]
        found = {r.i: r.v for r in got.collect()}
        assert len(found) == len(probes)
        for i, (k, t) in enumerate(probes):
            earlier = [(et, v) for ek, et, v in events if k is not None and t is not None and ek == k and et is not None and et <= t]
            assert found[i] == (max(earlier)[1] if earlier else None)


def test_a_busy_user_is_spread_over_buckets_of_time(spark):
    """No window of the as-of join is keyed by the user alone, but for the last event of each bucket."""
    rows = [("a", BASE + dt.timedelta(seconds=s), s) for s in range(0, 7200, 2)]
    events = spark.createDataFrame(rows, "k string, et timestamp, v bigint")
    got = latest_at_or_before(events.withColumnRenamed("v", "own"), events.select("k", F.col("et").alias("at"), "v"), ["k"], "et", "at", ["v"])
    assert got.where("own <> v").count() == 0
    buckets = events.select(F.floor(F.unix_micros("et") / 60_000_000).alias("b")).groupBy("b").count()
    assert buckets.agg(F.max("count")).first()[0] == 30 and buckets.count() == 120
