"""Cache contents replayed from a key-value operation log (sets with optional expiry, deletes)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialake.functions.time import utc_timestamp


def _instant(value) -> Column:
    return value if isinstance(value, Column) else utc_timestamp(value)


def last_operations(ops: DataFrame) -> DataFrame:
    """Per key, the operation that applies last (greatest ts, then seq); failed sets are ignored.

    A set with a negative ttl fails and never applies. One aggregation with partial maxima,
    so a hot key is reduced before the shuffle.
    """
    valid = ops.where(~((F.col("op") == "set") & F.coalesce(F.col("ttl_seconds") < 0, F.lit(False))))
    latest = F.max(F.struct("ts", "seq", "op", "value", "ttl_seconds")).alias("_last")
    return valid.groupBy("key").agg(latest).select(
        "key", "_last.ts", "_last.seq", "_last.op", "_last.value", "_last.ttl_seconds"
    )


def live_entries(last: DataFrame, as_of) -> DataFrame:
    """Keys whose last operation is a set that has not expired at ``as_of``."""
    at = _instant(as_of)
    expires = F.when(F.col("ttl_seconds") > 0, F.col("ts") + F.make_dt_interval(secs=F.col("ttl_seconds").cast("decimal(18,6)")))
    entries = last.where(F.col("op") == "set").select("key", "value", F.col("ts").alias("set_at"), expires.alias("expires_at"))
    return entries.where(F.col("expires_at").isNull() | (F.col("expires_at") > at))


def kv_state(ops: DataFrame, as_of) -> DataFrame:
    """Live cache entries at ``as_of``: operations after it are ignored, the last one per key wins."""
    at = _instant(as_of)
    return live_entries(last_operations(ops.where(F.col("ts") <= at)), at)


# Requested keys that are sent to every task: some 50 MB of text.
SENT_KEYS = 500_000


def cache_entries(ops: DataFrame, keys: DataFrame, as_of) -> DataFrame:
    """The live value of every requested ``key`` at ``as_of``, or null where the cache holds none.

    Keys compare exactly; repeated and null requests count once and not at all. While there are few
    keys, operations on others are dropped where they are read. With more, operations are first
    reduced to one per key, so that a busy key isn't moved whole to be compared.
    """
    wanted = keys.select("key").where("key IS NOT NULL").distinct()
    at = _instant(as_of)
    past = ops.where(F.col("ts") <= at)
    if wanted.limit(SENT_KEYS + 1).count() <= SENT_KEYS:
        last = last_operations(past.join(F.broadcast(wanted), "key", "left_semi"))
    else:
        last = last_operations(past)
    return wanted.join(live_entries(last, at).select("key", "value"), "key", "left")


def profile_keys(users: DataFrame) -> DataFrame:
    """Keys under which the cache holds the accounts' profiles, and that of the global trends."""
    profiles = users.select(F.format_string("user:%d:profile", "id").alias("key"))
    return profiles.unionByName(users.sparkSession.createDataFrame([("trending:global",)], "key string"))
