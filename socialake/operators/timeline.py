"""Range totals along a timeline without pairing every probe with every event.

Questions such as "the sessions a user started at or after this notification, that day"
or "the purchases a user made before this moment" compare every probe with every event of
the same key. Joining them pairs all probes with all events of a key, which explodes for
a busy user. Here the timeline is cut into fixed buckets instead:

* inside a bucket, probes and events are merged and a running sum over time gives the
  exact partial total for each probe (window partitioned by key and bucket);
* across buckets, events are first aggregated per (key, bucket); a running sum over those
  bucket totals (at most one row per bucket and key) gives what the later or earlier
  buckets add.

The result is exact, every window partition is bounded by one bucket's rows or by the
number of buckets, and the only joins are one-to-one on (key, time) and (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MICROS = 60 * 1_000_000

AFTER_INCLUSIVE = "at_or_after"
BEFORE_EXCLUSIVE = "before"


def range_totals(
    probes: DataFrame,
    events: DataFrame,
    keys: list[str],
    probe_time: str,
    event_time: str,
    measures: dict[str, Column],
    direction: str = AFTER_INCLUSIVE,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Totals of ``measures`` over events with the same ``keys`` on one side of each probe time.

    Returns one row per distinct non-null (keys, probe_time) of ``probes``, with a long
    column per measure (0 when no event qualifies). ``direction`` is ``"at_or_after"``
    (event_time >= probe_time) or ``"before"`` (event_time < probe_time). Rows with a null
    key or time never match.
    """
    if direction not in (AFTER_INCLUSIVE, BEFORE_EXCLUSIVE):
        raise ValueError(f"unknown direction {direction!r}")
    names = list(measures)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()

    def bucket_of(col: str) -> Column:
        return F.floor(F.unix_micros(F.col(col)) / F.lit(bucket_micros))

    points = (
        probes.where(not_null & F.col(probe_time).isNotNull())
        .select(*keys, F.col(probe_time).alias("_t"))
        .distinct()
        .withColumn("_b", bucket_of("_t"))
    )
    ev = events.where(not_null & F.col(event_time).isNotNull()).select(
        *keys, F.col(event_time).alias("_t"), *[measures[n].cast("bigint").alias(n) for n in names]
    ).withColumn("_b", bucket_of("_t"))

    zeros = [F.lit(0).cast("bigint").alias(n) for n in names]
    after = direction == AFTER_INCLUSIVE
    # kind 0 = event, 1 = probe. Ordering decides whether an event at the probe's own instant counts.
    fine_rows = ev.select(*keys, "_t", "_b", F.lit(0).alias("_kind"), *names).unionByName(
        points.select(*keys, "_t", "_b", F.lit(1).alias("_kind"), *zeros)
    )
    if after:
        fine_order = [F.col("_t").desc(), F.col("_kind").asc()]
    else:
        fine_order = [F.col("_t").asc(), F.col("_kind").desc()]
    fine_window = Window.partitionBy(*keys, "_b").orderBy(*fine_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fine = fine_rows.select(
        *keys, "_t", "_b", "_kind", *[F.sum(n).over(fine_window).alias(n) for n in names]
    ).where(F.col("_kind") == 1).drop("_kind")

    bucket_totals = ev.groupBy(*keys, "_b").agg(*[F.sum(n).alias(n) for n in names])
    markers = points.select(*keys, "_b").distinct()
    coarse_rows = bucket_totals.select(*keys, "_b", F.lit(0).alias("_kind"), *names).unionByName(
        markers.select(*keys, "_b", F.lit(1).alias("_kind"), *zeros)
    )
    # The marker sorts before its own bucket's total, so only strictly later (or earlier) buckets count.
    bucket_order = F.col("_b").desc() if after else F.col("_b").asc()
    coarse_window = Window.partitionBy(*keys).orderBy(bucket_order, F.col("_kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    coarse = coarse_rows.select(
        *keys, "_b", "_kind", *[F.sum(n).over(coarse_window).alias(f"_c_{n}") for n in names]
    ).where(F.col("_kind") == 1).drop("_kind")

    joined = fine.join(coarse, [*keys, "_b"], "left")
    return joined.select(
        *keys,
        F.col("_t").alias(probe_time),
        *[(F.coalesce(F.col(n), F.lit(0)) + F.coalesce(F.col(f"_c_{n}"), F.lit(0))).cast("bigint").alias(n) for n in names],
    )


def latest_at_or_before(
    probes: DataFrame, events: DataFrame, keys: list[str], probe_time: str, event_time: str, carried: list[str],
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Every probe row with the ``carried`` columns of the latest event of the same ``keys`` at or before its time.

    The columns are null where there is no such event, or where a key or the probe's time is null.
    Of several events at one instant the greatest by ``carried``, in order, is taken. Inside a bucket
    of time the latest event is carried forward row by row; across buckets only each bucket's last
    event is, so no task sorts the whole timeline of a busy key.
    """
    has_keys = F.lit(True)
    for key in keys:
        has_keys = has_keys & F.col(key).isNotNull()
    bucket = F.floor(F.unix_micros("_t") / F.lit(bucket_micros)).alias("_b")
    taken = F.struct(*[F.col(c) for c in carried])
    ev = events.where(has_keys & F.col(event_time).isNotNull()).groupBy(*keys, F.col(event_time).alias("_t")).agg(F.max(taken).alias("_e"))
    ev = ev.select("*", bucket)
    row = F.struct(*[F.col(c) for c in probes.columns]).alias("_p")
    valid = has_keys & F.col(probe_time).isNotNull()
    asked = probes.where(valid).select(*keys, F.col(probe_time).alias("_t"), row).select("*", bucket)

    merged = ev.unionByName(asked, allowMissingColumns=True)
    within = Window.partitionBy(*keys, "_b").orderBy("_t", F.col("_p").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fine = merged.withColumn("_e", F.last("_e", ignorenulls=True).over(within)).where(F.col("_p").isNotNull())

    lasts = ev.groupBy(*keys, "_b").agg(F.max_by("_e", "_t").alias("_earlier"))
    markers = asked.select(*keys, "_b").distinct().withColumn("_asked", F.lit(True))
    across = Window.partitionBy(*keys).orderBy("_b", F.col("_asked").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = markers.unionByName(lasts, allowMissingColumns=True).withColumn("_earlier", F.last("_earlier", ignorenulls=True).over(across))

    found = fine.join(coarse.where("_asked").drop("_asked"), [*keys, "_b"], "left").withColumn("_e", F.coalesce("_e", "_earlier"))
    matched = found.select("_p.*", *[F.col("_e")[c].alias(c) for c in carried])
    return matched.unionByName(probes.where(~F.coalesce(valid, F.lit(False))), allowMissingColumns=True)
