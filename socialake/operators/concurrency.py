"""How many sessions are open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialake.functions.time import MICROS_PER_DAY, utc_date

_BUCKET_MICROS = 60 * 1_000_000


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per UTC date with an open session: the most open at one instant, and the first instant of that many.

    ``sessions`` has ``session_start`` and ``session_end``; a session is open from its start up to, but
    not at, its end. Starts and ends are summed per instant and then swept in time. A minute is swept
    on its own and reduced to its change and its highest running sum, so are the minutes of a day, and
    last the days; no task sorts more than one minute's instants, or one day's minutes.
    """
    held = sessions.where("session_end > session_start")
    ends = [F.struct(F.unix_micros(f"session_{end}").alias("t"), F.lit(step).alias("step")) for end, step in (("start", 1), ("end", -1))]
    steps = held.select(F.inline(F.array(*ends)))
    # Every midnight of the calendar is an instant too: it shows what is carried over from the day before.
    days = held.agg(F.min(utc_date("session_start")).alias("first"), F.max(utc_date("session_end")).alias("last")).where("first IS NOT NULL")
    midnights = days.select(F.explode(F.sequence("first", "last")).alias("date")).select(
        (F.unix_date("date").cast("long") * MICROS_PER_DAY).alias("t"), F.lit(0).alias("step")
    )
    instants = steps.unionByName(midnights).groupBy("t").agg(F.sum("step").alias("change"))

    def swept(df: DataFrame, within: list[str], order: str, reduced: list[str]) -> DataFrame:
        """Running sums over ``order``, reduced to the total change and the highest sum with its first instant."""
        until = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        so_far = F.sum("change").over(until)
        best = F.struct((so_far - F.col("change") + F.col("best.open")).alias("open"), F.col("best.before").alias("before"))
        return df.withColumn("best", best).groupBy(*reduced).agg(F.sum("change").alias("change"), F.max("best").alias("best"))

    # ``before`` is the negated instant, so that the maximum takes the earliest of equal sums.
    single = F.struct(F.col("change").alias("open"), (-F.col("t")).alias("before")).alias("best")
    day, minute = F.floor(F.col("t") / MICROS_PER_DAY).alias("day"), F.floor(F.col("t") / _BUCKET_MICROS).alias("minute")
    minutes = swept(instants.select("t", "change", single, day, minute), ["day", "minute"], "t", ["day", "minute"])
    daily = swept(minutes, ["day"], "minute", ["day"])
    peaks = swept(daily, [], "day", ["day"])  # one row per day of the calendar
    return peaks.where("best.open > 0").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"), F.col("best.open").alias("peak_sessions"), F.timestamp_micros(-F.col("best.before")).alias("peak_at")
    )
