"""Engagement measures built on the daily tables: stickiness, notification fatigue and message peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialake.functions.ids import entity_uuid
from socialake.functions.time import utc_date, utc_hour, utc_timestamp, week_start
from socialake.operators.timeline import BEFORE_EXCLUSIVE, range_totals


def stickiness(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Per UTC date: daily active users, users active in the trailing ``window_days`` days, and their ratio.

    An active day counts its user for ``window_days`` days from then on. Only the days that the
    user's last active day didn't cover yet are added, as one start and one end; a running sum
    over the dates then gives every count exactly, with two rows moved per active day.
    """
    days = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id", utc_date("event_time").alias("day")
    ).distinct()
    before = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    start = F.greatest("day", F.date_add(before, window_days))
    changes = F.array(
        F.struct(F.col("day").alias("date"), F.lit(1).alias("active"), F.lit(0).alias("change")),
        F.struct(start.alias("date"), F.lit(0).alias("active"), F.lit(1).alias("change")),
        F.struct(F.date_add("day", window_days).alias("date"), F.lit(0).alias("active"), F.lit(-1).alias("change")),
    )
    daily = days.select(changes.alias("_c")).select(F.inline("_c")).groupBy("date").agg(F.sum("active").alias("dau"), F.sum("change").alias("change"))
    # One row per calendar date is left here.
    trailing = daily.withColumn("trailing_users", F.sum("change").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)))
    return trailing.where("dau > 0").select(
        "date", "dau", "trailing_users", (F.col("dau").cast("double") / F.col("trailing_users").cast("double")).alias("stickiness")
    )


def notification_fatigue(notifications: DataFrame, window_hours: int = 24, cap: int = 10) -> DataFrame:
    """Click rate of notifications by how many notifications their user got in the preceding hours.

    ``notifications`` are raw rows; each distinct notification (first send time, clicked in
    any version) is a probe, and the count of the user's notifications sent in the
    ``window_hours`` before it comes from bucketed range totals. Counts at or above ``cap``
    share the last band, so the report has at most ``cap + 1`` rows.
    """
    sent = notifications.where(F.col("notification_id").isNotNull() & F.col("user_id").isNotNull()).groupBy("notification_id").agg(
        F.min(F.struct("notification_time", "user_id")).alias("_f"), F.max((F.col("state") == "CLICKED").cast("int")).alias("clicked")
    ).select("notification_id", F.col("_f.user_id").alias("user_id"), F.col("_f.notification_time").alias("t"), "clicked")
    starts = sent.select("user_id", (F.col("t") - F.expr(f"INTERVAL {window_hours} HOURS")).alias("t"))
    before_now = range_totals(sent, sent, ["user_id"], "t", "t", {"n": F.lit(1)}, direction=BEFORE_EXCLUSIVE)
    before_start = range_totals(starts, sent, ["user_id"], "t", "t", {"n": F.lit(1)}, direction=BEFORE_EXCLUSIVE).select(
        "user_id", (F.col("t") + F.expr(f"INTERVAL {window_hours} HOURS")).alias("t"), F.col("n").alias("n_start")
    )
    recent = sent.join(before_now, ["user_id", "t"], "left").join(before_start, ["user_id", "t"], "left").select(
        "clicked", (F.coalesce("n", F.lit(0)) - F.coalesce("n_start", F.lit(0))).alias("recent")
    )
    band = F.least(F.col("recent"), F.lit(cap)).cast("int")
    return recent.groupBy(band.alias("recent_notifications")).agg(
        F.count(F.lit(1)).alias("notifications"), F.sum("clicked").cast("bigint").alias("clicked")
    ).withColumn("click_rate", F.col("clicked").cast("double") / F.col("notifications").cast("double"))


def group_message_peaks(messages: DataFrame) -> DataFrame:
    """Per group: the UTC hour (start instant) with the most messages, ties to the earliest hour."""
    hours = messages.where(F.col("group_id").isNotNull() & F.col("created_at").isNotNull()).groupBy(
        "group_id", F.floor(F.unix_micros("created_at") / F.lit(3_600_000_000)).alias("_h")
    ).agg(F.count(F.lit(1)).alias("messages"))
    best = hours.groupBy("group_id").agg(F.max(F.struct("messages", (-F.col("_h")).alias("_h"))).alias("_b"))
    return best.select("group_id", F.timestamp_micros(-F.col("_b._h") * F.lit(3_600_000_000)).alias("peak_hour"), F.col("_b.messages").alias("messages"))


def follow_reciprocity(edges: DataFrame) -> DataFrame:
    """Per following user: distinct accounts followed, how many follow back, and the share.

    Distinct FOLLOW pairs (self-loops ignored) are keyed by their unordered pair with a
    direction flag, so one aggregation tells for every pair which directions exist; no
    self-join is needed and a much-followed account only adds rows, not pairs.
    """
    follows = edges.where((F.col("relationship_type") == "FOLLOW") & (F.col("from_user_id") != F.col("to_user_id"))).select(
        F.col("from_user_id").alias("u"), F.col("to_user_id").alias("v")
    ).distinct()
    keyed = follows.select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b"), (F.col("u") < F.col("v")).alias("_ab"))
    pairs = keyed.groupBy("a", "b").agg(
        F.max(F.col("_ab").cast("int")).alias("ab"), F.max((~F.col("_ab")).cast("int")).alias("ba")
    )
    both = (F.col("ab") == 1) & (F.col("ba") == 1)
    per_direction = pairs.where(F.col("ab") == 1).select(F.col("a").alias("user_id"), both.cast("int").alias("back")).unionByName(
        pairs.where(F.col("ba") == 1).select(F.col("b").alias("user_id"), both.cast("int").alias("back"))
    )
    per_user = per_direction.groupBy("user_id").agg(F.count(F.lit(1)).alias("follows"), F.sum("back").cast("bigint").alias("followed_back"))
    return per_user.withColumn("reciprocity", F.col("followed_back").cast("double") / F.col("follows").cast("double"))


def session_funnel_by_hour(sessions: DataFrame) -> DataFrame:
    """Per UTC hour of session start: sessions and the shares that ended within 5, 15 and 60 minutes.

    ``sessions`` are :func:`socialake.operators.sessions.session_pairs` rows; a session ends
    within N minutes when its duration is between 0 and N minutes inclusive (an end stamped
    before the start counts for none).
    """
    micros = (F.col("duration").cast("decimal(24,6)") * F.lit(1_000_000)).cast("bigint")

    def within(minutes: int):
        return F.count_if((micros >= 0) & (micros <= F.lit(minutes * 60_000_000))).alias(f"_w{minutes}")

    per_hour = sessions.groupBy(utc_hour("session_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), within(5), within(15), within(60)
    )
    total = F.col("sessions").cast("double")
    return per_hour.select(
        "hour", "sessions",
        (F.col("_w5") / total).alias("within_5m"), (F.col("_w15") / total).alias("within_15m"), (F.col("_w60") / total).alias("within_60m"),
    )


def purchase_repeat_rate(users: DataFrame, purchases: DataFrame, days: int = 30) -> DataFrame:
    """Per signup week: buyers, buyers who bought again within ``days`` days of their first purchase, and the rate.

    ``purchases`` are cleaned. Each buyer's first purchase time is a partial aggregate;
    purchases in (first, first + days] are the difference of two "at or before" counts
    from bucketed range totals, so a heavy buyer's history is never sorted in one task.
    Accounts without a creation time form their own (null) cohort.
    """
    timed = purchases.where(F.col("user_id").isNotNull() & F.col("purchase_time").isNotNull()).select("user_id", "purchase_time")
    first = timed.groupBy("user_id").agg(F.min("purchase_time").alias("first_at"))
    tick = F.expr("INTERVAL '0.000001' SECOND")
    window = F.expr(f"INTERVAL {days} DAYS")
    at_first = first.select("user_id", (F.col("first_at") + tick).alias("t"))
    at_end = first.select("user_id", (F.col("first_at") + window + tick).alias("t"))
    upto_first = range_totals(at_first, timed, ["user_id"], "t", "purchase_time", {"n": F.lit(1)}, direction=BEFORE_EXCLUSIVE)
    upto_end = range_totals(at_end, timed, ["user_id"], "t", "purchase_time", {"n": F.lit(1)}, direction=BEFORE_EXCLUSIVE)
    repeats = (
        first.withColumn("t", F.col("first_at") + tick).join(upto_first.withColumnRenamed("n", "n_first"), ["user_id", "t"], "left")
        .drop("t").withColumn("t", F.col("first_at") + window + tick).join(upto_end.withColumnRenamed("n", "n_end"), ["user_id", "t"], "left")
        .select("user_id", ((F.coalesce("n_end", F.lit(0)) - F.coalesce("n_first", F.lit(0))) > 0).cast("int").alias("repeat"))
    )
    cohorts = users.select(entity_uuid("user", "id").alias("user_id"), week_start(utc_date("created_at")).alias("cohort_week"))
    per_week = cohorts.join(repeats, "user_id").groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("repeat").cast("bigint").alias("repeat_buyers")
    )
    return per_week.withColumn("repeat_rate", F.col("repeat_buyers").cast("double") / F.col("buyers").cast("double"))


def churned_users(users: DataFrame, events: DataFrame, first_start, split, end) -> DataFrame:
    """Accounts with session events in [first_start, split) and none in [split, end), with their last session date.

    One aggregation per user (partial counts before the shuffle), then a join of the
    churned user ids to the accounts.
    """
    t = F.col("event_time")
    a, b, c = utc_timestamp(first_start), utc_timestamp(split), utc_timestamp(end)
    per_user = events.where(F.col("user_id").isNotNull() & (t >= a) & (t < c)).groupBy("user_id").agg(
        F.count_if((t >= a) & (t < b)).alias("_before"),
        F.count_if((t >= b) & (t < c)).alias("_after"),
        F.max(F.when((t >= a) & (t < b), t)).alias("_last"),
    )
    gone = per_user.where((F.col("_before") > 0) & (F.col("_after") == 0)).select("user_id", utc_date("_last").alias("last_session_date"))
    keyed = users.select("id", "email", entity_uuid("user", "id").alias("user_id"))
    return keyed.join(gone, "user_id").select("id", "email", "last_session_date")


def campaign_lift(notifications: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per content: next-day session minutes of users who clicked, of those who only saw it, and the difference.

    A user whom a content reached on a day counts once for it, as clicked if any of its rows is.
    ``notifications`` are cleaned; ``sessions`` are those of :func:`session_pairs`.
    """
    reached = notifications.where("state IN ('CLICKED', 'SEEN') AND notification_time IS NOT NULL").groupBy(
        "content", "user_id", F.date_add(utc_date("notification_time"), 1).alias("session_date")
    ).agg(F.max(F.col("state") == "CLICKED").alias("_clicked"))
    micros = F.sum(F.unix_micros("session_end") - F.unix_micros("session_start"))
    spent = sessions.groupBy("user_id", "session_date").agg(micros.alias("_micros"))
    timed = reached.join(spent, ["user_id", "session_date"], "left").withColumn("_micros", F.coalesce("_micros", F.lit(0)))

    def minutes(kind):
        return F.sum(F.when(kind, F.col("_micros"))) / F.count_if(kind) / F.lit(60_000_000.0)

    clicked = F.col("_clicked")
    return timed.groupBy("content").agg(
        F.count_if(clicked).alias("clicked"), F.count_if(~clicked).alias("seen"),
        minutes(clicked).alias("clicked_minutes"), minutes(~clicked).alias("seen_minutes"),
    ).withColumn("lift_minutes", F.col("clicked_minutes") - F.col("seen_minutes"))
