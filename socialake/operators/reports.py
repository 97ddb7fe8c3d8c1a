"""Reports over the gold tables and the raw event tables.

Orderings append the grouping key so that top-k results are deterministic;
``orderBy(...).limit(k)`` plans as a single TakeOrderedAndProject, which keeps only k rows
per partition before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialake.functions.ids import entity_uuid
from socialake.functions.numeric import exact_round_ratio, money
from socialake.functions.time import interval_micros, utc_date, utc_hour, week_start

MICROS_PER_MINUTE = 60_000_000


def avg_time_by_day(impact: DataFrame, k: int = 10) -> DataFrame:
    """Per notif_date: mean time after notifications in minutes (2 places); the latest k dates."""
    per_day = impact.groupBy("notif_date").agg(
        F.sum(interval_micros("time_spend_after_success")).alias("_micros"), F.count(F.lit(1)).alias("_n")
    )
    return per_day.select(
        "notif_date",
        exact_round_ratio(F.col("_micros"), F.col("_n") * F.lit(MICROS_PER_MINUTE)).alias("avg_time_spent_minutes"),
    ).orderBy(F.col("notif_date").desc()).limit(k)


def top_content(impact: DataFrame, k: int = 10) -> DataFrame:
    """Per content: gold rows and mean minutes after them; the k contents with the highest mean."""
    per_content = impact.groupBy("content_notif").agg(
        F.count(F.lit(1)).alias("nb_notifs"), F.sum(interval_micros("time_spend_after_success")).alias("_micros")
    )
    scored = per_content.select(
        "content_notif",
        "nb_notifs",
        exact_round_ratio(F.col("_micros"), F.col("nb_notifs") * F.lit(MICROS_PER_MINUTE)).alias("avg_time_minutes"),
    )
    return scored.orderBy(F.col("avg_time_minutes").desc(), F.col("content_notif").asc_nulls_last()).limit(k)


def success_rate_by_day(impact: DataFrame, k: int = 10) -> DataFrame:
    """Per notif_date: successful rows, all rows and the success rate in percent; the k best days."""
    per_day = impact.groupBy("notif_date").agg(
        F.count_if(F.col("is_success")).alias("seen"), F.count(F.lit(1)).alias("total")
    )
    rated = per_day.select(
        "notif_date", "seen", "total", exact_round_ratio(F.col("seen") * F.lit(100), F.col("total")).alias("success_rate")
    )
    return rated.orderBy(F.col("success_rate").desc(), F.col("notif_date").asc()).limit(k)


def top_spenders(activity: DataFrame, k: int = 20) -> DataFrame:
    """Per user: total spend, active days (all activity rows) and mean daily spend; the k biggest spenders."""
    scale = 10 ** 9
    per_user = activity.groupBy("user_id").agg(
        F.sum(money("total_money_spend")).alias("_total"), F.count(F.lit(1)).alias("active_days")
    )
    scored = per_user.select(
        "user_id",
        F.col("_total"),
        F.col("_total").cast("double").alias("total_spent"),
        "active_days",
        exact_round_ratio(
            (F.col("_total") * F.lit(scale)).cast("decimal(38,0)"), F.col("active_days") * F.lit(scale)
        ).alias("avg_spent_per_day"),
    )
    top = scored.orderBy(F.col("_total").desc(), F.col("user_id").asc()).limit(k)
    return top.select("user_id", "total_spent", "active_days", "avg_spent_per_day")


def activity_since(activity: DataFrame, start) -> DataFrame:
    """Activity rows dated on or after ``start``, most messages first, then by user and date."""
    start_date = F.to_date(F.lit(str(start)))
    return activity.where(F.col("date") >= start_date).orderBy(
        F.col("total_message_send_this_day").desc(), F.col("user_id").asc(), F.col("date").asc()
    )


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows, ordered by ``order_by`` when given."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc() for c in order_by])
    return df.limit(n)


def daily_engagement_summary(activity: DataFrame) -> DataFrame:
    """Platform-wide totals per date over the daily activity table."""
    return activity.groupBy("date").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("total_nbr_connexion") > 0).alias("session_users"),
        F.sum(F.col("total_nbr_connexion").cast("bigint")).alias("sessions"),
        F.sum(F.col("total_message_send_this_day").cast("bigint")).alias("messages"),
        F.sum(money("total_money_spend")).cast("double").alias("spend"),
    )


def notification_funnel(notifications: DataFrame) -> DataFrame:
    """Per content: distinct notifications, and those seen, clicked and deleted in any version.

    Flags are first reduced per (content, notification_id), so each count is a plain sum
    and no multi-column distinct expansion is needed.
    """
    per_id = notifications.where(F.col("content").isNotNull() & F.col("notification_id").isNotNull()).groupBy(
        "content", "notification_id"
    ).agg(
        F.max(F.col("state").isin("SEEN", "CLICKED").cast("int")).alias("_seen"),
        F.max((F.col("state") == "CLICKED").cast("int")).alias("_clicked"),
        F.max((F.col("state") == "DELETED").cast("int")).alias("_deleted"),
    )
    per_content = per_id.groupBy("content").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.sum(F.coalesce("_seen", F.lit(0))).cast("bigint").alias("seen"),
        F.sum(F.coalesce("_clicked", F.lit(0))).cast("bigint").alias("clicked"),
        F.sum(F.coalesce("_deleted", F.lit(0))).cast("bigint").alias("deleted"),
    )
    return per_content.withColumn("click_rate", F.col("clicked").cast("double") / F.col("notifications").cast("double"))


def spend_by_currency_day(purchases: DataFrame) -> DataFrame:
    """Revenue per (UTC date, normalized currency) from cleaned purchases, each purchase once."""
    timed = purchases.where(F.col("purchase_time").isNotNull())
    once = timed.dropDuplicates(["purchase_id"])
    amount = F.col("amount").cast("decimal(20,2)")
    grouped = once.groupBy(utc_date("purchase_time").alias("date"), F.upper(F.trim("currency")).alias("currency")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.when(amount > 0, amount)).alias("_gross"),
        F.sum(F.when(amount < 0, amount)).alias("_refunds"),
    )
    gross = F.coalesce(F.col("_gross"), F.lit(0)).cast("decimal(20,2)")
    refunds = F.coalesce(F.col("_refunds"), F.lit(0)).cast("decimal(20,2)")
    return grouped.select(
        "date", "currency", "purchases", gross.alias("gross"), refunds.alias("refunds"), (gross + refunds).cast("decimal(20,2)").alias("net")
    )


def group_activity_report(groups: DataFrame, bridge: DataFrame, messages: DataFrame, activities: DataFrame) -> DataFrame:
    """Per group: distinct members, distinct messages, distinct senders and planned activities."""
    members = bridge.where(F.col("groups_id").isNotNull() & F.col("users_id").isNotNull()).groupBy(
        F.col("groups_id").alias("id")
    ).agg(F.count_distinct("users_id").alias("members"))
    per_message = messages.where(F.col("group_id").isNotNull() & F.col("message_id").isNotNull()).select(
        "group_id", "message_id", "user_id"
    ).distinct()
    msg = per_message.groupBy(F.col("group_id").alias("_gid")).agg(
        F.count_distinct("message_id").alias("messages"), F.count_distinct("user_id").alias("senders")
    )
    acts = activities.where(F.col("group_id").isNotNull()).groupBy(F.col("group_id").alias("id")).agg(
        F.count(F.lit(1)).alias("activities")
    )
    base = groups.select("id", "name", entity_uuid("group", "id").alias("_gid"))
    joined = base.join(members, "id", "left").join(msg, "_gid", "left").join(acts, "id", "left")
    return joined.select(
        F.col("id").alias("group_id"),
        "name",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("senders", F.lit(0)).cast("bigint").alias("senders"),
        F.coalesce("activities", F.lit(0)).cast("bigint").alias("activities"),
    )


def user_retention_cohorts(users: DataFrame, events: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Weekly cohorts of accounts created in [first_day, last_day] and their active accounts per later week."""
    created = utc_date("created_at")
    cohort = users.where(
        F.col("id").isNotNull() & (created >= F.to_date(F.lit(first_day))) & (created <= F.to_date(F.lit(last_day)))
    ).select("id", week_start(created).alias("cohort_week"), entity_uuid("user", "id").alias("_uid"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        F.col("user_id").alias("_uid"), week_start(utc_date("event_time")).alias("_week")
    ).distinct()
    active = cohort.join(weeks, "_uid").select(
        "cohort_week", "id", (F.datediff("_week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count_distinct("id").alias("active_users"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active_users")


def inactive_users(users: DataFrame, *event_tables: DataFrame) -> DataFrame:
    """Accounts whose user UUID appears in none of the event tables."""
    seen = None
    for t in event_tables:
        ids = t.where(F.col("user_id").isNotNull()).select("user_id")
        seen = ids if seen is None else seen.unionByName(ids)
    seen = seen.distinct()
    keyed = users.select("id", "email", "created_at", entity_uuid("user", "id").alias("user_id"))
    return keyed.join(seen, "user_id", "left_anti").select("id", "email", "created_at")


def hourly_activity_profile(spark: SparkSession, sessions: DataFrame, messages: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per UTC hour 0-23: session starts, messages and purchases (all rows with a time)."""
    s = sessions.where((F.col("event_type") == "START") & F.col("event_time").isNotNull()).select(
        utc_hour("event_time").alias("hour"), F.lit(1).alias("s"), F.lit(0).alias("m"), F.lit(0).alias("p")
    )
    m = messages.where(F.col("created_at").isNotNull()).select(
        utc_hour("created_at").alias("hour"), F.lit(0).alias("s"), F.lit(1).alias("m"), F.lit(0).alias("p")
    )
    p = purchases.where(F.col("purchase_time").isNotNull()).select(
        utc_hour("purchase_time").alias("hour"), F.lit(0).alias("s"), F.lit(0).alias("m"), F.lit(1).alias("p")
    )
    counts = s.unionByName(m).unionByName(p).groupBy("hour").agg(
        F.sum("s").cast("bigint").alias("session_starts"),
        F.sum("m").cast("bigint").alias("messages"),
        F.sum("p").cast("bigint").alias("purchases"),
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(counts), "hour", "left").select(
        "hour",
        F.coalesce("session_starts", F.lit(0)).cast("bigint").alias("session_starts"),
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named frame."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
