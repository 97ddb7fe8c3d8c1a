"""Read-only jobs over a dataset folder: cleaning, sessions, gold tables and reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialake.operators import activity as act
from socialake.operators import cleaning as cl
from socialake.operators import concurrency as cc
from socialake.operators import notifications as nt
from socialake.operators import reports as rp
from socialake.operators import revenue as rv
from socialake.operators import sessions as ss
from socialake.operators.incremental import within_days
from socialake.plans import defaults
from socialake.plans.parallel import each
from socialake.session import lake_root_for
from socialake.sources.lake import write_layer
from socialake.sources.tables import read_table


def _clean(spark: SparkSession, root: str, table: str, as_of=defaults.AS_OF) -> DataFrame:
    return cl.clean_table(table, read_table(spark, root, table), as_of)


# ------------------------------------------------------------------ cleaning

def clean_users(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Accounts with an email, one per exact email (lowest id), created at or before ``as_of``."""
    return _clean(spark, root, "app_users", as_of)


def clean_groups(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Groups with a name, one per exact name (lowest id), created at or before ``as_of``."""
    return _clean(spark, root, "user_groups", as_of)


def clean_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Membership pairs with both ids, as decimal text; repeated pairs stay."""
    return _clean(spark, root, "groups_users_user")


def clean_activities(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Activities with a title and a schedule no later than ``as_of``."""
    return _clean(spark, root, "activities", as_of)


def clean_notification_states(spark: SparkSession, root: str) -> DataFrame:
    """Read receipts with a user and a status, any status value."""
    return _clean(spark, root, "notification_states")


def clean_group_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages with keys, author and content that is not only white space."""
    return _clean(spark, root, "group_messages")


def clean_user_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Notifications with keys, content and a SEEN, DELETED or CLICKED state."""
    return _clean(spark, root, "user_notifications")


def clean_user_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with user, id, product type and a real amount."""
    return _clean(spark, root, "user_purchases")


def clean_session_events(spark: SparkSession, root: str) -> DataFrame:
    """Session events with user, session and an exact START or END type."""
    return _clean(spark, root, "user_session_events")


def clean_users_minimal(spark: SparkSession, root: str) -> DataFrame:
    """Every account that has an email (the demo's cleaning)."""
    return cl.clean_users_minimal(read_table(spark, root, "app_users"))


def cleaning_rejections(spark: SparkSession, root: str, as_of=defaults.AS_OF, ds=defaults.RUN_DAY) -> DataFrame:
    """Rows removed by each cleaning, by first rule; the removed rows go to ``quarantine/<table>/ds=<day>``."""
    lake = lake_root_for(spark, root)

    def quarantine(table: str) -> str:
        annotated = cl.annotate_rejections(table, read_table(spark, root, table), as_of)
        removed = annotated.where(F.col("reason").isNotNull()).withColumn("table_name", F.lit(table))
        return write_layer(removed, lake, "quarantine", table, ds)

    paths = each(quarantine, list(cl.CLEANERS))
    counts = [
        spark.read.parquet(path).groupBy("reason").agg(F.count(F.lit(1)).alias("rows_removed"))
        .select(F.lit(table).alias("table_name"), "reason", "rows_removed")
        for table, path in zip(cl.CLEANERS, paths)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ------------------------------------------------------------------ sessions and activity

def session_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Sessions rebuilt from cleaned START and END events: owner, bounds, duration, start date."""
    return ss.session_pairs(clean_session_events(spark, root))


def daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per user and UTC day: distinct sessions and the first-to-last event span."""
    return ss.daily_sessions(clean_session_events(spark, root))


def daily_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per user and UTC day: cleaned messages sent."""
    return act.daily_messages(clean_group_messages(spark, root))


def daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per user and UTC day: summed purchase amounts."""
    return act.daily_spend(clean_user_purchases(spark, root))


def activity_frame(spark: SparkSession, root: str) -> DataFrame:
    """The daily activity table over whole cleaned inputs, as a lazy plan."""
    return act.user_activity_per_day(
        clean_session_events(spark, root), clean_group_messages(spark, root), clean_user_purchases(spark, root)
    )


def user_activity_per_day(spark: SparkSession, root: str, ds=defaults.RUN_DAY) -> DataFrame:
    """Gold daily activity, written under ``gold/global_user_activity_per_day/ds=<day>`` and read back."""
    lake = lake_root_for(spark, root)
    path = write_layer(activity_frame(spark, root), lake, "gold", "global_user_activity_per_day", ds)
    return spark.read.parquet(path)


def notifications_with_success(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned notifications with read receipts attached and a success flag."""
    return nt.notifications_with_success(clean_user_notifications(spark, root), clean_notification_states(spark, root))


def sessions_after_notification(spark: SparkSession, root: str) -> DataFrame:
    """Each notification row with its user's later same-day sessions and their total time."""
    return nt.sessions_after_notification(notifications_with_success(spark, root), session_pairs(spark, root))


def impact_frame(spark: SparkSession, root: str, only_successful: bool = False) -> DataFrame:
    """The notification impact table over whole cleaned inputs, as a lazy plan."""
    return nt.notif_impact_per_day(sessions_after_notification(spark, root), only_successful=only_successful)


def notif_impact_per_day(spark: SparkSession, root: str, ds=defaults.RUN_DAY) -> DataFrame:
    """Gold notification impact, written under ``gold/global_notif_impact_per_day/ds=<day>`` and read back."""
    lake = lake_root_for(spark, root)
    path = write_layer(impact_frame(spark, root), lake, "gold", "global_notif_impact_per_day", ds)
    return spark.read.parquet(path)


def notif_impact_successful_only(spark: SparkSession, root: str) -> DataFrame:
    """Notification impact in which only successful groups keep their session time."""
    return impact_frame(spark, root, only_successful=True)


# ------------------------------------------------------------------ revenue and capacity

def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with the successful notification that preceded it that day."""
    return rv.purchase_attribution(clean_user_purchases(spark, root), notifications_with_success(spark, root))


def revenue_in_euros(spark: SparkSession, root: str) -> DataFrame:
    """Daily purchase revenue with every currency converted at its day's rate."""
    return rv.revenue_in_euros(clean_user_purchases(spark, root), read_table(spark, root, "exchange_rates"))


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The most sessions open at once on each day, and when."""
    return cc.peak_concurrent_sessions(session_pairs(spark, root))


# ------------------------------------------------------------------ reports

def avg_time_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean minutes of session time after notifications, for the 10 latest days."""
    return rp.avg_time_by_day(impact_frame(spark, root))


def top_content(spark: SparkSession, root: str) -> DataFrame:
    """The 10 notification contents followed by the most session time on average."""
    return rp.top_content(impact_frame(spark, root))


def success_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Notification success rate per day, for the 10 best days."""
    return rp.success_rate_by_day(impact_frame(spark, root))


def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    """The 20 users who spent most, with active days and mean daily spend."""
    return rp.top_spenders(activity_frame(spark, root))


def activity_since(spark: SparkSession, root: str, start=defaults.ACTIVITY_START) -> DataFrame:
    """Daily activity rows from ``start`` on, most messages first."""
    inputs = clean_session_events(spark, root), clean_group_messages(spark, root), clean_user_purchases(spark, root)
    return rp.activity_since(act.user_activity_per_day(*within_days(*inputs, date.fromisoformat(str(start)))), start)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 10 daily activity rows by user and date."""
    return rp.preview(activity_frame(spark, root), 10, ["user_id", "date"])


def daily_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Platform-wide users, sessions, messages and spend per day."""
    return rp.daily_engagement_summary(activity_frame(spark, root))


def notification_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per content: notifications sent, seen, clicked and deleted, and the click rate."""
    return rp.notification_funnel(read_table(spark, root, "user_notifications"))


def spend_by_currency_day(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per UTC day and normalized currency, each purchase once, refunds apart."""
    return rp.spend_by_currency_day(clean_user_purchases(spark, root))


def group_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per group: members, messages, distinct senders and planned activities."""
    return rp.group_activity_report(
        read_table(spark, root, "user_groups"),
        read_table(spark, root, "groups_users_user"),
        read_table(spark, root, "group_messages"),
        read_table(spark, root, "activities"),
    )


def user_retention_cohorts(
    spark: SparkSession, root: str, first_day=defaults.COHORT_FIRST_DAY, last_day=defaults.COHORT_LAST_DAY
) -> DataFrame:
    """Weekly signup cohorts and their active accounts in each later week."""
    return rp.user_retention_cohorts(
        read_table(spark, root, "app_users"), read_table(spark, root, "user_session_events"), first_day, last_day
    )


def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that appear in no session, message or purchase."""
    return rp.inactive_users(
        read_table(spark, root, "app_users"),
        read_table(spark, root, "user_session_events"),
        read_table(spark, root, "group_messages"),
        read_table(spark, root, "user_purchases"),
    )


def hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Session starts, messages and purchases per UTC hour of day."""
    return rp.hourly_activity_profile(
        spark,
        read_table(spark, root, "user_session_events"),
        read_table(spark, root, "group_messages"),
        read_table(spark, root, "user_purchases"),
    )


def notification_state_uuids(spark: SparkSession, root: str) -> DataFrame:
    """Read receipts with integer ids mapped to the event tables' UUIDs."""
    return nt.state_uuids(read_table(spark, root, "notification_states"))


def stickiness(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users over trailing 30-day active users, from session events."""
    from socialake.operators.engagement import stickiness as measure

    return measure(read_table(spark, root, "user_session_events"))


def notification_fatigue(spark: SparkSession, root: str) -> DataFrame:
    """Click rate by the number of notifications the user got in the previous 24 hours."""
    from socialake.operators.engagement import notification_fatigue as measure

    return measure(read_table(spark, root, "user_notifications"))


def group_message_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Each group's busiest UTC hour and its message count."""
    from socialake.operators.engagement import group_message_peaks as measure

    return measure(read_table(spark, root, "group_messages"))


def session_funnel_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC start hour: sessions and the shares that ended within 5, 15 and 60 minutes."""
    from socialake.operators.engagement import session_funnel_by_hour as measure

    return measure(session_pairs(spark, root))


def purchase_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per signup week: buyers, those who bought again within 30 days of their first purchase, and the rate."""
    from socialake.operators.engagement import purchase_repeat_rate as measure

    return measure(read_table(spark, root, "app_users"), clean_user_purchases(spark, root))


def churned_users(
    spark: SparkSession, root: str, first_start: str = "2024-03-01", split: str = "2024-04-01", end: str = "2024-05-01"
) -> DataFrame:
    """Accounts active in the first part of the period and not in the second, with their last session date."""
    from socialake.operators.engagement import churned_users as measure

    return measure(read_table(spark, root, "app_users"), read_table(spark, root, "user_session_events"), first_start, split, end)


def campaign_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per notification content: how much longer those who clicked stay the next day than those who only saw it."""
    from socialake.operators.engagement import campaign_lift as measure

    return measure(clean_user_notifications(spark, root), session_pairs(spark, root))
