"""Typed schemas of the raw tables and of the published gold tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DayTimeIntervalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


APP_USERS = _schema(
    ("id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("password", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

USER_GROUPS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

GROUPS_USERS_USER = _schema(("groups_id", LongType()), ("users_id", LongType()))

ACTIVITIES = _schema(
    ("id", LongType()),
    ("group_id", LongType()),
    ("user_id", LongType()),
    ("activity_type", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("location", StringType()),
    ("scheduled_at", TimestampType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
)

NOTIFICATION_STATES = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("notification_id", LongType()),
    ("status", StringType()),
    ("updated_at", TimestampType()),
)

USER_NOTIFICATIONS = _schema(
    ("user_id", StringType()),
    ("notification_time", TimestampType()),
    ("notification_id", StringType()),
    ("content", StringType()),
    ("state", StringType()),
    ("modified_at", TimestampType()),
)

GROUP_MESSAGES = _schema(
    ("group_id", StringType()),
    ("created_at", TimestampType()),
    ("message_id", StringType()),
    ("user_id", StringType()),
    ("content", StringType()),
)

USER_PURCHASES = _schema(
    ("user_id", StringType()),
    ("purchase_time", TimestampType()),
    ("purchase_id", StringType()),
    ("product_type", StringType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
)

USER_SESSION_EVENTS = _schema(
    ("user_id", StringType()),
    ("event_time", TimestampType()),
    ("session_id", StringType()),
    ("event_type", StringType()),
)

RELATIONSHIPS = _schema(
    ("from_user_id", LongType()),
    ("to_user_id", LongType()),
    ("relationship_type", StringType()),
    ("created_at", TimestampType()),
)

CACHE_OPS = _schema(
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("op", StringType()),
    ("key", StringType()),
    ("value", StringType()),
    ("ttl_seconds", LongType()),
)

FILE_UPLOADS = _schema(
    ("name", StringType()),
    ("content", BinaryType()),
    ("modified_at", TimestampType()),
)

# Raw tables by name, in the order reports list them.
RAW_TABLES = {
    "app_users": APP_USERS,
    "user_groups": USER_GROUPS,
    "groups_users_user": GROUPS_USERS_USER,
    "activities": ACTIVITIES,
    "notification_states": NOTIFICATION_STATES,
    "user_notifications": USER_NOTIFICATIONS,
    "group_messages": GROUP_MESSAGES,
    "user_purchases": USER_PURCHASES,
    "user_session_events": USER_SESSION_EVENTS,
    "relationships": RELATIONSHIPS,
    "cache_ops": CACHE_OPS,
    "file_uploads": FILE_UPLOADS,
}

RELATIONAL_TABLES = ("app_users", "user_groups", "groups_users_user", "activities", "notification_states")
EVENT_TABLES = ("user_notifications", "group_messages", "user_purchases", "user_session_events")

INTERVAL = DayTimeIntervalType(DayTimeIntervalType.DAY, DayTimeIntervalType.SECOND)

GOLD_USER_ACTIVITY = _schema(
    ("user_id", StringType()),
    ("date", DateType()),
    ("total_nbr_connexion", IntegerType()),
    ("total_spend_time", INTERVAL),
    ("total_message_send_this_day", IntegerType()),
    ("total_money_spend", DoubleType()),
)

GOLD_NOTIF_IMPACT = _schema(
    ("user_id", StringType()),
    ("content_notif", StringType()),
    ("notif_date", DateType()),
    ("is_success", BooleanType()),
    ("time_spend_after_success", INTERVAL),
)

# Warehouse names of the two gold tables; in the lake they are stored as global_*.
GOLD_TABLES = {
    "gold_user_activity_per_day": ("global_user_activity_per_day", GOLD_USER_ACTIVITY, "date"),
    "gold_notif_impact_per_day": ("global_notif_impact_per_day", GOLD_NOTIF_IMPACT, "notif_date"),
}
