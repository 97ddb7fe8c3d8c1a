"""A hand-computed day of made-up activity (not real users or messages), small enough to check every gold and report value by hand."""

import datetime as dt
import uuid

from socialake import schemas

NS = uuid.UUID("f47ac10b-58cc-4372-a567-0e02b2c3d479")
UTC = dt.timezone.utc


def U(n):
    return str(uuid.uuid5(NS, f"user-{n}"))


def N(n):
    return str(uuid.uuid5(NS, f"notification-{n}"))


def at(hh, mm, next_day=False):
    day = 16 if next_day else 15
    return dt.datetime(2024, 1, day, hh, mm, tzinfo=UTC)


def frames(spark):
    sessions = spark.createDataFrame(
        [
            (U(1), at(9, 0), "s1", "START"),
            (U(1), at(9, 30), "s1", "END"),
            (U(1), at(11, 0), "s2", "START"),
            (U(1), at(11, 5), "s2", "PING"),
            (U(1), at(11, 10), "s2", "END"),
            (U(1), at(12, 0), "s3", "START"),
            (U(2), at(23, 50), "s4", "START"),
            (U(2), at(0, 20, True), "s4", "END"),
        ],
        schemas.USER_SESSION_EVENTS,
    )
    messages = spark.createDataFrame(
        [
            ("g1", at(10, 0), "m1", U(1), "hi"),
            ("g1", at(10, 1), "m2", U(1), " \t"),
            ("g1", at(10, 2), "m3", U(3), "yo"),
        ],
        schemas.GROUP_MESSAGES,
    )
    purchases = spark.createDataFrame(
        [
            (U(1), at(10, 0), "p1", "coins", 10.5, "EUR"),
            (U(1), at(10, 5), "p2", "coins", -2.0, "EUR"),
            (U(2), at(10, 0), "p3", "coins", None, "EUR"),
            (U(3), at(8, 0, True), "p4", "coins", 5.0, "EUR"),
        ],
        schemas.USER_PURCHASES,
    )
    notifications = spark.createDataFrame(
        [
            (U(1), at(9, 0), N(1), "promo", "SEEN", at(9, 1)),
            (U(1), at(10, 0), N(2), "promo", "CLICKED", at(10, 1)),
            (U(1), at(10, 30), N(3), "news", "SEEN", at(10, 31)),
            (U(2), at(23, 0), N(4), "promo", "CLICKED", at(23, 1)),
            (U(2), at(23, 55), N(5), "news", "DELETED", at(23, 56)),
            (U(2), at(8, 0), N(6), "news", "SENT", at(8, 1)),
        ],
        schemas.USER_NOTIFICATIONS,
    )
    states = spark.createDataFrame(
        [(1, 1, 1, "READ", at(9, 5)), (2, 1, 3, "unread", at(10, 35)), (3, 2, 5, None, at(23, 59))],
        schemas.NOTIFICATION_STATES,
    )
    return sessions, messages, purchases, notifications, states
