"""Engagement measures on small made-up rows."""

import datetime as dt
import uuid

from socialake import schemas
from socialake.operators import engagement as eg

T0 = dt.datetime(2024, 3, 10, 9, 0, tzinfo=dt.timezone.utc)
NS = uuid.UUID("f47ac10b-58cc-4372-a567-0e02b2c3d479")


def U(n):
    return str(uuid.uuid5(NS, f"user-{n}"))


def test_follow_reciprocity(spark):
    rows = [(1, 2, "FOLLOW", T0), (2, 1, "FOLLOW", T0), (1, 3, "FOLLOW", T0), (1, 3, "FOLLOW", T0), (3, 3, "FOLLOW", T0), (4, 1, "FRIEND", T0)]
    got = {r.user_id: (r.follows, r.followed_back, r.reciprocity) for r in eg.follow_reciprocity(spark.createDataFrame(rows, schemas.RELATIONSHIPS)).collect()}
    assert got == {1: (2, 1, 0.5), 2: (1, 1, 1.0)}


def test_churned_users_and_repeat_buyers(spark):
    users = spark.createDataFrame([(i, "F", "L", f"u{i}@x.org", "p", T0, None) for i in (1, 2, 3)], schemas.APP_USERS)
    events = spark.createDataFrame(
        [(U(1), T0, "s1", "START"), (U(2), T0, "s2", "START"), (U(2), T0 + dt.timedelta(days=30), "s3", "START"), (U(3), None, "s4", "START")],
        schemas.USER_SESSION_EVENTS,
    )
    churned = [(r.id, r.last_session_date) for r in eg.churned_users(users, events, "2024-03-01", "2024-04-01", "2024-05-01").collect()]
    assert churned == [(1, dt.date(2024, 3, 10))]
    purchases = spark.createDataFrame(
        [
            (U(1), T0, "p1", "coins", 1.0, "EUR"),
            (U(1), T0 + dt.timedelta(days=30), "p2", "coins", 1.0, "EUR"),
            (U(2), T0, "p3", "coins", 1.0, "EUR"),
            (U(2), T0 + dt.timedelta(days=30, seconds=1), "p4", "coins", 1.0, "EUR"),
        ],
        schemas.USER_PURCHASES,
    )
    got = [(r.buyers, r.repeat_buyers, r.repeat_rate) for r in eg.purchase_repeat_rate(users, purchases).collect()]
    assert got == [(2, 1, 0.5)]
