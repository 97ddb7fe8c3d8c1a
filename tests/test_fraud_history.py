"""Fraud patterns and the account change history on small made-up rows."""

import datetime as dt
import uuid

from socialake import schemas
from socialake.operators import fraud as fr
from socialake.operators import history as hi

T0 = dt.datetime(2024, 4, 1, 12, 0, tzinfo=dt.timezone.utc)
NS = uuid.UUID("f47ac10b-58cc-4372-a567-0e02b2c3d479")


def U(n):
    return str(uuid.uuid5(NS, f"user-{n}"))


def test_each_pattern_is_flagged(spark):
    # Made-up accounts and activity built to trigger one pattern each.
    users = spark.createDataFrame(
        [(i, "F", "L", f"u{i}@x.org" if i != 7 else " U6@X.org", "p", T0, None) for i in range(1, 9)], schemas.APP_USERS
    )
    edges = [(1, 100 + k, "FOLLOW", T0 + dt.timedelta(minutes=k)) for k in range(25)]
    edges += [(200 + k, 2, "BLOCKED", T0) for k in range(6)]
    edges += [(3, 3, "FRIEND", T0)]
    purchases = [(U(4), T0 + dt.timedelta(minutes=k), f"p4{k}", "coins", 1.0, "EUR") for k in range(5)]
    purchases += [(U(5), T0 + dt.timedelta(days=k), f"p5{k}", "coins", -10.0, "EUR") for k in range(3)]
    purchases += [(U(5), T0, "p5x", "coins", 15.0, "EUR"), (U(8), T0, "p8", "coins", 99999.99, "USD")]
    got = {
        r.id: list(r.patterns)
        for r in fr.fraud_pattern_accounts(
            users, spark.createDataFrame(edges, schemas.RELATIONSHIPS), spark.createDataFrame(purchases, schemas.USER_PURCHASES)
        ).collect()
    }
    assert got == {
        1: ["follow_burst"],
        2: ["blocked_by_many"],
        3: ["self_relationship"],
        4: ["rapid_purchases"],
        5: ["refund_heavy"],
        6: ["shared_mailbox"],
        7: ["shared_mailbox"],
        8: ["outlier_purchase"],
    }


def test_change_history_versions(spark):
    later = T0 + dt.timedelta(days=3)
    users = spark.createDataFrame(
        [(1, "A", "B", "a@x.org", "p", T0, later), (2, "C", "D", "c@x.org", "p", T0, None), (3, "E", "F", None, None, None, later)],
        schemas.APP_USERS,
    )
    rows = sorted((r.id, r.version, r.op, r.is_current) for r in hi.users_change_history(users).collect())
    assert rows == [(1, 1, "insert", False), (1, 2, "update", True), (2, 1, "insert", True), (3, 1, "insert", False), (3, 2, "update", True)]
