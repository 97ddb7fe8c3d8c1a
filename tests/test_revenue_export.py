"""Hand-worked revenue, session peaks, two-hop joins over hubs, and the layout of the data export."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from socialake.functions.ids import entity_uuid
from socialake.operators import concurrency, graph, revenue
from socialake.plans import operations

T0 = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)


def test_revenue_takes_the_latest_earlier_rate_and_counts_the_rest_apart(spark):
    day = T0.date()
    bought = [("a", 1.005, " usd "), ("a", 1.005, " usd "), ("b", 2.0, "EUR"), ("c", -3.0, "USD"), ("d", 5.0, None), ("e", 7.0, "SEK"), ("f", 0.0, "GBP")]
    purchases = spark.createDataFrame([(i, a, c, T0) for i, a, c in bought], "purchase_id string, amount double, currency string, purchase_time timestamp")
    feed = [
        (1, "USD", day - dt.timedelta(3), 0.4, T0), (2, "usd", day - dt.timedelta(3), 1.0, T0), (3, "USD", day, None, T0), (4, "USD", day - dt.timedelta(1), -1.0, T0),
        (5, "USD", day + dt.timedelta(1), 9.0, T0), (6, "SEK", day + dt.timedelta(1), 0.1, T0), (7, "GBP", day, 1.2, T0), (8, "EUR", day, 2.0, T0),
    ]
    rates = spark.createDataFrame(feed, "id long, currency string, date date, rate double, published_at timestamp")
    [row] = revenue.revenue_in_euros(purchases, rates).collect()
    # 1.005 + 2.00 = 3.005, which rounds away from zero; a rounded or binary sum would give 3.00.
    assert tuple(row) == (day, 4, 2, Decimal("3.01"), Decimal("-3.00"), Decimal("0.01"))


def test_peaks_count_sessions_over_midnight_but_none_that_only_touch(spark):
    def at(hours):
        return T0 + dt.timedelta(hours=hours)

    spans = [(-2, 30), (-1, 1), (1, 2), (2, 3), (5, 5), (8, 7), (5, 6), (5, 6), (80, 81)]
    sessions = spark.createDataFrame([(at(a), at(b)) for a, b in spans], "session_start timestamp, session_end timestamp")
    found = [(r.date.day, r.peak_sessions, r.peak_at.replace(tzinfo=dt.timezone.utc)) for r in concurrency.peak_concurrent_sessions(sessions).orderBy("date").collect()]
    assert found == [(1, 2, at(-1)), (2, 3, at(5)), (3, 1, at(24)), (5, 1, at(80))]
    assert concurrency.peak_concurrent_sessions(sessions.limit(0)).count() == 0


def test_hubs_of_a_two_hop_join_are_dealt_over_blocks_without_loss(spark):
    left = spark.createDataFrame([(u, 0) for u in range(90)] + [(1, 1), (2, 1), (3, 2)], "u long, mid long")
    right = spark.createDataFrame([(0, v) for v in range(50)] + [(1, 7), (9, 9)], "mid long, v long")
    found = graph.two_hops(left, right, "mid", hub_rows=10)
    assert Counter((r.mid, r.u, r.v) for r in found.collect()) == Counter([(0, u, v) for u in range(90) for v in range(50)] + [(1, 1, 7), (1, 2, 7)])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "_left_block" in plan and "_right_block" in plan


def test_an_account_is_read_from_its_bucket_without_passwords(spark, tmp_path):
    ids = spark.range(1, 4).select("id", entity_uuid("user", "id").alias("uid"))
    uid = {r.id: r.uid for r in ids.collect()}
    frame = spark.createDataFrame
    tables = {
        "app_users": frame([(i, "Ann", "made-up hash") for i in (1, 2, 3)], "id long, first_name string, password string"),
        "groups_users_user": frame([(1, 1), (1, 1), (2, None), (2, 99)], "groups_id long, users_id long"),
        "activities": frame([(5, 2, "walk")], "id long, user_id long, title string"),
        "notification_states": frame([], "id long, user_id long"),
        "relationships": frame([(1, 2), (1, 1), (3, 99)], "from_user_id long, to_user_id long"),
    } | {
        name: frame([(uid[1], f"{name} ☃"), ("unknown", "x")], "user_id string, content string")
        for name in ("group_messages", "user_notifications", "user_purchases", "user_session_events")
    }
    for _ in range(2):  # a rerun replaces the export
        counts = operations.write_export(tables, str(tmp_path), buckets=4)
    events = ("group_messages", "user_notifications", "user_purchases", "user_session_events")
    want = {(i, "app_users", 1) for i in (1, 2, 3)} | {(1, "groups_users_user", 2), (2, "activities", 1), (1, "relationships", 2), (2, "relationships", 1), (3, "relationships", 1)}
    assert {tuple(r) for r in counts.collect()} == want | {(1, name, 1) for name in events}
    own = operations.read_export(spark, str(tmp_path), 1, buckets=4)
    assert own["app_users"].first().first_name == "Ann" and "password" not in own["app_users"].columns
    assert own["notification_states"].count() == 0 and own["group_messages"].first().content == "group_messages ☃"
    assert sorted((r.from_user_id, r.to_user_id) for r in own["relationships"].collect()) == [(1, 1), (1, 2)]
    plan = own["app_users"]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
