"""Approximate aggregates stay inside their error bounds; the click model ranks well on held-out days."""

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from socialake.functions.time import interval_micros, utc_date
from socialake.operators import approx as ap
from socialake.operators import cleaning as cl
from socialake.operators import sessions as ss
from socialake.sources.tables import read_table


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_daily_active_users_within_five_percent(spark, root):
    events = read_table(spark, root, "user_session_events")
    exact = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).groupBy(
        utc_date("event_time").alias("date")
    ).agg(F.count_distinct("user_id").alias("exact"))
    joined = exact.join(ap.approx_daily_active_users(events), "date", "full").collect()
    assert all(r.exact is not None and r.approx_users is not None for r in joined)
    assert all(abs(r.approx_users - r.exact) <= 0.05 * r.exact for r in joined)


def test_duration_quantiles_within_rank_error(spark, root):
    pairs = ss.session_pairs(cl.clean_session_events(read_table(spark, root, "user_session_events")))
    got = {r.session_date: r for r in ap.approx_session_duration_quantiles(pairs).collect()}
    seconds = {}
    for r in pairs.select("session_date", (interval_micros("duration") / 1e6).alias("s")).collect():
        seconds.setdefault(r.session_date, []).append(r.s)
    for day, values in seconds.items():
        row = got[day]
        assert row.sessions == len(values)
        for q, v in ((0.5, row.p50_seconds), (0.9, row.p90_seconds), (0.99, row.p99_seconds)):
            below = sum(x < v for x in values) / len(values)
            at_or_below = sum(x <= v for x in values) / len(values)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_group_senders_within_five_percent(spark, root):
    messages = read_table(spark, root, "group_messages")
    exact = messages.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("senders")
    )
    for r in exact.join(ap.approx_group_senders(messages), "group_id").collect():
        assert r.n == r.messages and abs(r.approx_senders - r.senders) <= 0.05 * r.senders


def test_click_model_auc_on_later_days(spark, root):
    from socialake.operators import features as ft

    notifications = read_table(spark, root, "user_notifications")
    feats = ft.click_features(
        ft.click_examples(notifications),
        notifications,
        cl.clean_session_events(read_table(spark, root, "user_session_events")),
        cl.clean_group_messages(read_table(spark, root, "group_messages")),
        cl.clean_user_purchases(read_table(spark, root, "user_purchases")),
        "2024-04-16T00:00:00+00:00",
    ).cache()
    scored = ft.score_clicks(ft.train_click_model(feats), feats)
    assert scored.count() >= 500
    assert ft.area_under_roc(scored) >= 0.70
    probabilities = scored.agg(F.min("p_click"), F.max("p_click")).first()
    assert 0.0 <= probabilities[0] <= probabilities[1] <= 1.0
