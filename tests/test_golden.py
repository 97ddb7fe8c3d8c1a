"""The golden day: gold tables and reports equal the hand-computed values."""

import datetime as dt

import pytest
from golden import U, frames

from socialake.operators import activity as act
from socialake.operators import cleaning as cl
from socialake.operators import notifications as nt
from socialake.operators import reports as rp
from socialake.operators import sessions as ss

D15, D16 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)


@pytest.fixture(scope="module")
def gold(spark):
    sessions, messages, purchases, notifications, states = frames(spark)
    events = cl.clean_session_events(sessions)
    activity = act.user_activity_per_day(events, cl.clean_group_messages(messages), cl.clean_user_purchases(purchases))
    flagged = nt.notifications_with_success(cl.clean_user_notifications(notifications), cl.clean_notification_states(states))
    after = nt.sessions_after_notification(flagged, ss.session_pairs(events))
    return activity, nt.notif_impact_per_day(after), nt.notif_impact_per_day(after, only_successful=True)


def test_daily_activity(gold):
    activity, _, _ = gold
    got = {(r.user_id, r.date): (r.total_nbr_connexion, r.total_spend_time.total_seconds(), r.total_message_send_this_day, r.total_money_spend) for r in activity.collect()}
    assert got == {
        (U(1), D15): (3, 10800.0, 1, 8.5),
        (U(2), D15): (1, 0.0, 0, 0.0),
        (U(2), D16): (1, 0.0, 0, 0.0),
        (U(3), D15): (0, 0.0, 1, 0.0),
        (U(3), D16): (0, 0.0, 0, 5.0),
    }


def test_notification_impact(gold):
    _, impact, only_successful = gold
    got = {(r.user_id, r.content_notif, r.is_success): r.time_spend_after_success.total_seconds() for r in impact.collect()}
    assert got == {(U(1), "promo", True): 3000.0, (U(1), "news", False): 600.0, (U(2), "promo", True): 1800.0, (U(2), "news", False): 0.0}
    successful = {(r.user_id, r.content_notif, r.is_success): r.time_spend_after_success.total_seconds() for r in only_successful.collect()}
    assert successful[(U(1), "news", False)] == 0.0 and successful[(U(1), "promo", True)] == 3000.0
    assert set(successful) == set(got)


def test_reports(gold):
    activity, impact, _ = gold
    assert [tuple(r) for r in rp.avg_time_by_day(impact).collect()] == [(D15, 22.5)]
    assert [tuple(r) for r in rp.top_content(impact).collect()] == [("promo", 2, 40.0), ("news", 2, 5.0)]
    assert [tuple(r) for r in rp.success_rate_by_day(impact).collect()] == [(D15, 2, 4, 50.0)]
    assert [tuple(r) for r in rp.top_spenders(activity).collect()] == [(U(1), 8.5, 1, 8.5), (U(3), 5.0, 2, 2.5), (U(2), 0.0, 2, 0.0)]


def test_sessions_after_counts_same_instant_and_failures(spark):
    sessions, messages, purchases, notifications, states = frames(spark)
    events = cl.clean_session_events(sessions)
    flagged = nt.notifications_with_success(cl.clean_user_notifications(notifications), cl.clean_notification_states(states))
    rows = {r.notification_id[-4:]: (r.sessions_after, r.time_after.total_seconds(), r.is_success) for r in nt.sessions_after_notification(flagged, ss.session_pairs(events)).collect()}
    assert sorted(rows.values()) == sorted([(2, 2400.0, True), (1, 600.0, True), (1, 600.0, False), (1, 1800.0, True), (0, 0.0, False)])
