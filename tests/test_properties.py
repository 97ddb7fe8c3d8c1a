"""Laws: cleaning is idempotent, results do not depend on partitioning, totals are preserved."""

import pytest
from compare import data_dir, spark_rows
from collections import Counter
from pyspark.sql import functions as F

from socialake.functions.numeric import money
from socialake.operators import activity as act
from socialake.operators import cleaning as cl
from socialake.operators import notifications as nt
from socialake.operators import sessions as ss
from socialake.sources.tables import read_table

AS_OF = "2024-05-01T00:00:00+00:00"


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.mark.parametrize("table", sorted(cl.CLEANERS))
def test_cleaning_is_idempotent(spark, odd, table):
    once = cl.clean_table(table, read_table(spark, odd, table), AS_OF)
    if table == "groups_users_user":
        once = once.select(F.col("groups_id").cast("bigint"), F.col("users_id").cast("bigint"))
    twice = cl.clean_table(table, once, AS_OF)
    if table == "groups_users_user":
        twice = twice.select(F.col("groups_id").cast("bigint"), F.col("users_id").cast("bigint"))
    assert Counter(spark_rows(once)) == Counter(spark_rows(twice))


@pytest.mark.parametrize("table", sorted(cl.CLEANERS))
def test_rejections_account_for_every_removed_row(spark, odd, table):
    raw = read_table(spark, odd, table)
    annotated = cl.annotate_rejections(table, raw, AS_OF)
    kept = cl.clean_table(table, raw, AS_OF)
    assert annotated.count() == raw.count()
    assert annotated.where(F.col("reason").isNull()).count() == kept.count()


def _activity(spark, root, partitions):
    inputs = [
        cl.clean_session_events(read_table(spark, root, "user_session_events").repartition(partitions)),
        cl.clean_group_messages(read_table(spark, root, "group_messages").repartition(partitions)),
        cl.clean_user_purchases(read_table(spark, root, "user_purchases").repartition(partitions)),
    ]
    return act.user_activity_per_day(*inputs), inputs


def test_results_do_not_depend_on_partitioning(spark, odd):
    first, _ = _activity(spark, odd, 1)
    second, _ = _activity(spark, odd, 13)
    assert Counter(spark_rows(first)) == Counter(spark_rows(second))
    events = cl.clean_session_events(read_table(spark, odd, "user_session_events"))
    notes = cl.clean_user_notifications(read_table(spark, odd, "user_notifications"))
    states = cl.clean_notification_states(read_table(spark, odd, "notification_states"))
    a = nt.notif_impact_per_day(nt.sessions_after_notification(nt.notifications_with_success(notes.repartition(1), states), ss.session_pairs(events.repartition(1))))
    b = nt.notif_impact_per_day(nt.sessions_after_notification(nt.notifications_with_success(notes.repartition(11), states), ss.session_pairs(events.repartition(7))))
    assert Counter(spark_rows(a)) == Counter(spark_rows(b))


def test_activity_totals_equal_input_totals(spark, odd):
    activity, (events, messages, purchases) = _activity(spark, odd, 4)
    totals = activity.agg(
        F.sum("total_message_send_this_day").alias("m"), F.sum(money("total_money_spend")).alias("p"), F.count(F.lit(1)).alias("rows")
    ).first()
    assert totals.m == messages.where(F.col("created_at").isNotNull()).count()
    assert totals.p == purchases.where(F.col("purchase_time").isNotNull()).agg(F.sum(money("amount"))).first()[0]
    assert totals.rows == activity.select("user_id", "date").distinct().count()
