"""Physical plans: no Python in the hot path, no cartesian products, filters reach the scan."""

from datetime import date

import pytest
from compare import data_dir

from socialake.operators.activity import user_activity_per_day
from socialake.operators.incremental import activity_for_dates, within_days
from socialake.plans import analytics

JOBS = ["top_spenders", "user_activity_per_day", "impact_frame", "session_pairs", "success_rate_by_day", "notification_funnel", "inactive_users"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, name):
    fn = getattr(analytics, name)
    root = data_dir("sf0.001")
    df = fn(spark, root) if name != "user_activity_per_day" else analytics.activity_frame(spark, root)
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_date_ranges_are_pushed_to_every_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")  # long filter lists are cut in the plan's text
    root = data_dir("sf0.001")
    inputs = analytics.clean_session_events(spark, root), analytics.clean_group_messages(spark, root), analytics.clean_user_purchases(spark, root)
    day = date(2024, 4, 15)
    plans = {
        "since": _plan(analytics.activity_since(spark, root)),
        "one day": _plan(user_activity_per_day(*within_days(*inputs, day, day))),
        "touched": _plan(activity_for_dates(*inputs, spark.createDataFrame([(day,)], "date date"))),
    }
    for name, plan in plans.items():
        for column in ("event_time", "created_at", "purchase_time"):
            assert f"GreaterThanOrEqual({column}" in plan, (name, column)
            assert name == "since" or f"LessThan({column}" in plan, (name, column)
    assert "GreaterThanOrEqual(event_time" in _plan(analytics.churned_users(spark, root))


def test_projection_prunes_columns(spark):
    df = analytics.daily_spend(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<user_id:string,purchase_time:timestamp,purchase_id:string,product_type:string,amount:double>" in plan
