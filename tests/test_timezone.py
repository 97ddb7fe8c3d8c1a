"""Jobs give UTC days and hours whatever the session time zone."""

import pytest
from compare import assert_same_rows, data_dir, duck

from socialake.plans import analytics
from socialake.plans import sql as plan_sql


@pytest.mark.parametrize("job", [analytics.daily_sessions, analytics.hourly_activity_profile, analytics.user_retention_cohorts])
def test_results_are_the_same_in_another_time_zone(spark, job):
    root = data_dir("sf0.01")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert_same_rows(job(spark, root), duck(root), plan_sql.load(job.__name__))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
