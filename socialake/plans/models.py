"""Feature, model, fraud and change-history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialake.operators import cleaning as cl
from socialake.operators import features as ft
from socialake.operators import fraud as fr
from socialake.operators import history as hi
from socialake.plans import defaults
from socialake.session import lake_root_for
from socialake.sources.tables import read_table


def user_feature_table(spark: SparkSession, root: str, as_of=defaults.STATE_AS_OF) -> DataFrame:
    """Per account: sessions, messages, spend, notifications and clicks before ``as_of``."""
    return ft.user_feature_table(
        read_table(spark, root, "app_users"),
        cl.clean_session_events(read_table(spark, root, "user_session_events")),
        cl.clean_group_messages(read_table(spark, root, "group_messages")),
        cl.clean_user_purchases(read_table(spark, root, "user_purchases")),
        read_table(spark, root, "user_notifications"),
        as_of,
    )


TRAIN_BEFORE = "2024-04-16T00:00:00+00:00"


def notification_click_model(spark: SparkSession, root: str, train_before=TRAIN_BEFORE) -> DataFrame:
    """Train on notifications sent before ``train_before``, score the later ones.

    The fitted pipeline, its feature definitions and the evaluation area under the ROC
    curve are saved under ``models/notification_click``. Returns (notification_id, p_click).
    """
    notifications = read_table(spark, root, "user_notifications")
    examples = ft.click_examples(notifications)
    features = ft.click_features(
        examples,
        notifications,
        cl.clean_session_events(read_table(spark, root, "user_session_events")),
        cl.clean_group_messages(read_table(spark, root, "group_messages")),
        cl.clean_user_purchases(read_table(spark, root, "user_purchases")),
        train_before,
    )
    path = f"{lake_root_for(spark, root)}/models/notification_click"
    features.write.mode("overwrite").parquet(f"{path}/features_table")
    features = spark.read.parquet(f"{path}/features_table")
    model = ft.train_click_model(features)
    scored = ft.score_clicks(model, features).cache()
    examples_count = scored.count()
    auc = ft.area_under_roc(scored) if examples_count else float("nan")
    ft.save_click_model(spark, model, path, auc, examples_count)
    result = scored.select("notification_id", F.col("p_click").cast("double").alias("p_click"))
    return result


def fraud_pattern_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose relationships or purchases match fraud patterns, with the patterns."""
    return fr.fraud_pattern_accounts(
        read_table(spark, root, "app_users"), read_table(spark, root, "relationships"), read_table(spark, root, "user_purchases")
    )


def users_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each account, one per change, as change capture would deliver them."""
    return hi.users_change_history(read_table(spark, root, "app_users"))
