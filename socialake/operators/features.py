"""Point-in-time user features and the notification click model.

Features of a moment only use rows dated before it. Counts "before time t" per user are
range totals along each user's timeline (:mod:`socialake.operators.timeline`), so a busy
user's history is never sorted in one task.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialake.functions.ids import entity_uuid
from socialake.functions.time import utc_hour, utc_timestamp
from socialake.operators.timeline import BEFORE_EXCLUSIVE, range_totals



def _window_count(events: DataFrame, time_col: str, start, end, key: str = "user_id", distinct: str | None = None, name: str = "n") -> DataFrame:
    rows = events.where((F.col(time_col) >= start) & (F.col(time_col) < end) & F.col(key).isNotNull())
    agg = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    return rows.groupBy(key).agg(agg.alias(name))


def user_feature_table(
    users: DataFrame, sessions: DataFrame, messages: DataFrame, purchases: DataFrame, notifications: DataFrame, as_of
) -> DataFrame:
    """Per account: activity in the 7 or 30 days before ``as_of`` and whole days since signup.

    ``sessions``, ``messages`` and ``purchases`` are cleaned; ``notifications`` are raw rows.
    """
    at = utc_timestamp(as_of)
    week, month = at - F.expr("INTERVAL 7 DAYS"), at - F.expr("INTERVAL 30 DAYS")
    s7 = _window_count(sessions, "event_time", week, at, distinct="session_id", name="sessions_7d")
    m7 = _window_count(messages, "created_at", week, at, name="messages_7d")
    spend = purchases.where((F.col("purchase_time") >= month) & (F.col("purchase_time") < at) & F.col("user_id").isNotNull()).groupBy(
        "user_id"
    ).agg(F.sum(F.col("amount").cast("decimal(38,9)")).alias("spend_30d"))
    recent = notifications.where((F.col("notification_time") >= month) & (F.col("notification_time") < at) & F.col("user_id").isNotNull())
    per_note = recent.groupBy("user_id", "notification_id").agg(F.max((F.col("state") == "CLICKED").cast("int")).alias("_c"))
    notes = per_note.where(F.col("notification_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("notifications_30d"), F.sum(F.coalesce("_c", F.lit(0))).alias("clicks_30d")
    )
    keyed = users.select("id", "created_at", entity_uuid("user", "id").alias("user_id"))
    joined = keyed.join(s7, "user_id", "left").join(m7, "user_id", "left").join(spend, "user_id", "left").join(notes, "user_id", "left")
    days = F.floor((F.unix_micros(at) - F.unix_micros("created_at")) / F.lit(86_400_000_000)).cast("int")
    return joined.select(
        "id",
        F.coalesce("sessions_7d", F.lit(0)).cast("bigint").alias("sessions_7d"),
        F.coalesce("messages_7d", F.lit(0)).cast("bigint").alias("messages_7d"),
        F.coalesce("spend_30d", F.lit(0)).cast("double").alias("spend_30d"),
        F.coalesce("notifications_30d", F.lit(0)).cast("bigint").alias("notifications_30d"),
        F.coalesce("clicks_30d", F.lit(0)).cast("bigint").alias("clicks_30d"),
        days.alias("days_since_signup"),
    )


# ------------------------------------------------------------------ click model

EXAMPLE_STATES = ("SEEN", "CLICKED", "DELETED")

FEATURE_DEFINITIONS = {
    "content": "campaign name, as a category",
    "user_rate": "share of the user's notifications sent before this one that were clicked before it, smoothed",
    "prior_notifications": "log1p of the user's notifications sent before this one",
    "prior_sessions": "log1p of the user's session starts before this one",
    "recent_sessions": "log1p of the user's session starts in the 7 days before this one",
    "prior_messages": "log1p of the user's messages before this one",
    "prior_purchases": "log1p of the user's purchases before this one",
    "hour": "UTC hour of day the notification was sent (one-hot)",
}


def click_examples(notifications: DataFrame) -> DataFrame:
    """One row per notification with a kept state: user, content, first send time and clicked label."""
    rows = notifications.where(F.col("state").isin(list(EXAMPLE_STATES)) & F.col("notification_id").isNotNull())
    return rows.groupBy("notification_id").agg(
        F.min(F.struct("notification_time", "user_id", "content")).alias("_first"),
        F.max((F.col("state") == "CLICKED").cast("int")).alias("clicked"),
    ).select(
        "notification_id",
        F.col("_first.user_id").alias("user_id"),
        F.col("_first.content").alias("content"),
        F.col("_first.notification_time").alias("sent_at"),
        "clicked",
    )


def click_features(examples: DataFrame, notifications: DataFrame, sessions: DataFrame, messages: DataFrame, purchases: DataFrame, train_before) -> DataFrame:
    """Examples with point-in-time features; content rates come from training examples only."""
    cut = utc_timestamp(train_before)
    probes = examples.select("user_id", F.col("sent_at").alias("t"))
    week_probes = examples.select("user_id", (F.col("sent_at") - F.expr("INTERVAL 7 DAYS")).alias("t"))
    sent = notifications.where(F.col("notification_id").isNotNull()).groupBy("notification_id").agg(
        F.min(F.struct("notification_time", "user_id")).alias("_f")
    ).select(F.col("_f.user_id").alias("user_id"), F.col("_f.notification_time").alias("t"))
    clicks = notifications.where((F.col("state") == "CLICKED") & F.col("notification_id").isNotNull()).groupBy("notification_id").agg(
        F.min(F.struct(F.coalesce("modified_at", "notification_time").alias("t"), F.col("user_id").alias("u"))).alias("_f")
    ).select(F.col("_f.u").alias("user_id"), F.col("_f.t").alias("t"))
    starts = sessions.where(F.col("event_type") == "START").select("user_id", F.col("event_time").alias("t"))
    msgs = messages.select("user_id", F.col("created_at").alias("t"))
    buys = purchases.select("user_id", F.col("purchase_time").alias("t"))

    def before(events: DataFrame, name: str, at: DataFrame = probes) -> DataFrame:
        return range_totals(at, events, ["user_id"], "t", "t", {name: F.lit(1)}, direction=BEFORE_EXCLUSIVE)

    out = examples.withColumn("t", F.col("sent_at"))
    for frame, name in ((sent, "n_prior"), (clicks, "c_prior"), (starts, "s_prior"), (msgs, "m_prior"), (buys, "p_prior")):
        out = out.join(before(frame, name), ["user_id", "t"], "left")
    week = before(starts, "s_week_start", week_probes).withColumn("t", F.col("t") + F.expr("INTERVAL 7 DAYS"))
    out = out.join(week, ["user_id", "t"], "left")
    counts = [c for c in ("n_prior", "c_prior", "s_prior", "m_prior", "p_prior", "s_week_start")]
    out = out.fillna(0, subset=counts)

    # Fixed smoothing: no feature depends on the label of its own or any later row.
    user_rate = (F.col("c_prior") + F.lit(0.5)) / (F.col("n_prior") + F.lit(2.0))
    return out.select(
        "notification_id",
        "sent_at",
        F.col("clicked").cast("double").alias("label"),
        "content",
        user_rate.alias("user_rate"),
        F.log1p("n_prior").alias("prior_notifications"),
        F.log1p("s_prior").alias("prior_sessions"),
        F.log1p(F.col("s_prior") - F.col("s_week_start")).alias("recent_sessions"),
        F.log1p("m_prior").alias("prior_messages"),
        F.log1p("p_prior").alias("prior_purchases"),
        utc_hour("sent_at").alias("hour"),
        (F.col("sent_at") < cut).alias("is_train"),
    )


NUMERIC_FEATURES = ["user_rate", "prior_notifications", "prior_sessions", "recent_sessions", "prior_messages", "prior_purchases"]


def train_click_model(features: DataFrame):
    """Fit a logistic regression on the training rows; returns the fitted pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    indexer = StringIndexer(inputCol="content", outputCol="content_id", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["hour", "content_id"], outputCols=["hour_vec", "content_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + ["hour_vec", "content_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100)
    return Pipeline(stages=[indexer, encoder, assembler, model]).fit(features.where(F.col("is_train")))


def score_clicks(model, features: DataFrame) -> DataFrame:
    """Evaluation rows with ``p_click``, the predicted probability of a click."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features.where(~F.col("is_train")))
    return scored.select("notification_id", "label", vector_to_array("probability")[1].alias("p_click"))


def area_under_roc(scored: DataFrame, bins: int = 100_000) -> float:
    """Area under the ROC curve of ``p_click`` against ``label`` from a score histogram.

    Scores are counted per bin (one aggregation; at most ``bins`` rows reach the driver);
    a positive outranks every negative of a lower bin and ties half of those in its own.
    """
    bucket = F.least(F.greatest(F.floor(F.col("p_click") * F.lit(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = scored.groupBy(bucket.alias("b")).agg(
        F.sum(F.col("label")).alias("pos"), F.sum(F.lit(1.0) - F.col("label")).alias("neg")
    ).collect()
    rows = sorted((r["b"], float(r["pos"]), float(r["neg"])) for r in hist)
    positives, negatives = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if positives == 0 or negatives == 0:
        return float("nan")
    below, area = 0.0, 0.0
    for _, pos, neg in rows:
        area += pos * (below + 0.5 * neg)
        below += neg
    return area / (positives * negatives)


def save_click_model(spark: SparkSession, model, path: str, auc: float, examples: int) -> None:
    """Save the pipeline with its feature definitions and the evaluation result."""
    model.write().overwrite().save(f"{path}/model")
    doc = {"features": FEATURE_DEFINITIONS, "numeric": NUMERIC_FEATURES, "evaluation_auc": auc, "evaluation_examples": examples}
    spark.createDataFrame([(json.dumps(doc, sort_keys=True),)], "definition string").coalesce(1).write.mode("overwrite").text(f"{path}/features")
    spark.createDataFrame([(auc, examples)], "evaluation_auc double, evaluation_examples bigint").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/metrics"
    )
