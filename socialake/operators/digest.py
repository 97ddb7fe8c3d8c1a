"""Weekly digest of every account: new messages in its groups, new followers and coming activities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialake.functions.ids import entity_uuid
from socialake.functions.time import utc_timestamp
from socialake.operators.feeds import memberships
from socialake.operators.graph import two_hops


def weekly_digest(users: DataFrame, bridge: DataFrame, messages: DataFrame, edges: DataFrame, activities: DataFrame, as_of) -> DataFrame:
    """Per account: what the 7 days before ``as_of`` brought and the 7 days from it on will bring.

    A user's own messages don't count as new, nor do cancelled activities as coming. Messages and
    activities are first reduced to one row per group, so each membership moves a few numbers; an
    account's own messages are counted apart and taken off.
    """
    at = utc_timestamp(as_of)
    week = F.make_dt_interval(F.lit(7))

    def last_week(df: DataFrame) -> DataFrame:
        return df.where((F.col("created_at") >= at - week) & (F.col("created_at") < at))

    sent = last_week(messages).dropDuplicates(["message_id"]).groupBy("group_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    coming = activities.where((F.col("scheduled_at") >= at) & (F.col("scheduled_at") < at + week)).where(
        F.coalesce(F.lower(F.trim("status")) != "cancelled", F.lit(True))
    )
    planned = coming.groupBy(entity_uuid("group", "group_id").alias("group_id")).agg(
        F.count(F.lit(1)).alias("_planned"), F.min(F.struct("scheduled_at", "id")).alias("_next")
    )
    news = sent.groupBy("group_id").agg(F.sum("_n").alias("_sent")).join(planned, "group_id", "full_outer")
    own = sent.withColumnsRenamed({"user_id": "_author", "_n": "_own"})
    joined = two_hops(memberships(bridge), news, "group_id").withColumn("_author", entity_uuid("user", "user_id"))
    fresh = F.coalesce("_sent", F.lit(0)) - F.coalesce("_own", F.lit(0))
    per_group = joined.join(own, ["group_id", "_author"], "left").withColumn("_fresh", fresh)
    busiest = F.max(F.when(F.col("_fresh") > 0, F.struct("_fresh", (-F.col("group_number")).alias("_g"))))
    digest = per_group.groupBy(F.col("user_id").alias("id")).agg(
        F.sum("_fresh").alias("_messages"), busiest.alias("_busiest"), F.sum("_planned").alias("_activities"), F.min("_next").alias("_first")
    )
    follows = last_week(edges.where("relationship_type = 'FOLLOW' AND from_user_id != to_user_id"))
    followers = follows.select(F.col("to_user_id").alias("id"), "from_user_id").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("_followers"))
    return users.select("id").join(digest, "id", "left").join(followers, "id", "left").select(
        "id",
        F.coalesce("_messages", F.lit(0)).cast("bigint").alias("new_messages"),
        (-F.col("_busiest._g")).alias("busiest_group_id"),
        F.coalesce("_followers", F.lit(0)).cast("bigint").alias("new_followers"),
        F.coalesce("_activities", F.lit(0)).cast("bigint").alias("upcoming_activities"),
        F.col("_first.id").alias("next_activity_id"),
    )
