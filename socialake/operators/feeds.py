"""Every user's feed: the newest messages of the user's groups, without those of blocked people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialake.functions.ids import entity_uuid
from socialake.operators.graph import two_hops
from socialake.operators.topk import top_k_per_key
from socialake.session import ensure_checkpoint_dir

_KEY = "feed:%d:page1"
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_ITEMS = "array<struct<rank int, message_id string, group_id string, created_at timestamp>>"


def memberships(bridge: DataFrame) -> DataFrame:
    """Distinct memberships: user_id, the group's number and its id in the message table."""
    pairs = bridge.where("users_id IS NOT NULL AND groups_id IS NOT NULL").select(F.col("users_id").alias("user_id"), F.col("groups_id").alias("group_number"))
    return pairs.distinct().withColumn("group_id", entity_uuid("group", "group_number"))


def _newest_first() -> list:
    return [F.col("created_at").desc(), F.col("message_id").asc()]


def _pages(recent: DataFrame, depth: DataFrame, k: int, spread: int = 16) -> DataFrame:
    """Each group's newest messages, as deep as one of its members may look, in pages of ``k``."""
    deepest = depth.groupBy("group_id").agg(F.max("depth").alias("_deepest"))
    part = F.pmod(F.xxhash64("message_id"), F.lit(spread))
    ranked = recent.join(deepest, "group_id")
    for keys in (["group_id", part], ["group_id"]):
        ranked = ranked.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*_newest_first()))).where("_rank <= _deepest")
    page = F.floor((F.col("_rank") - 1) / k)
    return ranked.select(F.concat_ws("/", "group_id", page).alias("page"), "group_id", "message_id", "created_at", "author")


def user_feeds(bridge: DataFrame, messages: DataFrame, edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest messages of each user's groups: user_id, rank, message_id, group_id, created_at.

    Messages of people whom the user has blocked, or who have blocked the user, are left out; the
    user's own stay. No user is sent a group's whole history: with at most k messages of each author
    kept, a user who has h hidden ones in a group finds k others among its k + h newest. Groups
    with very many members are split over tasks.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    sent = messages.where("created_at IS NOT NULL").select("group_id", "message_id", "created_at", F.col("user_id").alias("author"))
    recent = top_k_per_key(sent.dropDuplicates(["message_id"]), ["group_id", "author"], _newest_first(), k, "message_id").drop("rank").checkpoint()
    members = memberships(bridge).drop("group_number")
    blocks = edges.where("relationship_type = 'BLOCKED' AND from_user_id != to_user_id")
    hidden = blocks.select(F.col("from_user_id").alias("user_id"), F.col("to_user_id").alias("_other")).unionByName(
        blocks.select(F.col("to_user_id").alias("user_id"), F.col("from_user_id").alias("_other"))
    ).distinct().select("user_id", entity_uuid("user", "_other").alias("author"))

    written = recent.groupBy("group_id", "author").agg(F.count(F.lit(1)).alias("_n"))
    # Hidden people are looked up in the user's own groups only, not in every group they write in.
    unseen = members.join(hidden, "user_id").join(written, ["group_id", "author"]).groupBy("user_id", "group_id").agg(F.sum("_n").alias("_hidden"))
    depth = members.join(unseen, ["user_id", "group_id"], "left").withColumn("depth", F.lit(k) + F.coalesce("_hidden", F.lit(0))).checkpoint()
    pages = _pages(recent, depth, k).checkpoint()
    last = F.ceil(F.col("depth") / k) - 1
    wanted = depth.withColumn("_page", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).select("user_id", F.concat_ws("/", "group_id", "_page").alias("page"))
    visible = two_hops(wanted, pages, "page").join(hidden, ["user_id", "author"], "left_anti")
    ranked = top_k_per_key(visible, ["user_id"], _newest_first(), k, "message_id")
    return ranked.select("user_id", F.col("rank").cast("int"), "message_id", "group_id", "created_at")


def feed_entries(feeds: DataFrame) -> DataFrame:
    """One cache entry per user: key ``feed:<user_id>:page1`` and the feed as JSON, in order."""
    items = F.sort_array(F.collect_list(F.struct("rank", "message_id", "group_id", "created_at")))
    return feeds.groupBy("user_id").agg(items.alias("_items")).select(F.format_string(_KEY, "user_id").alias("key"), F.to_json("_items", _TIMES).alias("value"))


def feed_rows(entries: DataFrame) -> DataFrame:
    """The feeds that cache entries hold, one row per message."""
    user = F.split_part("key", F.lit(":"), F.lit(2)).cast("bigint")
    return entries.select(user.alias("user_id"), F.inline(F.from_json("value", _ITEMS, _TIMES)))
