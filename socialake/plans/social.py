"""Jobs that serve the social features: feeds, message search and the weekly digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from socialake.operators import feeds as fd
from socialake.operators import search as se
from socialake.operators.digest import weekly_digest as compose_digest
from socialake.plans import analytics, defaults
from socialake.session import lake_root_for
from socialake.sources.lake import layer_path
from socialake.sources.tables import read_table

# Searches answered by the search job unless a caller passes its own.
SEARCHES = ["park tomorrow", "Concert TICKET", "morgen im Park", "mañana parque", "rendez-vous", "idée"]


def build_user_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write every user's feed as one cache entry, and return the feeds that the entries hold."""
    path = layer_path(lake_root_for(spark, root), "cache", "user_feeds")
    feeds = fd.user_feeds(read_table(spark, root, "groups_users_user"), analytics.clean_group_messages(spark, root), read_table(spark, root, "relationships"))
    fd.feed_entries(feeds).write.mode("overwrite").parquet(path)
    return fd.feed_rows(spark.read.parquet(path))


def search_messages(spark: SparkSession, root: str, searches: list[str] | None = None) -> DataFrame:
    """Index the words of all messages, and answer the searches from the index."""
    path = layer_path(lake_root_for(spark, root), "store", "message_words")
    se.write_word_index(analytics.clean_group_messages(spark, root), path)
    return se.search_index(spark, path, SEARCHES if searches is None else searches)


def weekly_digest(spark: SparkSession, root: str, as_of=defaults.STATE_AS_OF) -> DataFrame:
    """Every account's digest of the week before and the week after ``as_of``."""
    tables = (read_table(spark, root, t) for t in ("app_users", "groups_users_user"))
    return compose_digest(*tables, analytics.clean_group_messages(spark, root), *(read_table(spark, root, t) for t in ("relationships", "activities")), as_of)
