"""socialake: a Spark-native lake and analytics library for the data of a social application.

It ingests accounts, groups, memberships, activities, read receipts, group messages,
notifications, purchases and session events into a dated bronze / silver / gold lake;
cleans and deduplicates them; rebuilds sessions; computes daily user activity and
notification impact; reports on engagement and spending; and offers table-scale
lookups, upserts, validation, graph and cache operations over the same entities.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark's
built-in expressions, so Catalyst can prune, push down and plan it for the cluster.
"""

__version__ = "0.1.0"
