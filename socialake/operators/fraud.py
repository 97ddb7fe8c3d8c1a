"""Accounts whose relationships or purchases match fraud patterns.

Each pattern is an aggregation per account (or per account and time bucket), so hot
accounts are reduced map-side; an account is reported with the list of patterns it
matches. Thresholds are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialake.functions.ids import entity_uuid
from socialake.functions.text import normalize_email

DEFAULTS = {
    "follow_burst": 20,  # FOLLOW edges created by one account within one hour
    "blocked_by": 5,  # distinct accounts that block it
    "rapid_purchases": 5,  # purchases within one 10-minute bucket
    "refund_share": 0.5,  # refunded amount over gross amount, with at least 3 refunds
    "outlier_amount": 10_000.0,  # a single purchase at or above this amount
}


def _flag(frame: DataFrame, name: str) -> DataFrame:
    return frame.select("id").distinct().withColumn("flag", F.lit(name))


def fraud_pattern_accounts(users: DataFrame, relationships: DataFrame, purchases: DataFrame, limits: dict | None = None) -> DataFrame:
    """One row per flagged account: id, email, the matched patterns (sorted) and their number."""
    lim = {**DEFAULTS, **(limits or {})}
    follows = relationships.where(F.col("relationship_type") == "FOLLOW")
    burst = follows.groupBy(
        F.col("from_user_id").alias("id"), F.floor(F.unix_micros("created_at") / F.lit(3_600_000_000)).alias("_h")
    ).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= lim["follow_burst"])
    blocked = relationships.where((F.col("relationship_type") == "BLOCKED") & (F.col("from_user_id") != F.col("to_user_id"))).groupBy(
        F.col("to_user_id").alias("id")
    ).agg(F.count_distinct("from_user_id").alias("n")).where(F.col("n") >= lim["blocked_by"])
    self_loops = relationships.where(F.col("from_user_id") == F.col("to_user_id")).select(F.col("from_user_id").alias("id"))

    keyed_users = users.select("id", "email", entity_uuid("user", "id").alias("user_id"))
    valid = purchases.where(F.col("amount").isNotNull() & ~F.isnan("amount") & F.col("user_id").isNotNull())
    valid = valid.dropDuplicates(["purchase_id"])  # one purchase delivered twice is still one
    # Purchase patterns are reduced per user UUID first; only the small per-user results
    # meet the accounts table, so a busy account never concentrates a join task.
    money = F.col("amount").cast("decimal(20,2)")
    bursts = valid.where(F.col("purchase_time").isNotNull()).groupBy(
        "user_id", F.floor(F.unix_micros("purchase_time") / F.lit(600_000_000)).alias("_b")
    ).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= lim["rapid_purchases"]).select("user_id").distinct()
    per_user = valid.groupBy("user_id").agg(
        F.count_if(money < 0).alias("refunds"),
        F.sum(F.when(money < 0, -money)).alias("refunded"),
        F.sum(F.when(money > 0, money)).alias("gross"),
        F.max("amount").alias("largest"),
    )
    refund_users = per_user.where(
        (F.col("refunds") >= 3) & (F.col("refunded") >= F.coalesce(F.col("gross"), F.lit(0)) * F.lit(lim["refund_share"]))
    ).select("user_id")
    outlier_users = per_user.where(F.col("largest") >= lim["outlier_amount"]).select("user_id")
    to_id = keyed_users.select("id", "user_id")
    rapid = bursts.join(to_id, "user_id")
    refunds = refund_users.join(to_id, "user_id")
    outliers = outlier_users.join(to_id, "user_id")
    shared = users.where(F.col("email").isNotNull()).select("id", normalize_email("email").alias("_m"))
    mailbox = shared.groupBy("_m").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    shared_mailbox = shared.join(mailbox, "_m", "left_semi")

    flags = (
        _flag(burst, "follow_burst")
        .unionByName(_flag(blocked, "blocked_by_many"))
        .unionByName(_flag(self_loops, "self_relationship"))
        .unionByName(_flag(rapid, "rapid_purchases"))
        .unionByName(_flag(refunds, "refund_heavy"))
        .unionByName(_flag(outliers, "outlier_purchase"))
        .unionByName(_flag(shared_mailbox, "shared_mailbox"))
    )
    per_account = flags.groupBy("id").agg(F.sort_array(F.collect_set("flag")).alias("patterns"))
    return per_account.join(keyed_users.select("id", "email"), "id", "left").select(
        "id", "email", "patterns", F.size("patterns").cast("int").alias("pattern_count")
    )
