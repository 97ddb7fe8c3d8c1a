"""Change history of accounts as change capture delivers it: one version per change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACKED = ["first_name", "last_name", "email", "password"]


def users_change_history(users: DataFrame) -> DataFrame:
    """Versions of each account from its creation and last-update times (a slowly changing history).

    An account yields an ``insert`` at ``created_at`` and, when ``updated_at`` is later, an
    ``update`` at ``updated_at``. Each version covers [valid_from, valid_to); the last one is
    current. Values are those the table holds, since earlier values were not kept; a
    ``row_hash`` of the tracked columns lets a consumer detect changed payloads. Versions
    come from each row alone, so the job needs no shuffle.
    """
    updated = F.col("updated_at").isNotNull() & (F.col("created_at").isNull() | (F.col("updated_at") > F.col("created_at")))
    insert = F.struct(
        F.lit(1).alias("version"), F.lit("insert").alias("op"), F.col("created_at").alias("valid_from"),
        F.when(updated, F.col("updated_at")).alias("valid_to"),
    )
    update = F.struct(
        F.lit(2).alias("version"), F.lit("update").alias("op"), F.col("updated_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    versions = F.when(updated, F.array(insert, update)).otherwise(F.array(insert))
    row_hash = F.sha2(F.to_json(F.array(*[F.col(c) for c in TRACKED])), 256)
    exploded = users.select("id", *TRACKED, row_hash.alias("row_hash"), F.explode(versions).alias("v"))
    return exploded.select(
        "id",
        F.col("v.version").cast("int").alias("version"),
        F.col("v.op").alias("op"),
        F.col("v.valid_from").alias("valid_from"),
        F.col("v.valid_to").alias("valid_to"),
        F.col("v.valid_to").isNull().alias("is_current"),
        "first_name",
        "last_name",
        "email",
        "row_hash",
    )
