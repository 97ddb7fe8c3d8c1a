"""Revenue traced to campaigns and counted in one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialake.functions.time import utc_date
from socialake.operators.timeline import latest_at_or_before


def purchase_attribution(purchases: DataFrame, flagged: DataFrame) -> DataFrame:
    """Each purchase with the latest successful notification its user got earlier that UTC day, or nulls.

    ``purchases`` are cleaned, ``flagged`` is the output of ``notifications_with_success``. The same
    instant counts as earlier; ties go to the highest notification_id, then to the lowest content.
    """
    touches = flagged.where("is_success").groupBy("user_id", F.col("notif_date").alias("day"), "notif_ts", "notification_id").agg(
        F.min("content_notif").alias("content_notif")
    )
    once = purchases.where("purchase_time IS NOT NULL").dropDuplicates(["purchase_id"])
    dated = once.select("purchase_id", "user_id", "purchase_time", "amount", "currency", utc_date("purchase_time").alias("day"))
    touches = touches.withColumn("touched_at", F.col("notif_ts"))
    found = latest_at_or_before(
        dated, touches, ["user_id", "day"], "purchase_time", "touched_at", ["notification_id", "content_notif", "notif_ts"]
    )
    return found.drop("day")


# Amounts and rates as the decimals they print as. Their product keeps all twelve places.
_AMOUNT, _RATE, _CENTS = "decimal(22,6)", "decimal(15,6)", "decimal(20,2)"


def revenue_in_euros(purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """Per UTC date: purchases with and without a rate, and gross, refunded and net revenue in euros.

    ``purchases`` are cleaned; each purchase_id counts once. A currency's rate on a date is the one
    published last (ties by highest id); null, infinite and non-positive rates don't count. A date without a
    rate takes that of the latest earlier date; euros need none. Amounts are summed per date and
    currency first, as all of them share one rate, so only these sums meet the rates. Amounts and rates
    are exact to six decimals.
    """
    currency = F.upper(F.trim("currency")).alias("currency")
    usable = rates.where("currency IS NOT NULL AND date IS NOT NULL AND rate > 0 AND rate < double('infinity')")
    published = usable.groupBy(currency, "date").agg(F.max_by(F.col("rate").cast(_RATE), F.struct("published_at", "id")).alias("rate"))

    amount = F.col("amount").try_cast(_AMOUNT)
    once = purchases.where("purchase_time IS NOT NULL").dropDuplicates(["purchase_id"])
    sold = once.groupBy(currency, utc_date("purchase_time").alias("date")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast(_AMOUNT).alias("gross"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).cast(_AMOUNT).alias("refunds"),
    )
    # One row at most per currency and date on either side, so a currency's window is as long as the calendar.
    upto = Window.partitionBy("currency").orderBy("date", F.col("purchases").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rated = sold.unionByName(published, allowMissingColumns=True).withColumn("rate", F.last("rate", ignorenulls=True).over(upto))
    rate = F.when(F.col("currency") == "EUR", F.lit(1).cast(_RATE)).otherwise(F.col("rate"))
    rated = rated.where("purchases IS NOT NULL").withColumn("rate", rate)
    counted = F.when(F.col("rate").isNotNull(), F.col("purchases")).otherwise(0)
    euros = {name: F.round(F.coalesce(F.sum(F.col(name) * F.col("rate")), F.lit(0)), 2).cast(_CENTS) for name in ("gross", "refunds")}
    daily = rated.groupBy("date").agg(
        F.sum(counted).alias("converted"), F.sum(F.col("purchases") - counted).alias("unconverted"),
        euros["gross"].alias("gross_eur"), euros["refunds"].alias("refunds_eur"),
    )
    return daily.withColumn("net_eur", (F.col("gross_eur") + F.col("refunds_eur")).cast(_CENTS))
