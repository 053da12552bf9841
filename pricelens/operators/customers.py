"""When customers buy: spells of regular purchases and the pauses between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchase_cycles(transactions: DataFrame, max_pause_days: int = 30) -> DataFrame:
    """One row per customer and spell of purchases at most ``max_pause_days`` apart.

    Sale lines are first summed per customer and date, so even the busiest account enters the window
    with no more rows than there are dates. Lines without customer or date, or with no units, don't count.
    """
    days = (
        transactions.where("customer_id is not null and transaction_date is not null and quantity > 0")
        .groupBy("customer_id", F.col("transaction_date").alias("day"))
        .agg(F.sum(F.col("price") * F.col("quantity")).alias("spend"))
    )
    in_order = Window.partitionBy("customer_id").orderBy("day")
    pause = F.date_diff("day", F.lag("day").over(in_order))
    return (
        days.withColumn("pause", pause)
        .withColumn("opens", F.col("pause").isNull() | (F.col("pause") > max_pause_days))
        .withColumn("cycle", F.sum(F.col("opens").cast("int")).over(in_order).cast("int"))
        .groupBy("customer_id", "cycle")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("purchase_days"),
            F.max(F.when(F.col("opens"), F.col("pause"))).alias("pause_days"),
            F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
        )
    )
