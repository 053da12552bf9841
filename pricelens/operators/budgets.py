"""Suggested prices lowered until no category's basket costs more than today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize

#: A category fits its budget if its basket is dearer by no more than this share.
TOLERANCE = 1e-11


def category_cuts(prices: DataFrame) -> DataFrame:
    """``(category, cut)``: the smallest cut of all suggested prices that keeps each category within its budget.

    ``prices`` has ``category, units, avg_price, suggested_price, lowest``. The basket's cost falls with the
    cut along straight lines, ever less steeply as prices reach their ``lowest``. Following the present line
    down to the budget therefore never overshoots, and each step needs one aggregation.
    """
    cuts = prices.select("category").distinct().withColumn("cut", F.lit(0.0))
    falling = F.col("suggested_price") * (1 - F.col("cut")) > F.col("lowest")
    cost, fixed, budget = F.col("falling"), F.col("fixed"), F.col("budget")
    too_dear = (cost > 0) & (cost * (1 - F.col("cut")) + fixed > budget * (1 + TOLERANCE))
    while True:
        baskets = prices.join(cuts, "category").groupBy("category", "cut").agg(
            F.sum(F.when(falling, F.col("units") * F.col("suggested_price")).otherwise(0.0)).alias("falling"),
            F.sum(F.when(falling, 0.0).otherwise(F.col("units") * F.col("lowest"))).alias("fixed"),
            F.sum(F.col("units") * F.col("avg_price")).alias("budget"),
        )
        step = baskets.select(
            "category",
            F.when(too_dear, F.greatest("cut", 1 - (budget - fixed) / cost)).otherwise(F.col("cut")).alias("cut"),
            too_dear.alias("moved"),
        )
        cuts = materialize(step, "category-cuts")
        if cuts.where("moved").isEmpty():
            return cuts.select("category", "cut")


def budgeted_prices(suggested: DataFrame, demand: DataFrame, deepest: float = 0.1) -> DataFrame:
    """Final prices that keep every category's basket at or below its cost at today's mean prices.

    ``suggested`` has ``product_id, category, avg_price, suggested_price``, ``demand`` the ``total_demand`` per
    product. No price is lowered further than ``deepest`` below today's mean price. Rows without a category
    or without prices above 0 are left out.
    """
    units = demand.select("product_id", F.greatest("total_demand", F.lit(0)).cast("long").alias("units"))
    prices = materialize(
        suggested.where("category is not null and suggested_price > 0 and avg_price > 0")
        .join(units, "product_id", "left")
        .select(
            "product_id", "category", F.coalesce("units", F.lit(0).cast("long")).alias("units"), "avg_price", "suggested_price",
            F.least("suggested_price", (1 - deepest) * F.col("avg_price")).alias("lowest"),
        ),
        "budget-prices",
    )
    return prices.join(category_cuts(prices), "category").select(
        "product_id", "category", "units", "suggested_price", "cut",
        F.greatest("lowest", F.col("suggested_price") * (1 - F.col("cut"))).alias("final_price"),
    )
