"""The usual range of each product's selling prices, answered from stored monthly summaries.

A summary is a quantile sketch of one product's prices in one month. Sketches
of several months merge into one, so any span is answered without reading the
sale lines again, and a new month adds its own summaries only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch size. Ranks are then off by about 0.2 %; up to this many prices are kept exactly.
SKETCH_SIZE = 1600


def monthly_price_summaries(transactions: DataFrame) -> DataFrame:
    """``(product_id, month, lines, prices)``: how many priced sale lines, and the sketch of their prices."""
    return (
        transactions.where("product_id is not null and transaction_date is not null and price is not null")
        .groupBy("product_id", F.trunc("transaction_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("prices"))
    )


def price_bands(
    summaries: DataFrame, spans: Sequence[int] = (1, 3, 12), ranks: tuple[float, float, float] = (0.1, 0.5, 0.9)
) -> DataFrame:
    """Low, middle and high price per product over the latest ``spans`` months.

    Every span ends with the latest month of any product; products without a line in a span have no row for it.
    """
    latest = summaries.agg(F.max("month")).scalar()
    merged = (
        summaries.withColumn("age", F.months_between(latest, "month"))
        .withColumn("months", F.explode(F.array(*map(F.lit, spans))))
        .where("age < months")
        .groupBy("product_id", "months")
        .agg(F.sum("lines").alias("lines"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"))
    )
    return merged.select(
        "product_id", "months", "lines",
        *(F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in zip(("low", "middle", "high"), ranks)),
    )
