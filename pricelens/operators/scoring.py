"""Scoring: category demand baselines, the guarded price rule and its audits.

The category mean is an aggregate joined back by category rather than a
window partitioned by category: a window sends all rows of a category to one
task, while the aggregate is combined on the map side and the join back is
broadcast (or skew-split) by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import pricing as P
from pricelens.policy import PricingPolicy

DEFAULT_POLICY = PricingPolicy()

RECOMMENDATION_COLUMNS = [
    "product_id",
    "category",
    "total_demand",
    "avg_price",
    "competitor_avg_price",
    "demand_factor",
    "suggested_price",
]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Name the competitor mean ``competitor_avg_price``, whichever input shape it came in."""
    if "competitor_avg_price" not in df.columns and "competitor_price" in df.columns:
        return df.withColumnRenamed("competitor_price", "competitor_avg_price")
    return df


def category_demand_means(df: DataFrame) -> DataFrame:
    """Per non-null category: ``category_avg_demand``, the mean non-null demand."""
    return (
        df.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.avg("total_demand").alias("category_avg_demand"))
    )


def with_category_avg_demand(df: DataFrame) -> DataFrame:
    """Add ``category_avg_demand`` to every row: the mean demand of the rows of its
    category, the row itself included. NULL for a NULL category."""
    means = category_demand_means(df)
    return df.join(means, "category", "left").select(*df.columns, "category_avg_demand")


def category_avg_demand(mart: DataFrame) -> DataFrame:
    """Each mart row with the demand baseline its demand factor divides by."""
    return with_category_avg_demand(mart).select(
        "product_id", "category", "total_demand", "category_avg_demand"
    )


def price_components(df: DataFrame, policy: PricingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every intermediate value of the guarded price rule, one row per input row."""
    base = with_category_avg_demand(normalize_columns(df))
    factor = P.demand_factor(F.col("total_demand"), F.col("category_avg_demand"))
    bench = P.benchmark_price(F.col("competitor_avg_price"), F.col("avg_price"))
    staged = base.select(
        "product_id",
        "category",
        "total_demand",
        "avg_price",
        "competitor_avg_price",
        "category_avg_demand",
        factor.alias("demand_factor"),
        bench.alias("benchmark_price"),
    )
    blended = P.blended_price(F.col("benchmark_price"), F.col("avg_price"), policy)
    staged = staged.withColumn("suggested_base", blended)
    staged = staged.withColumn(
        "adjusted_price", P.demand_adjust(F.col("suggested_base"), F.col("demand_factor"), policy)
    )
    staged = staged.withColumn("min_price", P.price_floor(F.col("avg_price"), policy))
    staged = staged.withColumn("max_price", P.price_cap(F.col("benchmark_price"), policy))
    return staged.withColumn(
        "suggested_price",
        P.clamp_price(F.col("adjusted_price"), F.col("min_price"), F.col("max_price")),
    )


def recommend_price(df: DataFrame, policy: PricingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Score rows with the guarded price rule; one output row per input row.

    Takes the pricing mart, true product metrics, quote-grain rows or collapsed
    rows alike: a ``competitor_price`` column is read as the competitor mean.
    """
    return price_components(df, policy).select(*RECOMMENDATION_COLUMNS)


def guardrail_conflicts(df: DataFrame, policy: PricingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Rows whose floor lies above the cap, where the cap wins and the price ends
    below the floor (the benchmark is below ``floor/cap`` of the mean price)."""
    comp = price_components(df, policy)
    return comp.where(F.col("min_price") > F.col("max_price")).select(
        "product_id",
        "category",
        "avg_price",
        "benchmark_price",
        "adjusted_price",
        "min_price",
        "max_price",
        "suggested_price",
    )


def guardrail_summary(df: DataFrame, policy: PricingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per category: rows the guardrails cap, floor, leave inside or cannot score."""
    comp = price_components(df, policy)
    scored = F.col("suggested_price").isNotNull()
    crossed = F.col("min_price") > F.col("max_price")
    capped = scored & (crossed | (F.col("adjusted_price") > F.col("max_price")))
    floored = scored & (F.col("min_price") <= F.col("max_price")) & (
        F.col("adjusted_price") < F.col("min_price")
    )
    return comp.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~scored).alias("unscored"),
        F.count_if(F.coalesce(capped, F.lit(False))).alias("capped"),
        F.count_if(F.coalesce(floored, F.lit(False))).alias("floored"),
        F.count_if(
            scored & ~F.coalesce(capped, F.lit(False)) & ~F.coalesce(floored, F.lit(False))
        ).alias("inside"),
    )


def category_price_summary(recommendations: DataFrame) -> DataFrame:
    """Per category: mean current and suggested prices and the mean relative change."""
    change = F.when(
        F.col("suggested_price").isNotNull() & F.col("avg_price").isNotNull() & (F.col("avg_price") != 0),
        F.col("suggested_price") / F.col("avg_price") - F.lit(1.0),
    )
    return recommendations.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("suggested_price").alias("scored_rows"),
        F.avg("avg_price").alias("mean_avg_price"),
        F.avg("suggested_price").alias("mean_suggested_price"),
        F.avg(change).alias("mean_change"),
    )


def competitor_price_gap(mart: DataFrame) -> DataFrame:
    """How far our mean selling price sits above (+) or below (-) the competitor mean."""
    usable = (
        F.col("avg_price").isNotNull()
        & F.col("competitor_price").isNotNull()
        & (F.col("competitor_price") != 0)
    )
    return mart.where(usable).select(
        "product_id",
        "category",
        "avg_price",
        "competitor_price",
        (F.col("avg_price") / F.col("competitor_price") - F.lit(1.0)).alias("gap_ratio"),
    )
