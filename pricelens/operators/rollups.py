"""Per-line and per-product rollups of sale lines and competitor quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_revenue(transactions: DataFrame) -> DataFrame:
    """Every sale line with ``revenue = price * quantity`` (NULL if either is NULL)."""
    return transactions.withColumn("revenue", F.col("price") * F.col("quantity"))


def sales_totals(transactions: DataFrame) -> DataFrame:
    """One row per non-null product id of the sale lines, with SQL sum semantics.

    Columns: ``product_id, sale_lines, total_demand, avg_price, revenue``.
    ``total_demand`` sums the non-null quantities, ``avg_price`` is the mean of
    the non-null line prices (one vote per line, not weighted by quantity) and
    ``revenue`` sums ``price * quantity`` over lines where both are present.
    A sum over no values is NULL. Every line counts, repeats included.
    """
    return (
        transactions.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("sale_lines"),
            F.sum("quantity").alias("total_demand"),
            F.avg("price").alias("avg_price"),
            F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
        )
    )


def sales_rollup(transactions: DataFrame) -> DataFrame:
    """Per product: units sold (0 when no quantity is known) and mean line price."""
    return sales_totals(transactions).select(
        "product_id",
        F.coalesce(F.col("total_demand"), F.lit(0).cast("bigint")).alias("total_demand"),
        "avg_price",
    )


def revenue_rollup(transactions: DataFrame) -> DataFrame:
    """Per product: revenue as the sum of ``price * quantity`` (0 when none is known)."""
    return sales_totals(transactions).select(
        "product_id", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )


def quote_stats(competitors: DataFrame) -> DataFrame:
    """Per product: ``quote_rows`` (NULL prices included) and ``competitor_price``,
    the mean of the non-null quote prices. Dates and company names are ignored."""
    return (
        competitors.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("quote_rows"),
            F.avg("price").alias("competitor_price"),
        )
    )


def competitor_avg_price(competitors: DataFrame) -> DataFrame:
    """Per product: the mean of all its competitor quotes, whatever their date or company."""
    return quote_stats(competitors).select(
        "product_id", F.col("competitor_price").alias("competitor_avg_price")
    )


def catalog_groups(products: DataFrame) -> DataFrame:
    """Per ``(product_id, category)`` of the catalog: ``catalog_rows``, its number of rows.

    Grouped with a map-side combine before the shuffle, so even an id listed
    on a large share of all catalog rows costs one row per task.
    """
    return (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "category")
        .agg(F.count(F.lit(1)).alias("catalog_rows"))
    )
