"""The served pricing table and the views read from it: filters, lookups,
selector choices, top-k charts and per-product headlines.

The served table is the stored mart with saved suggested prices attached by
product id. Filters act after scoring, so they never change a category mean
or a suggested price.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import returns as R
from pricelens.functions.display import format_percent, format_price

SUMMARY_COLUMNS = ["product_id", "category", "total_demand", "avg_price", "competitor_price", "revenue"]


def attach_suggestions(mart: DataFrame, recommendations: DataFrame | None) -> DataFrame:
    """Mart rows with ``suggested_price`` joined by product id.

    A mart row appears once per recommendation row of its id, or once with a
    NULL price when there is none. Without recommendations the mart is served
    as it is, with no ``suggested_price`` column.
    """
    if recommendations is None:
        return mart
    recs = recommendations.select("product_id", "suggested_price")
    return mart.join(recs, "product_id", "left").select(*mart.columns, "suggested_price")


def category_filter(df: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Keep rows of the listed categories (exact strings).

    ``None`` (no selection made) keeps every non-null category; an empty list
    keeps every row, NULL categories included.
    """
    if categories is None:
        return df.where(F.col("category").isNotNull())
    if len(categories) == 0:
        return df
    return df.where(F.col("category").isin(list(categories)))


def demand_filter(df: DataFrame, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Keep rows with ``lo <= total_demand <= hi``; unknown demand drops out.

    An absent bound is open, so the default keeps every row with a demand.
    """
    cond = F.col("total_demand").isNotNull()
    if lo is not None:
        cond = cond & (F.col("total_demand") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("total_demand") <= F.lit(hi))
    return df.where(cond)


def served_table(
    mart: DataFrame,
    recommendations: DataFrame | None = None,
    categories: Sequence[str] | None = None,
    demand_range: tuple[float, float] | None = None,
) -> DataFrame:
    """The served pricing table: suggestions attached, then the selections applied."""
    table = category_filter(attach_suggestions(mart, recommendations), categories)
    lo, hi = demand_range if demand_range is not None else (None, None)
    return demand_filter(table, lo, hi)


def product_summary(df: DataFrame, product_id: str) -> DataFrame:
    """Every served row of one product (exact id), with the six summary columns."""
    return df.where(F.col("product_id") == F.lit(product_id)).select(*SUMMARY_COLUMNS)


def has_rows(df: DataFrame) -> DataFrame:
    """One row, ``has_rows``: whether ``df`` has any row. Reads at most one row."""
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows"))


def demand_bounds(df: DataFrame) -> DataFrame:
    """Least and greatest known demand over all rows: the demand selector's bounds."""
    return df.agg(F.min("total_demand").alias("min_demand"), F.max("total_demand").alias("max_demand"))


def distinct_categories(df: DataFrame) -> DataFrame:
    """Distinct non-null categories in code-point order."""
    return df.where(F.col("category").isNotNull()).select("category").distinct().orderBy("category")


def distinct_products(df: DataFrame) -> DataFrame:
    """Distinct product ids in code-point order."""
    return df.select("product_id").distinct().orderBy("product_id")


def _demand_order():
    return [F.col("total_demand").desc_nulls_last(), F.col("product_id").asc_nulls_last()]


def top_demand(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest demand, ties broken by product id."""
    return df.orderBy(*_demand_order()).limit(k).select("product_id", "total_demand", "avg_price")


def top_demand_by_category(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-demand rows of every category, ranked from 1.

    The rank filter lets Spark keep only the top ``k`` rows per category in
    each task before the shuffle, so a large category costs ``k`` rows per task.
    """
    w = Window.partitionBy("category").orderBy(*_demand_order())
    return (
        df.select("category", "product_id", "total_demand", "avg_price", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "total_demand", "avg_price")
    )


def headline_rows(df: DataFrame) -> DataFrame:
    """Per product, its first served row: by category, then suggested price with
    NULL last. The panel headlines read their values from this row. A table
    served without recommendations gives NULL suggested prices."""
    if "suggested_price" not in df.columns:
        df = df.withColumn("suggested_price", F.lit(None).cast("double"))
    order_key = F.struct(
        F.col("category"),
        F.col("suggested_price").isNull(),
        F.col("suggested_price"),
    )
    value = F.struct(*[c for c in df.columns if c != "product_id"])
    return df.groupBy("product_id").agg(F.min_by(value, order_key).alias("h")).select("product_id", "h.*")


def product_headline(df: DataFrame) -> DataFrame:
    """Per served product: the suggested price and revenue of its first row."""
    return headline_rows(df).select("product_id", "category", "suggested_price", "revenue")


def display_prices(headline: DataFrame) -> DataFrame:
    """Each headline suggested price as dollar text with two decimals."""
    return headline.select(
        "product_id", "suggested_price", format_price(F.col("suggested_price")).alias("suggested_price_text")
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order: by ``order_by`` (default all
    columns), ascending with NULLs first."""
    cols = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def product_detail_panels(df: DataFrame) -> DataFrame:
    """The product panel of every served product at once: the headline row's
    summary, its suggested price and return, and their display texts."""
    head = headline_rows(df).select(*SUMMARY_COLUMNS, "suggested_price")
    with_rate = R.with_irr(head, R.projected_flows(F.col("revenue")))
    return with_rate.select(
        *SUMMARY_COLUMNS,
        "suggested_price",
        format_price(F.col("suggested_price")).alias("suggested_price_text"),
        "irr",
        format_percent(F.col("irr")).alias("irr_text"),
    )
