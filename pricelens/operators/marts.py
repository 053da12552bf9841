"""The product marts: the fanned-out pricing mart, true product metrics and the
quote-grain comparison, plus the audits that explain their differences.

The pricing mart is defined as a join of sale lines to catalog rows and then
to competitor quotes, grouped by product and category. Taken literally that
join creates ``lines * m * n`` rows for a product with ``m`` catalog rows in
the category and ``n`` quotes, and the sums come out multiplied by
``f = m * max(n, 1)`` while the means are unaffected. The mart keeps that
multiplication on purpose (it is the established definition of the numbers
downstream), but computes it without building the join: lines, catalog rows
and quotes are each aggregated to product grain first, and the sums are
multiplied by ``f`` afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.operators.joins import dealt_in_parts, left_join_in_parts
from pricelens.operators.rollups import (
    catalog_groups,
    competitor_avg_price,
    quote_stats,
    sales_totals,
)
from pricelens.session import materialize
from pricelens.sources.tables import PricingTables

MART_COLUMNS = ["product_id", "category", "total_demand", "avg_price", "competitor_price", "revenue"]


def _quote_factor(quote_rows: Column) -> Column:
    return F.greatest(F.coalesce(quote_rows, F.lit(0).cast("bigint")), F.lit(1).cast("bigint"))


def fanout_count(catalog_rows: Column, quote_rows: Column) -> Column:
    """``m * max(n, 1)`` as a whole number; beyond the 64-bit range the job fails."""
    return catalog_rows * _quote_factor(quote_rows)


def fanout_scale(catalog_rows: Column, quote_rows: Column) -> Column:
    """``m * max(n, 1)`` as a double, for scaling sums of money."""
    return catalog_rows.cast("double") * _quote_factor(quote_rows).cast("double")


def mart_groups(tables: PricingTables) -> DataFrame:
    """One row per sold catalog ``(product_id, category)`` with the true sale
    totals (``sale_lines, true_demand, avg_price, true_revenue``), the catalog
    row count ``catalog_rows``, the quote count ``quote_rows`` (0 if none), the
    quote mean ``competitor_price`` and the join fan-out, as a whole number
    ``fanout`` and as a double ``fanout_scale``. Whole numbers beyond the
    64-bit range raise an error rather than give a wrong total."""
    sales = sales_totals(tables.transactions)
    groups = catalog_groups(tables.products)
    quotes = quote_stats(tables.competitors)
    joined = sales.join(groups, "product_id", "inner").join(quotes, "product_id", "left")
    return joined.select(
        "product_id",
        "category",
        "sale_lines",
        F.col("total_demand").alias("true_demand"),
        "avg_price",
        F.col("revenue").alias("true_revenue"),
        "catalog_rows",
        F.coalesce(F.col("quote_rows"), F.lit(0).cast("bigint")).alias("quote_rows"),
        "competitor_price",
        fanout_count(F.col("catalog_rows"), F.col("quote_rows")).alias("fanout"),
        fanout_scale(F.col("catalog_rows"), F.col("quote_rows")).alias("fanout_scale"),
    )


def pricing_mart(tables: PricingTables) -> DataFrame:
    """The pricing mart: per sold catalog product and category, fan-out included.

    ``total_demand`` and ``revenue`` are the true sums multiplied by the join
    fan-out ``m * max(n, 1)``; ``avg_price`` and ``competitor_price`` are the
    plain means of line and quote prices. Unsold catalog products and sales of
    unknown ids give no row; a NULL category is a group of its own.
    """
    g = mart_groups(tables)
    return g.select(
        "product_id",
        "category",
        (F.col("fanout") * F.col("true_demand")).alias("total_demand"),
        "avg_price",
        "competitor_price",
        (F.col("fanout_scale") * F.col("true_revenue")).alias("revenue"),
    )


def fanout_row_counts(tables: PricingTables) -> DataFrame:
    """Per mart group: sale lines, catalog rows ``m``, quote rows ``n`` and the rows
    ``lines * m * max(n, 1)`` that the literal sales-to-quotes join would create."""
    g = mart_groups(tables)
    return g.select(
        "product_id",
        "category",
        "sale_lines",
        "catalog_rows",
        "quote_rows",
        (F.col("sale_lines") * F.col("fanout")).alias("joined_rows"),
    )


def fanout_audit(tables: PricingTables) -> DataFrame:
    """The mart's fanned-out demand and revenue next to the true totals of each row."""
    g = mart_groups(tables)
    return g.select(
        "product_id",
        "category",
        "fanout",
        (F.col("fanout") * F.col("true_demand")).alias("total_demand"),
        "true_demand",
        (F.col("fanout_scale") * F.col("true_revenue")).alias("revenue"),
        "true_revenue",
    )


def product_metrics(tables: PricingTables) -> DataFrame:
    """True per-product metrics without fan-out.

    One row per non-null product id of the sale lines, known to the catalog or
    not, repeated once per catalog row of the id (NULL category and list price
    when the catalog lacks it). Sums are 0 when nothing contributes; the
    competitor mean is NULL for unquoted products.
    """
    sales = sales_totals(tables.transactions).select(
        "product_id",
        F.coalesce(F.col("total_demand"), F.lit(0).cast("bigint")).alias("total_demand"),
        "avg_price",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    )
    catalog = tables.products.select("product_id", "category", "list_price")
    return (
        sales.join(catalog, "product_id", "left")
        .join(competitor_avg_price(tables.competitors), "product_id", "left")
        .select(
            "product_id",
            "total_demand",
            "avg_price",
            "revenue",
            "category",
            "list_price",
            "competitor_avg_price",
        )
    )


def quote_comparison(tables: PricingTables) -> DataFrame:
    """True product metrics next to each single competitor quote.

    One row per (catalog row, quote row) of every sold catalog product, with
    ``competitor_price`` the quote's own price; an unquoted product keeps one
    row per catalog row with a NULL quote. Sums are never multiplied.

    The product-grain side is stored first and the quotes are attached in parts
    (see :func:`left_join_in_parts`). Both sides of the join are then shuffled
    for it alone, which is what lets adaptive execution split a product with
    very many quotes across tasks.
    """
    sales = sales_totals(tables.transactions).drop("sale_lines")
    sold = materialize(sales.join(tables.products.select("product_id", "category"), "product_id", "inner"), "sold")
    quotes = tables.competitors.select("product_id", F.col("price").alias("competitor_price"))
    return left_join_in_parts(sold, quotes, "product_id").select(*MART_COLUMNS)


def collapse_quotes(df: DataFrame, order_by: str | None = None) -> DataFrame:
    """Collapse quote-grain analytics rows to one row per product.

    Applies only to input that has ``competitor_price`` and lacks
    ``competitor_avg_price``; other input is returned unchanged. Demand, mean
    price and revenue agree on all rows of a product, so the first non-null
    value is taken; the quote prices are averaged. A product listed under
    several categories keeps the smallest one, so reruns agree.

    Rows have no order of their own in Spark; with ``order_by`` (a column such
    as a file line number) each value is instead the one of the earliest row
    where it is not NULL.
    """
    if "competitor_price" not in df.columns or "competitor_avg_price" in df.columns:
        return df

    def first(name: str) -> Column:
        if order_by is None:
            return F.first(name, ignorenulls=True)
        return F.min_by(F.col(name), F.when(F.col(name).isNotNull(), F.col(order_by)))

    return (
        df.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            (F.min("category") if order_by is None else first("category")).alias("category"),
            first("total_demand").alias("total_demand"),
            first("avg_price").alias("avg_price"),
            first("revenue").alias("revenue"),
            F.avg("competitor_price").alias("competitor_avg_price"),
        )
    )


def sales_catalog_join(tables: PricingTables) -> DataFrame:
    """Sale lines joined to their catalog rows by exact product id.

    Sales of unknown ids and unsold catalog rows drop out; a line whose id has
    ``k`` catalog rows appears ``k`` times. The lines of products with a large
    share of the sales are spread over several tasks.
    """
    tx = tables.transactions
    listed = tables.products.select("product_id", "product_name", "category", "list_price")
    lines, listed = dealt_in_parts(tx, listed, "product_id", "transaction_id")
    return lines.join(listed, ["product_id", "part"]).select(*tx.columns, "product_name", "category", "list_price")


def category_sales_summary(tables: PricingTables) -> DataFrame:
    """Per catalog category: sold products, true demand and revenue, and the
    category's share of all true revenue.

    Counted over distinct sold ``(product_id, category)`` pairs, so a repeated
    catalog row does not count twice, while a product listed under two
    categories counts in both. The grand total is the sum over the categories.
    """
    groups = mart_groups(tables)
    per_category = groups.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("true_demand").alias("true_demand"),
        F.sum("true_revenue").alias("true_revenue"),
    )
    # One row per category reaches this window, so summing them in one task is cheap.
    total = F.sum("true_revenue").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.when(total != 0, F.col("true_revenue") / total)
    return per_category.select("category", "products", "true_demand", "true_revenue", share.alias("revenue_share"))
