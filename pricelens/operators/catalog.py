"""How sales and quotes cover the catalog: repeated ids, orphans, unsold listings.

Sale lines and quotes are reduced to product grain before they meet the
catalog, so a product holding a large share of all lines costs one row per
map task, not one row per line, in every shuffle and join below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.rollups import sales_totals
from pricelens.sources.tables import PricingTables


def catalog_duplicate_keys(products: DataFrame) -> DataFrame:
    """Catalog ids listed more than once, with how many rows, distinct non-null
    categories and distinct whole rows (NULLs equal to each other) they have."""
    # Exact copies are combined on the map side first, however many there are.
    distinct_rows = products.groupBy(*products.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("product_id")
        .agg(
            F.sum("copies").alias("catalog_rows"),
            F.count_distinct("category").alias("category_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("catalog_rows") > 1)
        .select(
            "product_id",
            F.col("catalog_rows").cast("bigint"),
            F.col("category_count").cast("bigint"),
            F.col("distinct_rows").cast("bigint"),
        )
    )


def _catalog_ids(products: DataFrame) -> DataFrame:
    return products.where(F.col("product_id").isNotNull()).select("product_id").distinct()


def orphan_product_sales(tables: PricingTables) -> DataFrame:
    """Sales of non-null ids the catalog does not have (case or space variants
    included): line count, demand and revenue per id, NULL sums when nothing
    contributes."""
    sales = sales_totals(tables.transactions)
    return sales.join(_catalog_ids(tables.products), "product_id", "left_anti").select(
        "product_id", "sale_lines", "total_demand", "revenue"
    )


def unsold_catalog_products(tables: PricingTables) -> DataFrame:
    """Catalog rows whose id matches no sale line exactly; repeated rows stay."""
    sold = tables.transactions.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return tables.products.join(sold, "product_id", "left_anti")


def catalog_coverage(tables: PricingTables) -> DataFrame:
    """One row: sold, unsold, quoted, unquoted, multi-quoted and orphan ids and lines."""
    catalog = _catalog_ids(tables.products).withColumn("in_catalog", F.lit(True))
    sales = tables.transactions.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    quotes = (
        tables.competitors.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("quotes"))
    )
    ids = sales.join(catalog, "product_id", "full").join(quotes, "product_id", "left")
    in_cat = F.coalesce(F.col("in_catalog"), F.lit(False))
    sold = in_cat & F.col("lines").isNotNull()
    n_quotes = F.coalesce(F.col("quotes"), F.lit(0))
    orphan = ~in_cat & F.col("lines").isNotNull()
    return ids.agg(
        F.count_if(in_cat).alias("catalog_ids"),
        F.count_if(sold).alias("sold_ids"),
        F.count_if(in_cat & ~sold).alias("unsold_ids"),
        F.count_if(in_cat & (n_quotes > 0)).alias("quoted_ids"),
        F.count_if(sold & (n_quotes == 0)).alias("sold_unquoted_ids"),
        F.count_if(sold & (n_quotes >= 2)).alias("multi_quote_ids"),
        F.count_if(orphan & F.col("product_id").isNotNull()).alias("orphan_sale_ids"),
        F.coalesce(F.sum(F.when(orphan, F.col("lines"))), F.lit(0)).cast("bigint").alias("orphan_sale_lines"),
    )


def competitor_company_summary(tables: PricingTables) -> DataFrame:
    """Per competing retailer (names as exact strings, NULL a group of its own):
    quote rows, distinct quoted products, mean quote, and the mean ratio of its
    quotes to our own mean selling price of the product.

    The ratio covers quotes with a price whose product has a known, non-zero
    mean sale price. Quotes are summed per retailer and product before they
    meet our prices, so a product with very many quotes is a few rows by then.
    """
    own = sales_totals(tables.transactions).select("product_id", F.col("avg_price").alias("own_price"))
    quotes = tables.competitors.groupBy("competitor_name", "product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("price").alias("prices"), F.sum("price").alias("price_sum")
    )
    comparable = F.col("own_price") != 0
    return (
        quotes.join(own, "product_id", "left")
        .groupBy("competitor_name")
        .agg(
            F.sum("rows").alias("quote_rows"),
            F.count("product_id").alias("quoted_products"),
            F.try_divide(F.sum("price_sum"), F.sum("prices")).alias("mean_quote_price"),
            F.try_divide(
                F.sum(F.when(comparable, F.col("price_sum") / F.col("own_price"))),
                F.sum(F.when(comparable, F.col("prices"))),
            ).alias("mean_price_ratio"),
        )
    )
