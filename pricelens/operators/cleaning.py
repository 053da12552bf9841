"""Clean sources: ids and categories in one spelling, no repeated rows, unusable rows set aside.

Product ids lose outer spaces and become upper case, categories lose outer
spaces and become lower case; empty ones become NULL. Rows then equal in every
column are kept once. Each source comes back with a ``reason`` column that
says why a row cannot be used, NULL for rows that can.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import dealt_in_parts
from pricelens.operators.rollups import quote_stats, sales_totals
from pricelens.sources.tables import PricingTables

NO_PRODUCT = "no product id"
NO_CATEGORY = "no category"
SEVERAL_CATEGORIES = "several categories"
NO_QUANTITY = "no quantity"
NO_PRICE = "no price"
NOT_IN_CATALOG = "not in the catalog"


def _filled(text: Column) -> Column:
    return F.nullif(F.trim(text), F.lit(""))


def _product_id() -> Column:
    return F.upper(_filled(F.col("product_id")))


def _first_reason(*reasons: tuple[Column, str]) -> Column:
    """The text of the first condition that holds."""
    return F.coalesce(*(F.when(broken, F.lit(text)) for broken, text in reasons))


def labelled_catalog(products: DataFrame) -> DataFrame:
    """The distinct catalog rows with a reason; an id with several categories loses all its rows."""
    rows = products.withColumns(
        {"product_id": _product_id(), "category": F.lower(_filled(F.col("category")))}
    ).distinct()
    several = (
        rows.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg((F.min("category") != F.max("category")).alias("several"))
        .where("several")
    )
    return rows.join(several, "product_id", "left").select(
        *products.columns,
        _first_reason(
            (F.col("product_id").isNull(), NO_PRODUCT),
            (F.col("category").isNull(), NO_CATEGORY),
            (F.col("several"), SEVERAL_CATEGORIES),
        ).alias("reason"),
    )


def _labelled(rows: DataFrame, catalog: DataFrame, row_id: str, *missing: tuple[str, str]) -> DataFrame:
    """Distinct rows of a source that refers to the labelled ``catalog``; ``missing`` lists columns that must be present.

    Rows are dealt to tasks by product, those of frequent products also by
    ``row_id``. Equal rows meet there and so do rows and their catalog entry,
    so a row moves once.
    """
    known = catalog.where(F.col("reason").isNull()).select("product_id", F.lit(True).alias("known")).distinct()
    dealt, known = dealt_in_parts(rows.withColumn("product_id", _product_id()), known, "product_id", row_id)
    clean = dealt.repartition("product_id", "part").distinct()
    return clean.join(known, ["product_id", "part"], "left").select(
        *rows.columns,
        _first_reason(
            (F.col("product_id").isNull(), NO_PRODUCT),
            *((F.col(name).isNull(), reason) for name, reason in missing),
            (F.col("known").isNull(), NOT_IN_CATALOG),
        ).alias("reason"),
    )


def labelled_sales(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """The distinct sale lines with a reason."""
    return _labelled(transactions, catalog, "transaction_id", ("quantity", NO_QUANTITY), ("price", NO_PRICE))


def labelled_quotes(competitors: DataFrame, catalog: DataFrame) -> DataFrame:
    """The distinct competitor quotes with a reason."""
    return _labelled(competitors, catalog, "competitor_id", ("price", NO_PRICE))


def quarantined(labelled: Mapping[str, DataFrame]) -> DataFrame:
    """``(source, reason, row)`` of all unusable rows; ``row`` holds the cleaned row as JSON, NULLs included."""
    parts = [
        rows.where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("source"),
            "reason",
            F.to_json(F.struct(*(c for c in rows.columns if c != "reason")), {"ignoreNullFields": "false"}).alias("row"),
        )
        for name, rows in labelled.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def clean_mart(tables: PricingTables) -> DataFrame:
    """One row per product with a sale line, from cleaned sources.

    Neither quotes nor repeated catalog rows multiply anything: every source is
    reduced to one row per product before it is joined.
    """
    catalog = tables.products.select("product_id", "category").distinct()
    quotes = quote_stats(tables.competitors).select("product_id", "competitor_price")
    return (
        sales_totals(tables.transactions)
        .join(catalog, "product_id")
        .join(quotes, "product_id", "left")
        .select("product_id", "category", "total_demand", "avg_price", "competitor_price", "revenue")
    )
