"""Small hand-built source tables for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricelens import schemas
from pricelens.sources.tables import PricingTables

DAY = dt.date(2026, 3, 1)


def transactions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of ``(product_id, quantity, price)``; ids, customers and dates are filled in."""
    full = [(f"T{i:012d}", pid, f"C{i:010d}", qty, price, DAY) for i, (pid, qty, price) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of ``(product_id, category, list_price)``; names are filled in."""
    full = [(pid, f"Item {pid}", cat, lp) for pid, cat, lp in rows]
    return spark.createDataFrame(full, schemas.PRODUCTS)


def quotes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of ``(product_id, price)``; quote ids, companies and dates are filled in."""
    full = [(f"Q{i:012d}", "Shop", pid, price, DAY) for i, (pid, price) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.COMPETITORS)


def tables(spark: SparkSession, tx: list[tuple], prod: list[tuple], quote: list[tuple]) -> PricingTables:
    return PricingTables(transactions(spark, tx), products(spark, prod), quotes(spark, quote))


def sample(spark: SparkSession) -> PricingTables:
    """Five products, five sale lines and five quotes, three products sold."""
    return tables(
        spark,
        [("P001", 2, 19.99), ("P001", 3, 18.50), ("P002", 1, 49.50), ("P002", 2, 47.00), ("P003", 1, 99.00)],
        [
            ("P001", "Electronics", 19.99),
            ("P002", "Electronics", 49.50),
            ("P003", "Accessories", 99.00),
            ("P004", "Electronics", 69.95),
            ("P005", "Audio", 129.00),
        ],
        [("P001", 18.75), ("P001", 19.25), ("P002", 48.90), ("P002", 50.00), ("P003", 98.50)],
    )


def edge_sources(spark: SparkSession) -> PricingTables:
    """Products covering fan-out, repeated catalog ids, NULLs, unsold and unknown ids."""
    return tables(
        spark,
        [
            ("X1", 2, 10.0), ("X1", 1, 20.0),
            ("X2", 1, 10.0),
            ("X3", 1, 10.0),
            ("X4", None, 10.0),
            ("X9", 1, 10.0),
            (None, 1, 10.0),
        ],
        [("X1", "A", 1.0), ("X2", "A", 1.0), ("X2", "A", 1.0), ("X3", "A", 1.0), ("X3", "B", 1.0),
         ("X4", "A", 1.0), ("X5", "A", 1.0)],
        [("X1", 12.0), ("X1", None), ("X1", 18.0), ("X5", 7.0)],
    )
