"""The three raw sources as typed DataFrames.

Sources are read with their declared schemas, so a delivered file whose types
drift fails at read time. Nothing is cleaned: ids are compared as exact
strings downstream and every repeated row counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricelens import schemas
from pricelens.sources.files import csv_source


@dataclass(frozen=True)
class PricingTables:
    """Sale lines, the product catalog and competitor quotes."""

    transactions: DataFrame
    products: DataFrame
    competitors: DataFrame


def read_source(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """One source table, ``{data_dir}/{name}.{fmt}``, with its declared schema.

    ``fmt`` is ``"parquet"`` or ``"csv"`` (see :func:`~pricelens.sources.files.csv_source`,
    also for ``multi_line``).
    """
    schema = schemas.SOURCE_SCHEMAS[name]
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return csv_source(spark, path, schema, multi_line)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, data_dir: str) -> PricingTables:
    """The three sources stored as Parquet under ``data_dir``."""
    return PricingTables(
        transactions=read_source(spark, data_dir, "transaction_lines"),
        products=read_source(spark, data_dir, "products"),
        competitors=read_source(spark, data_dir, "competitor_quotes"),
    )
