"""Load pricing inputs from the first source that exists.

The order is: the stored mart, then a saved quote-grain analytics file
(collapsed to one row per product), then product metrics computed from the
processed copies of the sources. Only an absent source falls through; a source
that exists but cannot be read is an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators.marts import collapse_quotes, product_metrics
from pricelens.session import materialize
from pricelens.sources.files import csv_scan, parquet_scan, read_if_present
from pricelens.sources.layout import Layout

STORED_MART = "stored_mart"
ANALYTICS_FILE = "analytics_file"
PROCESSED_FILES = "processed_files"


@dataclass(frozen=True)
class LoadedInputs:
    """The pricing inputs and the name of the source they came from."""

    source: str
    frame: DataFrame


def read_analytics_file(spark: SparkSession, path: str) -> DataFrame:
    """A saved quote-grain analytics CSV, demand as a whole number."""
    df = csv_scan(spark, path, schemas.ANALYTICS_FILE)
    return df.withColumn("total_demand", F.col("total_demand").cast("bigint"))


def load_analytics(spark: SparkSession, layout: Layout) -> LoadedInputs:
    """The first available pricing input under ``layout``."""
    mart = read_if_present(lambda: parquet_scan(spark, layout.mart))
    if mart is not None:
        return LoadedInputs(STORED_MART, mart)
    analytics = read_if_present(lambda: read_analytics_file(spark, layout.analytics_file))
    if analytics is not None:
        return LoadedInputs(ANALYTICS_FILE, collapse_quotes(analytics))
    # Stored, as scoring reads its input twice: its rows, and their category means.
    return LoadedInputs(PROCESSED_FILES, materialize(product_metrics(layout.read_processed(spark)), "metrics"))
