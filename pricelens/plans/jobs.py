"""The stored steps of a pricing deployment.

``raw_ingest`` -> ``mart_build`` -> ``pricing_model_run`` is one refresh
(``pricing_refresh``); the served table reads the stored mart and the saved
recommendations. Every job writes below a :class:`~pricelens.sources.layout.Layout`
and replaces its output in full, so a rerun, including one after a failed
run, gives the same outputs. Readers keep the previous output until the new
one is complete. A failing step raises and leaves its own output and those of
later steps as they were.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens import schemas
from pricelens.operators.cleaning import clean_mart, labelled_catalog, labelled_quotes, labelled_sales, quarantined
from pricelens.operators.marts import pricing_mart, product_metrics
from pricelens.operators.quality import quality_report
from pricelens.operators.releases import price_changes
from pricelens.operators.scoring import recommend_price
from pricelens.operators.serving import served_table
from pricelens.session import dropping_shuffles, materialize
from pricelens.sources.files import csv_scan, csv_sink, optional_scan, parquet_scan, parquet_sink, parquet_sink_usable
from pricelens.sources.layout import SOURCE_NAMES, Layout
from pricelens.sources.loader import PROCESSED_FILES, load_analytics
from pricelens.sources.tables import PricingTables, read_source

# Names under which the SQL export registers the processed copies.
SQL_TABLE_NAMES = {"transaction_lines": "transactions", "products": "products", "competitor_quotes": "competitors"}
# Names of the pass-through staging views the mart is built from.
STAGING_VIEWS = {
    "transaction_lines": "stg_transactions",
    "products": "stg_products",
    "competitor_quotes": "stg_competitors",
}


def pricing_mart_sql() -> str:
    """The mart query text, written over ``transactions``, ``products`` and ``competitors``."""
    return resources.files("pricelens.plans").joinpath("pricing_mart.sql").read_text()


def raw_ingest(
    spark: SparkSession,
    raw_dir: str,
    layout: Layout,
    preview_rows: int = 5,
    echo: bool = True,
    fmt: str = "parquet",
    multi_line: bool = True,
) -> DataFrame:
    """Copy the three raw sources, typed and unchanged, to the processed folder.

    The sources are Parquet, or headed CSV with ``fmt="csv"``; ``multi_line``
    tells whether CSV values may hold line breaks. Nothing is cleaned,
    deduplicated or filtered. Some rows of each source are shown when ``echo``
    is set. Returns ``(table_name, rows_read, rows_written)``;
    rows read are counted while the copy is written, rows written are counted
    from the copy itself.
    """
    report = []
    for name in SOURCE_NAMES:
        source = read_source(spark, raw_dir, name, fmt, multi_line)
        if echo and preview_rows > 0:
            source.limit(preview_rows).show(truncate=False)
        seen = Observation(f"ingest_{name}")
        parquet_sink(source.observe(seen, F.count(F.lit(1)).alias("rows")), layout.processed(name))
        written = parquet_scan(spark, layout.processed(name)).count()
        report.append((name, int(seen.get["rows"]), int(written)))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint")


def register_processed(spark: SparkSession, layout: Layout, names: dict[str, str]) -> PricingTables:
    """Register the processed copies as temporary views under ``names``."""
    tables = layout.read_processed(spark)
    frames = {"transaction_lines": tables.transactions, "products": tables.products, "competitor_quotes": tables.competitors}
    for source, view in names.items():
        frames[source].createOrReplaceTempView(view)
    return tables


def sql_export(
    spark: SparkSession,
    layout: Layout,
    sql_text: str | None = None,
    out_path: str | None = None,
    schema: StructType | None = schemas.MART,
) -> DataFrame:
    """Run SQL text over the processed copies and save the result as a headed CSV.

    The copies are registered as ``transactions``, ``products`` and
    ``competitors``; the text runs as given (default: the mart query). The
    result replaces the previous export and is returned as read back, typed
    with ``schema`` (the mart's by default; ``None`` takes the result's own).
    """
    register_processed(spark, layout, SQL_TABLE_NAMES)
    result = spark.sql(sql_text if sql_text is not None else pricing_mart_sql())
    path = out_path if out_path is not None else layout.analytics_file
    csv_sink(result, path)
    return csv_scan(spark, path, schema if schema is not None else result.schema)


def mart_build(spark: SparkSession, layout: Layout) -> DataFrame:
    """Build the pricing mart from pass-through staging views and store it in full.

    Returns the stored mart as read back.
    """
    register_processed(spark, layout, STAGING_VIEWS)
    staged = PricingTables(
        spark.table(STAGING_VIEWS["transaction_lines"]),
        spark.table(STAGING_VIEWS["products"]),
        spark.table(STAGING_VIEWS["competitor_quotes"]),
    )
    # Stored in product-id order: each file and row group then covers a narrow
    # id range, so a lookup by id reads only the row groups that can hold it.
    mart = pricing_mart(staged).repartitionByRange("product_id").sortWithinPartitions("product_id")
    parquet_sink(mart, layout.mart)
    return stored_mart(spark, layout)


def stored_mart(spark: SparkSession, layout: Layout) -> DataFrame:
    """The whole stored mart."""
    return parquet_scan(spark, layout.mart)


def mart_quality_tests(spark: SparkSession, layout: Layout) -> DataFrame:
    """The five column rules of the mart, run on the stored mart; all rules reported."""
    return quality_report(stored_mart(spark, layout))


def pricing_model_run(spark: SparkSession, layout: Layout, expect_source: str | None = None) -> DataFrame:
    """Score the first available pricing input and save the recommendations.

    ``expect_source`` (one of the loader's source names) makes the run fail
    unless the input came from that source. Returns the saved file read back.
    """
    loaded = load_analytics(spark, layout)
    if expect_source is not None and loaded.source != expect_source:
        raise RuntimeError(f"pricing inputs came from {loaded.source}, expected {expect_source}")
    csv_sink(recommend_price(loaded.frame), layout.recommendations)
    return csv_scan(spark, layout.recommendations, schemas.RECOMMENDATIONS)


def fallback_pricing_run(spark: SparkSession, layout: Layout) -> DataFrame:
    """The scoring run with neither a stored mart nor an analytics file: true
    product metrics from the processed copies, scored and saved."""
    return pricing_model_run(spark, layout, expect_source=PROCESSED_FILES)


class QualityGateError(RuntimeError):
    """The stored mart broke a column rule and the refresh was asked to stop."""


def _require_quality(mart: DataFrame) -> None:
    """Raise unless ``mart`` keeps all five column rules."""
    failed = quality_report(mart).where(~F.col("passed"))
    broken = [f"{r.rule}({r.column_name})={r.failures}" for r in failed.collect()]
    if broken:
        raise QualityGateError("stored mart breaks " + ", ".join(broken))


def clean_mart_build(spark: SparkSession, layout: Layout) -> DataFrame:
    """Clean the processed copies, set aside what cannot be used, and store a mart of the rest.

    Writes a cleaned copy of each source and the quarantined rows with their
    source and reason. The new mart replaces the stored one only if it keeps
    all column rules. Returns the stored mart read back.
    """
    tables = layout.read_processed(spark)
    catalog = materialize(labelled_catalog(tables.products), "labelled-products")
    labelled = {
        "transaction_lines": labelled_sales(tables.transactions, catalog),
        "products": catalog,
        "competitor_quotes": labelled_quotes(tables.competitors, catalog),
    }
    with dropping_shuffles(spark):
        unusable = {name: parquet_sink_usable(rows, layout.cleaned(name)) for name, rows in labelled.items()}
    parquet_sink(quarantined(unusable), layout.quarantine)
    mart = clean_mart(layout.read_cleaned(spark)).repartitionByRange("product_id").sortWithinPartitions("product_id")
    parquet_sink(mart, layout.mart, check=_require_quality)
    return stored_mart(spark, layout)


def pricing_refresh(
    spark: SparkSession, layout: Layout, quality_gate: bool = False, true_totals: bool = False
) -> DataFrame:
    """Rebuild and store the mart, then score it and save the recommendations.

    With ``quality_gate`` the mart's column rules run on the stored mart first,
    and a failing rule stops the refresh before the recommendations are
    replaced. With ``true_totals`` the prices are scored from the true product
    metrics, free of the mart's join fan-out; the mart is stored all the same.
    Returns the saved recommendations read back.
    """
    mart_build(spark, layout)
    if quality_gate:
        _require_quality(stored_mart(spark, layout))
    if true_totals:
        # Stored, as scoring reads its input twice: its rows, and their category means.
        metrics = materialize(product_metrics(layout.read_processed(spark)), "metrics")
        csv_sink(recommend_price(metrics), layout.recommendations)
        return csv_scan(spark, layout.recommendations, schemas.RECOMMENDATIONS)
    return pricing_model_run(spark, layout)


def price_release(spark: SparkSession, layout: Layout, relabel_share: float = 0.01) -> DataFrame:
    """Refresh the mart and the price list, and list which prices moved enough to relabel.

    The new list is compared with the one published before, which stays readable until and after it is
    replaced; without one every row is new. Returns the saved list of changes read back.
    """
    published = optional_scan(spark, layout.recommendations, schemas.RECOMMENDATIONS)
    if published is None:
        published = spark.createDataFrame([], schemas.RECOMMENDATIONS)
    parquet_sink(price_changes(published, pricing_refresh(spark, layout), relabel_share), layout.price_changes)
    return parquet_scan(spark, layout.price_changes)


def load_served_table(
    spark: SparkSession,
    layout: Layout,
    categories: Sequence[str] | None = None,
    demand_range: tuple[float, float] | None = None,
) -> DataFrame:
    """The served table: the stored mart with saved suggested prices attached when
    the file exists, then the selections (default: non-null category and demand)."""
    mart = stored_mart(spark, layout)
    recs = optional_scan(spark, layout.recommendations, schemas.RECOMMENDATIONS)
    return served_table(mart, recs, categories, demand_range)


def dashboard_refresh(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rerun the full refresh, drop cached copies of its outputs and serve again."""
    pricing_refresh(spark, layout)
    spark.catalog.refreshByPath(layout.mart)
    spark.catalog.refreshByPath(layout.recommendations)
    return load_served_table(spark, layout)
