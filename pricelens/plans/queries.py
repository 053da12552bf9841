"""Named queries over a folder of source tables.

Each function takes a session and the folder holding ``transaction_lines``,
``products`` and ``competitor_quotes`` as Parquet, and returns a DataFrame.
Queries that store outputs write them to a new folder under the session's
work root (see :func:`pricelens.session.work_root`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators import catalog, marts, monitoring, quality, rollups, scoring, serving
from pricelens.operators import budgets, customers, listings, price_bands, price_levels
from pricelens.plans import jobs
from pricelens.session import fresh_dir, materialize
from pricelens.sources.files import csv_scan, csv_sink
from pricelens.sources.tables import read_source, read_tables
from pricelens.streaming.ledger import StreamedLedger


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.pricing_mart(read_tables(spark, data_dir))


def _shared_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart stored once, for plans that read it in several branches."""
    return materialize(_mart(spark, data_dir), "mart")


def _suggestions_attached(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = _shared_mart(spark, data_dir)
    return serving.attach_suggestions(mart, scoring.recommend_price(mart))


def _dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.category_filter(serving.demand_filter(_suggestions_attached(spark, data_dir)))


# Marts and rollups


def pricing_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pricing mart, join fan-out included."""
    return _mart(spark, data_dir)


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """True per-product metrics with catalog attributes and competitor mean."""
    return marts.product_metrics(read_tables(spark, data_dir))


def quote_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """True product metrics next to each single competitor quote."""
    return marts.quote_comparison(read_tables(spark, data_dir))


def collapse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-grain rows collapsed to one row per product."""
    return marts.collapse_quotes(marts.quote_comparison(read_tables(spark, data_dir)))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and mean line price per product."""
    return rollups.sales_rollup(read_source(spark, data_dir, "transaction_lines"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product."""
    return rollups.revenue_rollup(read_source(spark, data_dir, "transaction_lines"))


def competitor_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean competitor quote per product."""
    return rollups.competitor_avg_price(read_source(spark, data_dir, "competitor_quotes"))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale line with its revenue."""
    return rollups.line_revenue(read_source(spark, data_dir, "transaction_lines"))


def sales_catalog_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines joined to their catalog rows."""
    return marts.sales_catalog_join(read_tables(spark, data_dir))


def fanout_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mart group: the row counts behind the join fan-out."""
    return marts.fanout_row_counts(read_tables(spark, data_dir))


def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fanned-out mart sums next to the true totals."""
    return marts.fanout_audit(read_tables(spark, data_dir))


# Quality and coverage


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows breaking a not-null rule, one row per broken rule."""
    return quality.check_not_null(_mart(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids on more than one mart row."""
    return quality.check_unique(_mart(spark, data_dir))


def product_metrics_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart's five rules run on the true product metrics."""
    return quality.quality_report(marts.product_metrics(read_tables(spark, data_dir)))


def quote_grain_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart's five rules run on the quote-grain rows."""
    return quality.quality_report(marts.quote_comparison(read_tables(spark, data_dir)))


def catalog_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids listed more than once."""
    return catalog.catalog_duplicate_keys(read_source(spark, data_dir, "products"))


def orphan_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of ids the catalog lacks."""
    return catalog.orphan_product_sales(read_tables(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of how sales and quotes cover the catalog."""
    return catalog.catalog_coverage(read_tables(spark, data_dir))


def unsold_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows without any sale line."""
    return catalog.unsold_catalog_products(read_tables(spark, data_dir))


# Scoring


def suggested_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """A guarded suggested price for every mart row."""
    return scoring.recommend_price(_shared_mart(spark, data_dir))


def recommendations_true_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested prices scored from true product metrics."""
    metrics = materialize(marts.product_metrics(read_tables(spark, data_dir)), "product_metrics")
    return scoring.recommend_price(metrics)


def quote_grain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested prices per product and quote, scored on quote-grain rows."""
    rows = materialize(marts.quote_comparison(read_tables(spark, data_dir)), "quote_comparison")
    return scoring.recommend_price(rows)


def collapsed_quote_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested prices scored after collapsing quote-grain rows per product."""
    collapsed = marts.collapse_quotes(marts.quote_comparison(read_tables(spark, data_dir)))
    return scoring.recommend_price(materialize(collapsed, "collapsed_quotes"))


def category_avg_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mart row with its category's mean demand."""
    return scoring.category_avg_demand(_shared_mart(spark, data_dir))


def price_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intermediate value of the price rule per mart row."""
    return scoring.price_components(_shared_mart(spark, data_dir))


def guardrail_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows whose floor lies above the cap."""
    return scoring.guardrail_conflicts(_shared_mart(spark, data_dir))


def guardrail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: capped, floored, inside and unscored rows."""
    return scoring.guardrail_summary(_shared_mart(spark, data_dir))


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: mean current and suggested prices and the mean change."""
    return scoring.category_price_summary(scoring.recommend_price(_shared_mart(spark, data_dir)))


def competitor_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our mean price relative to the competitor mean, per mart row."""
    return scoring.competitor_price_gap(_mart(spark, data_dir))


# Serving


def mart_with_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with suggested prices attached by product id."""
    return _suggestions_attached(spark, data_dir)


def category_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served rows of the Electronics and Audio categories."""
    return serving.category_filter(_suggestions_attached(spark, data_dir), ["Electronics", "Audio"])


def demand_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served rows with total demand between 10 and 1000."""
    return serving.demand_filter(_suggestions_attached(spark, data_dir), 10, 1000)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary rows of product P0000000001."""
    product = "P0000000001"
    mart = materialize(serving.product_summary(_mart(spark, data_dir), product), "product")
    # Every mart row has one recommendation; the summary does not show its price.
    recommendations = mart.select("product_id", F.lit(None).cast("double").alias("suggested_price"))
    return serving.product_summary(serving.served_table(mart, recommendations), product)


def filter_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether Electronics rows with demand 1 to 10 exist."""
    table = serving.category_filter(_suggestions_attached(spark, data_dir), ["Electronics"])
    return serving.has_rows(serving.demand_filter(table, 1, 10))


def demand_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest demand of the unfiltered served table."""
    return serving.demand_bounds(_suggestions_attached(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category selector's choices."""
    return serving.distinct_categories(_suggestions_attached(spark, data_dir))


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product selector's choices after the default selections."""
    return serving.distinct_products(_dashboard_table(spark, data_dir))


def top_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest-demand served rows."""
    return serving.top_demand(_dashboard_table(spark, data_dir))


def top_demand_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest-demand served rows of every category."""
    return serving.top_demand_by_category(_dashboard_table(spark, data_dir))


def product_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per served product: headline suggested price and revenue."""
    return serving.product_headline(_dashboard_table(spark, data_dir))


def display_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline suggested prices as dollar text."""
    return serving.display_prices(serving.product_headline(_dashboard_table(spark, data_dir)))


def product_detail_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product panel of every served product."""
    return serving.product_detail_panels(_dashboard_table(spark, data_dir))


def transactions_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five sale lines in a repeatable order."""
    return serving.preview(read_source(spark, data_dir, "transaction_lines"), 5)


# Returns


# Stored jobs


def csv_sink_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog written as a headed CSV and read back with declared types."""
    path = fresh_dir(spark, "catalog_csv")
    csv_sink(read_source(spark, data_dir, "products"), path)
    return csv_scan(spark, path, schemas.PRODUCTS)


# Streaming


# Monitoring


def category_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """True demand, revenue and revenue share per catalog category."""
    return marts.category_sales_summary(read_tables(spark, data_dir))


def competitor_company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote counts and price level relative to ours per competing retailer."""
    return catalog.competitor_company_summary(read_tables(spark, data_dir))


def category_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: the share of true revenue held by its top products."""
    return monitoring.category_revenue_concentration(read_tables(spark, data_dir))


def stale_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sold product: the age of its newest quote at its newest sale."""
    return monitoring.stale_quote_report(read_tables(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: how monthly demand answers to price, and its trend."""
    return monitoring.price_elasticity(read_source(spark, data_dir, "transaction_lines"))


def price_position_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: its sale prices against the quotes known on the day of each sale."""
    return monitoring.price_position_at_sale(read_tables(spark, data_dir))


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which prices or quantities are distributed differently from the month before."""
    return monitoring.input_drift_report(read_tables(spark, data_dir))


# Prices over time and across products


def listing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids whose product names share at least 80 % of their words."""
    return listings.listing_matches(read_source(spark, data_dir, "products"))


def robust_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: its usual low, middle and high price over 1, 3 and 12 months, from stored monthly summaries."""
    summaries = price_bands.monthly_price_summaries(read_source(spark, data_dir, "transaction_lines"))
    return price_bands.price_bands(materialize(summaries, "price-summaries"))


def budgeted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested prices lowered just enough that no category's basket costs more than today."""
    tables = read_tables(spark, data_dir)
    return budgets.budgeted_prices(suggested_prices(spark, data_dir), rollups.sales_rollup(tables.transactions))


def purchase_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: spells of regular buying and the pauses between them."""
    return customers.purchase_cycles(read_source(spark, data_dir, "transaction_lines"))


def price_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the dates on which its selling price moved to a new level."""
    return price_levels.price_change_points(read_source(spark, data_dir, "transaction_lines"))
