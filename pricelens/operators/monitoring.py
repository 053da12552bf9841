"""Reports that watch the inputs and drivers of the prices over time.

All of them reduce the raw rows to product, day or month grain before any
join or window, so a product holding a large share of the rows costs a few
rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.market import counted, placed_sales, price_events, price_positions
from pricelens.operators.rollups import catalog_groups, revenue_rollup
from pricelens.session import materialize
from pricelens.sources.tables import PricingTables

#: Revenue below half a cent is no revenue to take shares of.
LEAST_REVENUE = 0.005

#: Upper edges of the value bins above zero; each edge belongs to its bin.
BIN_EDGES = (1, 2, 5, 10, 20, 50, 100)

#: Population stability index above which a month counts as drifted.
DRIFT_LIMIT = 0.2


def category_revenue_concentration(tables: PricingTables, top: int = 20) -> DataFrame:
    """Per category: its sold products, their true revenue, and the shares of the
    ``top`` products and of the first one.

    A product counts once, with its whole revenue, in every category it is
    listed under. Shares are NULL where a category has no revenue.
    """
    listed = catalog_groups(tables.products).select("product_id", "category")
    sold = materialize(revenue_rollup(tables.transactions).join(listed, "product_id"), "sold")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("revenue")))
    leaders = (
        sold.select("category", "revenue", rank.alias("rank"))
        .where(F.col("rank") <= top)
        .groupBy(F.col("category").alias("top_category"))
        .agg(F.sum("revenue").alias("top_revenue"), F.max("revenue").alias("leader"))
    )
    totals = sold.groupBy("category").agg(F.count("*").alias("products"), F.sum("revenue").alias("revenue"))

    def share(part: str) -> Column:
        return F.when(F.col("revenue") >= LEAST_REVENUE, F.col(part) / F.col("revenue"))

    return totals.join(leaders, F.col("category").eqNullSafe(F.col("top_category"))).select(
        "category",
        "products",
        "revenue",
        "top_revenue",
        share("top_revenue").alias("top_share"),
        share("leader").alias("leader_share"),
    )


def stale_quote_report(tables: PricingTables, max_age_days: int = 30) -> DataFrame:
    """Per sold product: its newest sale, its newest priced quote, the days between
    them, and whether the quote is more than ``max_age_days`` older."""

    def newest(rows: DataFrame, date: str, name: str) -> DataFrame:
        return rows.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.max(date).alias(name))

    sales = newest(tables.transactions, "transaction_date", "newest_sale")
    quotes = newest(tables.competitors.where(F.col("price").isNotNull()), "date_scanned", "newest_quote")
    age = F.date_diff("newest_sale", "newest_quote")
    return sales.join(quotes, "product_id", "left").select(
        "product_id", "newest_sale", "newest_quote", age.alias("quote_age_days"), (age > max_age_days).alias("stale")
    )


def price_elasticity(transactions: DataFrame) -> DataFrame:
    """Per product: slope of log monthly units on log monthly price, and of log units on time.

    Lines lacking a date, quantity or price are left out, as are months whose
    units or mean price are not above zero. Both slopes need three months; the
    elasticity also needs prices that differ by a hundredth.

    Most products sell a few times a month, so combining lines before the
    shuffle saves little and takes memory for nearly every line of a file. The
    lines are dealt by product and month first.
    """
    complete = F.col("transaction_date").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull()
    month = F.when(complete, F.year("transaction_date") * 12 + F.month("transaction_date"))
    monthly = (
        transactions.where(F.col("product_id").isNotNull())
        .select("product_id", month.alias("month"), "quantity", "price")
        .repartition("product_id", "month")
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("units"), F.avg("price").alias("price"))
    )
    used = F.col("month").isNotNull() & (F.col("units") > 0) & (F.col("price") > 0)
    points = monthly.select(
        "product_id",
        F.when(used, F.col("month")).alias("month"),
        F.when(used, F.col("price")).alias("price"),
        F.when(used, F.log("units")).alias("log_units"),
    )
    slopes = points.groupBy("product_id").agg(
        F.count("month").alias("months"),
        F.regr_slope("log_units", F.log("price")).alias("elasticity"),
        F.regr_slope("log_units", F.col("month").cast("double")).alias("trend"),
        (F.max("price") >= 1.01 * F.min("price")).alias("moved"),
    )
    enough = F.col("months") >= 3
    return slopes.select(
        "product_id",
        "months",
        F.when(enough & F.col("moved"), F.col("elasticity")).alias("elasticity"),
        F.when(enough, F.col("trend")).alias("trend"),
    )


def price_position_at_sale(tables: PricingTables) -> DataFrame:
    """Per product: how its sale prices compared with the market on the day of each sale."""
    return price_positions(placed_sales(counted(price_events(tables.transactions, tables.competitors))))


def _bin_counts(value: Column) -> Column:
    """Rows per bin: NULL, up to zero, up to each edge, and beyond the last."""
    edges = [0, *BIN_EDGES]
    inside = [F.count_if((value > low) & (value <= high)) for low, high in zip(edges, edges[1:])]
    return F.array(F.count_if(value.isNull()), F.count_if(value <= 0), *inside, F.count_if(value > edges[-1]))


def _monthly_bins(rows: DataFrame, date: str, features: dict[str, str]) -> DataFrame:
    """``(feature, month, n_rows, bins)``; ``features`` maps names to columns, all read in one pass."""
    counted = (
        rows.where(F.col(date).isNotNull())
        .groupBy(F.trunc(date, "month").alias("month"))
        .agg(F.count("*").alias("n_rows"), *[_bin_counts(F.col(c)).alias(name) for name, c in features.items()])
    )
    each = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("bins")) for name in features])
    return counted.select("month", "n_rows", F.inline(each))


def input_drift_report(tables: PricingTables) -> DataFrame:
    """Per feature and month: the population stability index against the month before.

    Features are sale prices, quantities and quote prices, each in ten bins.
    The first month of a feature has nothing to be compared with and no row.
    """
    sales = _monthly_bins(tables.transactions, "transaction_date", {"sale_price": "price", "quantity": "quantity"})
    quotes = _monthly_bins(tables.competitors, "date_scanned", {"quote_price": "price"})
    # Half a row more in every bin keeps empty bins comparable.
    shares = F.transform("bins", lambda n: (n + 0.5) / (F.col("n_rows") + 0.5 * F.size("bins")))
    # A feature has one row per month, so its window is small however large the inputs are.
    before = F.lag("shares").over(Window.partitionBy("feature").orderBy("month"))
    terms = F.zip_with("shares", "before", lambda s, p: (s - p) * F.log(s / p))
    return (
        sales.unionByName(quotes)
        .withColumn("shares", shares)
        .withColumn("before", before)
        .where("before is not null")
        .withColumn("psi", F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
        .select("feature", "month", "n_rows", "psi", (F.col("psi") > DRIFT_LIMIT).alias("drifted"))
    )
