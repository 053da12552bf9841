"""Declared schemas of the sources and of every stored output.

Declaring the schema saves Spark an inference pass over the data and makes a
type drift in a delivered file fail loudly instead of changing results.
"""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("transaction_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
    ]
)

COMPETITORS = T.StructType(
    [
        T.StructField("competitor_id", T.StringType()),
        T.StructField("competitor_name", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("date_scanned", T.DateType()),
    ]
)

# The pricing mart: one row per sold catalog product and category.
MART = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_demand", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("competitor_price", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

# True per-product metrics, free of join fan-out.
PRODUCT_METRICS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("total_demand", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("competitor_avg_price", T.DoubleType()),
    ]
)

# A saved quote-grain analytics file. Demand is read as a double because
# files written by other tools print it as ``5.0``.
ANALYTICS_FILE = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_demand", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("competitor_price", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

RECOMMENDATIONS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_demand", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("competitor_avg_price", T.DoubleType()),
        T.StructField("demand_factor", T.DoubleType()),
        T.StructField("suggested_price", T.DoubleType()),
    ]
)

SOURCE_SCHEMAS = {
    "transaction_lines": TRANSACTIONS,
    "products": PRODUCTS,
    "competitor_quotes": COMPETITORS,
}
