"""Sale lines settled from their deliveries: repeats, voids and corrections.

Rows that agree in transaction, product, customer and date are versions of one
sale line, NULLs agreeing. A line is void if two versions have opposite
quantities other than zero. Any other line counts once, with its lowest-priced
version, as corrections only cut prices; among equal prices the lowest
quantity counts, and unknown values come last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LINE_KEY = ("transaction_id", "product_id", "customer_id", "transaction_date")
AMOUNTS = ("lines", "void_lines", "corrected_lines", "units", "revenue")

#: The day of sale lines without a date.
NO_DATE = "none"

#: Shares that the sale lines of one date are dealt to.
DATE_SHARES = 16


def line_versions(deliveries: DataFrame) -> DataFrame:
    """One row per sale line: its key, its date as text, ``day``, and the different ``versions`` delivered.

    Every delivery moves once, to the task of its date and its share of the
    transactions, and is sorted once, by day: neither an aggregation nor a
    write by day has to sort the lines again.
    """
    version = F.struct(
        F.col("price").isNull().alias("no_price"), "price", F.col("quantity").isNull().alias("no_quantity"), "quantity"
    )
    dealt = deliveries.withColumns(
        {
            "day": F.coalesce(F.col("transaction_date").cast("string"), F.lit(NO_DATE)),
            "share": F.pmod(F.xxhash64("transaction_id"), F.lit(DATE_SHARES)),
        }
    ).repartition("day", "share")
    line = Window.partitionBy("day", "share", *LINE_KEY).orderBy("price")
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        dealt.select("*", F.collect_set(version).over(whole).alias("versions"), F.row_number().over(line).alias("place"))
        .where("place = 1")
        .select(*LINE_KEY, "versions", "day")
    )


def settled(lines: DataFrame) -> DataFrame:
    """What each sale line of ``line_versions`` adds to each of ``AMOUNTS``, with its key."""
    quantities = F.col("versions.quantity")
    void = F.exists(quantities, lambda q: (q != 0) & F.array_contains(quantities, -q))
    counted = lines.select(
        *LINE_KEY,
        F.coalesce(void, F.lit(False)).alias("void"),
        F.size("versions").alias("n"),
        F.array_min("versions").alias("v"),
    )
    amount = {
        "lines": F.lit(1),
        "corrected_lines": (F.col("n") > 1).cast("long"),
        "units": F.coalesce("v.quantity", F.lit(0)),
        "revenue": F.coalesce(F.col("v.price") * F.col("v.quantity"), F.lit(0.0)),
    }
    columns = {
        name: F.col("void").cast("long") if name == "void_lines" else F.when(F.col("void"), 0).otherwise(amount[name])
        for name in AMOUNTS
    }
    return counted.select(*LINE_KEY, *(value.alias(name) for name, value in columns.items()))


def summed(amounts: DataFrame) -> DataFrame:
    """Amounts added up per non-null product."""
    return (
        amounts.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*(F.sum(name).alias(name) for name in AMOUNTS))
    )


def sales_ledger(deliveries: DataFrame) -> DataFrame:
    """Per product: counted, void and corrected lines, true units and revenue."""
    return summed(settled(line_versions(deliveries)))
