"""Column rules of the mart: not-null on four columns and unique product ids.

The report is computed in one pass: rows are grouped by product id (combined
on the map side), which yields both the repeated-id count and the per-column
NULL counts; a final global aggregate folds them into one row per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL_COLUMNS = ("product_id", "category", "total_demand", "avg_price")
UNIQUE_COLUMNS = ("product_id",)

# The declared rules of the mart, in report order: (rule, column_name).
MART_RULES = tuple(("not_null", c) for c in NOT_NULL_COLUMNS) + tuple(("unique", c) for c in UNIQUE_COLUMNS)


def check_not_null(df: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """One row per (input row, covered column) where that column is NULL.

    ``column_name`` names the column and the input columns follow unchanged;
    a row NULL in two covered columns appears twice.
    """
    broken = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda name: name.isNotNull(),
    )
    return (
        df.where(F.exists(broken, lambda name: name.isNotNull()))
        .select(F.explode(broken).alias("column_name"), *df.columns)
    )


def check_unique(df: DataFrame, column: str = "product_id") -> DataFrame:
    """Each non-null value of ``column`` found on two or more rows, with ``n_rows``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def quality_report(
    df: DataFrame,
    not_null: Sequence[str] = NOT_NULL_COLUMNS,
    unique: str = "product_id",
) -> DataFrame:
    """Failures per rule: ``(rule, column_name, failures, passed)``, every rule reported.

    For not-null, failures are the rows where the column is NULL; for unique,
    the distinct non-null values found on more than one row.
    """
    per_key = df.groupBy(unique).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in not_null if c != unique],
    )
    totals = per_key.agg(
        *[
            (
                F.coalesce(F.sum(F.when(F.col(unique).isNull(), F.col("_rows"))), F.lit(0))
                if c == unique
                else F.coalesce(F.sum(f"_null_{c}"), F.lit(0))
            )
            .cast("bigint")
            .alias(f"nn_{c}")
            for c in not_null
        ],
        F.count_if(F.col(unique).isNotNull() & (F.col("_rows") > 1)).alias("uq"),
    )
    rules = [
        F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"), F.col(f"nn_{c}").alias("failures"))
        for c in not_null
    ] + [F.struct(F.lit("unique").alias("rule"), F.lit(unique).alias("column_name"), F.col("uq").alias("failures"))]
    return totals.select(F.explode(F.array(*rules)).alias("r")).select(
        "r.rule", "r.column_name", "r.failures", (F.col("r.failures") == 0).alias("passed")
    )
