"""What changes for the shelves when a new price list replaces the published one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_changes(published: DataFrame, current: DataFrame, relabel_share: float = 0.01) -> DataFrame:
    """One row per product and category of the ``current`` list, next to its ``published`` price.

    ``status`` is ``new`` without a published row, ``unpriced`` without a current price, ``changed`` if
    the price moved by more than ``relabel_share`` or had been unknown, else ``kept``. Both lists
    hold a product once per category; a NULL category matches a NULL category.
    """
    old = published.select(
        F.col("product_id").alias("old_id"), F.col("category").alias("old_category"), F.col("suggested_price").alias("old_price")
    )
    same_row = (F.col("product_id") == F.col("old_id")) & F.col("category").eqNullSafe(F.col("old_category"))
    new_price = F.col("suggested_price")
    moved = F.abs(new_price - F.col("old_price")) > relabel_share * F.col("old_price")
    status = (
        F.when(F.col("old_id").isNull(), "new")
        .when(new_price.isNull(), "unpriced")
        .when(F.col("old_price").isNull() | moved, "changed")
        .otherwise("kept")
    )
    return current.join(old, same_row, "left").select(
        "product_id", "category", "old_price", new_price.alias("new_price"), status.alias("status")
    )
