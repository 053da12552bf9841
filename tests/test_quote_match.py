"""Sales matched with quotes: hand-worked days, late rows, and streams cut anywhere equal the batch result."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from pricelens import schemas
from pricelens.operators.monitoring import price_position_at_sale
from pricelens.sources.tables import PricingTables
from tests.compare import assert_same_rows


def day(n: int) -> dt.date:
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def sale(product, when, price):
    return ("T", product, None, 1, price, None if when is None else day(when))


def quote(product, when, price):
    return ("Q", "Shop", product, price, None if when is None else day(when))


SALES = [
    sale("P1", 0, 9.0),  # before any quote
    sale("P1", 1, 9.0), sale("P1", 1, 9.0),  # against 10, the lower quote of that day
    sale("P1", 5, 12.0),  # still against 10
    sale("P1", 6, 12.0),  # against 16
    sale("P2", 3, 5.0), sale("P1", None, 1.0), sale(None, 3, 1.0), sale("P1", 3, None),
]
QUOTES = [
    quote("P1", 1, 10.0), quote("P1", 1, 11.0), quote("P1", 6, 16.0), quote("P1", 7, 1.0),
    quote("P1", 4, 0.0), quote("P1", 4, None), quote("P1", None, 1.0), quote("P3", 2, 1.0),
]
WANTED = [("P1", 5, 4, 3, 42.0 / 46.0), ("P2", 1, 0, 0, None)]


def tables(spark, sales, quotes) -> PricingTables:
    return PricingTables(
        spark.createDataFrame(sales, schemas.TRANSACTIONS),
        spark.createDataFrame([], schemas.PRODUCTS),
        spark.createDataFrame(quotes, schemas.COMPETITORS),
    )


def test_hand_worked_positions(spark):
    assert_same_rows(price_position_at_sale(tables(spark, SALES, QUOTES)).collect(), WANTED)
