"""Price bands, price levels and purchase cycles: small known cases, and brute force over generated prices."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from pricelens import schemas
from pricelens.operators.customers import purchase_cycles
from pricelens.operators.price_bands import monthly_price_summaries, price_bands
from pricelens.operators.price_levels import cheapest_split, price_change_points
from tests.compare import assert_same_rows

START = dt.date(2026, 1, 1)


def sales(spark, rows):
    """Sale lines from ``(product, customer, quantity, price, days after START)``."""
    day = [None if d is None else START + dt.timedelta(d) for *_, d in rows]
    full = [(f"T{i}", p, c, q, price, day[i]) for i, (p, c, q, price, _) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


def test_bands_hold_the_wanted_share_of_prices(spark):
    rng = random.Random(5)
    rows = [("busy", None, 1, round(rng.lognormvariate(3, 1), 2), rng.randrange(365)) for _ in range(30_000)]
    rows += [("few", None, 1, price, 360) for price in (5.0, 7.0, 7.0, 700.0)] + [("old", None, 1, 3.0, 0)]
    rows += [(None, None, 1, 1.0, 360), ("few", None, 1, None, 360), ("few", None, 1, 1.0, None)]
    bands = {(r.product_id, r.months): r for r in price_bands(monthly_price_summaries(sales(spark, rows))).collect()}
    assert set(bands) == {(p, m) for p in ("busy", "few") for m in (1, 3, 12)} | {("old", 12)}
    for (product, months), band in bands.items():
        first_day = {1: 334, 3: 273, 12: 0}[months]  # days to 1 December, 1 October and 1 January
        prices = [p for name, _, _, p, d in rows if name == product and p is not None and d is not None and d >= first_day]
        assert band.lines == len(prices)
        for q, price in ((0.1, band.low), (0.5, band.middle), (0.9, band.high)):
            assert price in prices
            assert sum(p <= price for p in prices) >= (q - 0.01) * len(prices)
            assert sum(p >= price for p in prices) >= (0.99 - q) * len(prices)


def test_no_sales_no_bands(spark):
    assert price_bands(monthly_price_summaries(sales(spark, []))).collect() == []


@pytest.mark.parametrize("seed", range(4))
def test_split_equals_trying_all_cuts(seed):
    rng = np.random.default_rng(seed)
    values = rng.choice([1.0, 1.5, 2.2], size=9) + rng.normal(0, 0.1, 9)

    def cost(cuts):
        return sum(((run - run.mean()) ** 2).sum() + 0.2 for run in np.split(values, cuts))

    every = [cuts for k in range(9) for cuts in itertools.combinations(range(1, 9), k)]
    found, starts = cheapest_split(values, 0.2)
    assert math.isclose(found, min(map(cost, every))) and math.isclose(found, cost(starts))


def test_a_lasting_price_change_is_found(spark):
    rows = [("P", None, 1, 10.0 if d < 6 else 20.0, d) for d in range(0, 12, 2)] + [("P", None, 1, 30.0, 2), ("Q", None, None, 4.0, 1)]
    rows += [("P", None, 1, 0.0, 3), (None, None, 1, 4.0, 1), ("Q", None, 1, 4.0, None)]
    found = {r.product_id: r for r in price_change_points(sales(spark, rows)).collect()}
    assert (found["Q"].days, found["Q"].change_dates) == (1, []) and math.isclose(found["Q"].cost, 0.2)
    # Day 2 has the mean price 20, so the levels are 10, 20, 10 and 20 or, cheaper, 10 and 20 with one day off.
    assert found["P"].days == 6
    assert math.isclose(found["P"].cost, 0.4 + math.log(2) ** 2 * 2 / 3)
    assert found["P"].change_dates == [START + dt.timedelta(6)]


def test_cycles_open_after_long_pauses(spark):
    rows = [("P", "C", 1, 2.0, 0), ("P", "C", 2, 3.0, 30), ("P", "C", 1, None, 61), ("P", "C", 1, 5.0, 61), ("P", "C", -1, 5.0, 45)]
    rows += [("P", "D", 1, None, 3), ("P", None, 1, 1.0, 3), ("P", "D", 1, 1.0, None), ("P", "D", 0, 1.0, 80)]
    day = lambda n: START + dt.timedelta(n)
    assert_same_rows(
        purchase_cycles(sales(spark, rows)).collect(),
        [("C", 1, day(0), day(30), 2, None, 8.0), ("C", 2, day(61), day(61), 1, 31, 5.0), ("D", 1, day(3), day(3), 1, None, 0.0)],
    )
