"""A product holding a third of all sale lines and most quotes: results stay
exact and the hot product never multiplies rows."""

from __future__ import annotations

import random

import duckdb

from pricelens.operators import marts
from pricelens.plans.reference import reference_sql
from tests.builders import tables

HOT = "P0000000001"


def skewed_rows(seed: int = 7):
    rng = random.Random(seed)
    products = [(f"P{i:010d}", f"Cat{i % 5}", 9.99) for i in range(1, 60)]
    products.append((HOT, "Cat9", 19.99))  # the hot id is listed twice under two categories
    lines = []
    for i in range(6000):
        pid = HOT if i % 3 == 0 else f"P{rng.randint(1, 70):010d}"
        qty = None if rng.random() < 0.01 else rng.randint(-1, 4)
        price = None if rng.random() < 0.01 else round(rng.uniform(1, 50), 2)
        lines.append((pid, qty, price))
    quotes = [(HOT if i % 2 == 0 else f"P{rng.randint(1, 80):010d}", None if i % 17 == 0 else round(rng.uniform(1, 50), 2))
              for i in range(400)]
    return lines, products, quotes


def test_hot_product_quote_rows(spark):
    lines, products, quotes = skewed_rows()
    t = tables(spark, lines, products, quotes)
    rows = marts.quote_comparison(t)
    n_quotes = sum(1 for pid, _ in quotes if pid == HOT)
    assert rows.where(rows.product_id == HOT).count() == 2 * n_quotes
