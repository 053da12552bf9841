"""Listing matches, category budgets and price releases on small known cases."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from pricelens import schemas
from pricelens.operators import listings
from pricelens.operators.budgets import budgeted_prices
from pricelens.operators.listings import listing_matches
from pricelens.operators.releases import price_changes
from tests.compare import assert_same_rows


def catalog(spark, names):
    return spark.createDataFrame([(p, name, "A", 1.0) for p, name in names], schemas.PRODUCTS)


def test_names_match_by_their_words(spark):
    names = [
        ("P2", "Oak Chair, 12"), ("P1", "chair 12 OAK oak"), ("P1", "chair 12 OAK oak"), ("P3", "Oak Chair 13"),
        ("P4", "Été très grande lampe"), ("P5", "grande lampe très été bleue"), ("P5", "Oak-Chair-12"), ("P6", None), ("P7", "!!"), ("P8", "??"),
    ]
    wanted = [("P1", "P2", 1.0), ("P1", "P5", 1.0), ("P2", "P5", 1.0), ("P4", "P5", 0.8)]
    assert_same_rows(listing_matches(catalog(spark, names)).collect(), wanted)


@pytest.mark.parametrize("percent", [50, 80])
def test_matches_equal_all_pairs(spark, percent):
    rng = random.Random(percent)
    sales_text = [f"text{i}" for i in range(20)]  # shared by all long names
    words = {}
    for i in range(300):
        size = rng.choice([1, 2, 4, 5, 6, 9, 12])
        words[f"P{i:03d}"] = set(rng.sample("abcdefghijklmn", size)) | (set(sales_text) if i % 5 == 0 else set())
    for i in range(300, 330):  # too many words to meet on three at a time
        words[f"P{i}"] = {f"w{j}" for j in range(50)} - {f"w{rng.randrange(50)}" for _ in range(8)}
    similarity = {
        (a, b): len(words[a] & words[b]) / len(words[a] | words[b]) for a in words for b in words if a < b
    }
    wanted = [(a, b, s) for (a, b), s in similarity.items() if s >= percent / 100]
    found = listing_matches(catalog(spark, [(p, " ".join(rng.sample(sorted(w), len(w)))) for p, w in words.items()]), percent)
    assert_same_rows(found.collect(), wanted)


def test_words_travel_without_their_names(spark):
    names = [(0, ["a", "b", "c", "d"], ["P1"]), (1, ["a", "b", "c", "d", "e"], ["P2"])]
    places = listings._meeting_places(spark.createDataFrame(names, "set long, words array<string>, ids array<string>"), 80)
    moves = [line for line in places._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert moves and not [line for line in moves if "words#" in line]


def test_no_listings_no_matches(spark):
    assert listing_matches(catalog(spark, [])).collect() == []


def test_baskets_fit_their_budget(spark):
    prices = [("P1", "A", 10.0, 12.0), ("P2", "A", 10.0, 10.0), ("P3", "B", 10.0, 9.5), ("P4", "A", 10.0, None), ("P5", None, 10.0, 9.0),
              ("P6", "C", 10.0, 11.0)]
    suggested = spark.createDataFrame(prices, "product_id string, category string, avg_price double, suggested_price double")
    demand = spark.createDataFrame([("P1", 1), ("P2", 1), ("P3", 5), ("P6", -4)], "product_id string, total_demand long")
    # In A, 12 and 10 must come down to 20 in total; neither reaches its lowest price.
    cut = 1 - 20 / 22
    wanted = [("P1", "A", 1, 12.0, cut, 12 * 20 / 22), ("P2", "A", 1, 10.0, cut, 10 * 20 / 22),
              ("P3", "B", 5, 9.5, 0.0, 9.5), ("P6", "C", 0, 11.0, 0.0, 11.0)]
    assert_same_rows(budgeted_prices(suggested, demand).collect(), wanted)


def test_prices_at_their_lowest_leave_the_rest_to_others(spark):
    prices = [("P1", "A", 10.0, 20.0), ("P2", "A", 100.0, 100.0)]
    suggested = spark.createDataFrame(prices, "product_id string, category string, avg_price double, suggested_price double")
    demand = spark.createDataFrame([("P1", 3), ("P2", 1)], "product_id string, total_demand long")
    # Budget 130. P2 reaches 90 at a cut of 0.1; P1 then has 40 for three units.
    wanted = [("P1", "A", 3, 20.0, 1 / 3, 40 / 3), ("P2", "A", 1, 100.0, 1 / 3, 90.0)]
    assert_same_rows(budgeted_prices(suggested, demand).collect(), wanted)


def test_price_changes_are_named(spark):
    def price_list(rows):
        return spark.createDataFrame(rows, "product_id string, category string, suggested_price double")

    old = price_list([("P1", "A", 10.0), ("P2", None, 10.0), ("P3", "A", None), ("P4", "A", 1.0), ("P5", "A", 2.0)])
    new = price_list([("P1", "A", 10.05), ("P1", "B", 10.0), ("P2", None, 10.2), ("P3", "A", 3.0), ("P4", "A", None)])
    wanted = [("P1", "A", 10.0, 10.05, "kept"), ("P1", "B", None, 10.0, "new"), ("P2", None, 10.0, 10.2, "changed"),
              ("P3", "A", None, 3.0, "changed"), ("P4", "A", 1.0, None, "unpriced")]
    assert_same_rows(price_changes(old, new).collect(), wanted)
