"""Served-table views: attach, top-k, headlines and display texts."""

from __future__ import annotations
from pricelens.operators import serving
from pyspark.sql import functions as F

SCHEMA = ("product_id string, category string, total_demand bigint, avg_price double, "
          "competitor_price double, revenue double")


def test_attach_repeats_rows_per_recommendation(spark):
    mart = spark.createDataFrame(
        [("P1", "A", 5, 1.0, None, 5.0), ("P1", "B", 5, 1.0, None, 5.0), ("P2", "A", 1, 1.0, None, 1.0)], SCHEMA
    )
    recs = spark.createDataFrame([("P1", 2.0), ("P1", 3.0)], "product_id string, suggested_price double")
    out = serving.attach_suggestions(mart, recs)
    assert out.count() == 5
    assert out.where(F.col("product_id") == "P2").first().suggested_price is None
    assert serving.attach_suggestions(mart, None) is mart


def test_headline_orders_by_category_then_price_nulls_last(spark):
    df = spark.createDataFrame(
        [("P1", "B", 1, 1.0, None, 10.0, 1.0), ("P1", "A", 1, 1.0, None, 20.0, None), ("P1", "A", 1, 1.0, None, 30.0, 5.0)],
        SCHEMA + ", suggested_price double",
    )
    row = serving.product_headline(df).first()
    assert (row.category, row.suggested_price, row.revenue) == ("A", 5.0, 30.0)


def test_top_demand_breaks_ties_by_product_id(spark):
    rows = [(f"P{i:02d}", "A", 100 if i < 25 else i, 1.0, None, 1.0) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA)
    top = [r.product_id for r in serving.top_demand(df).collect()]
    assert top == [f"P{i:02d}" for i in range(20)]
    by_cat = serving.top_demand_by_category(df).orderBy("rank").collect()
    assert [r.product_id for r in by_cat] == top and [r.rank for r in by_cat] == list(range(1, 21))


def test_has_rows_never_null(spark):
    df = spark.createDataFrame([("P1", "A", 5, 1.0, None, 5.0)], SCHEMA)
    assert serving.has_rows(df).first().has_rows is True
    assert serving.has_rows(df.where("false")).first().has_rows is False


def test_distinct_selector_choices_sorted_by_code_point(spark):
    df = spark.createDataFrame(
        [("b", "audio", 1, 1.0, None, 1.0), ("a", "Audio", 1, 1.0, None, 1.0), ("c", "Audio ", 1, 1.0, None, 1.0),
         ("d", None, 1, 1.0, None, 1.0)],
        SCHEMA,
    )
    assert [r.category for r in serving.distinct_categories(df).collect()] == ["Audio", "Audio ", "audio"]
    assert [r.product_id for r in serving.distinct_products(df).collect()] == ["a", "b", "c", "d"]
