"""The guarded price rule on edge-case rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricelens.operators import scoring, serving
from tests.compare import assert_same_rows

EDGE_SCHEMA = "product_id string, category string, total_demand bigint, avg_price double, competitor_price double"
EDGE_ROWS = [
    ("E1", "A", 10, 100.0, None),
    ("E2", "B", 10, 100.0, 50.0),
    ("E3", "C", 0, 100.0, 100.0),
    ("E4", None, 10, 100.0, 100.0),
    ("E5", "D", 30, 100.0, 100.0),
    ("E6", "D", 0, 100.0, 90.0),
    ("E7", "D", 0, None, 100.0),
    ("E8", "E", None, 100.0, 100.0),
]


def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def test_scoring_edge_cases(spark):
    recs = scoring.recommend_price(edge(spark)).select("product_id", "demand_factor", "suggested_price")
    assert_same_rows(
        recs.collect(),
        [
            ("E1", 1.0, 100.0),
            ("E2", 1.0, 55.0),
            ("E3", 0.0, 90.0),
            ("E4", None, None),
            ("E5", 3.0, 110.0),
            ("E6", 0.0, 90.0),
            ("E7", 0.0, None),
            ("E8", None, None),
        ],
    )


def test_price_never_exceeds_cap(spark):
    comp = scoring.price_components(edge(spark)).where(F.col("suggested_price").isNotNull())
    for r in comp.collect():
        assert r.suggested_price <= 1.1 * r.benchmark_price + 1e-12


def test_guardrail_summary_partitions_rows(spark):
    summary = {r.category: r for r in scoring.guardrail_summary(edge(spark)).collect()}
    for r in summary.values():
        assert r.rows == r.unscored + r.capped + r.floored + r.inside
    assert summary["B"].capped == 1 and summary["C"].inside == 1
    assert summary["D"].capped == 1 and summary["D"].floored == 1 and summary["D"].unscored == 1


def test_guardrail_conflicts_keep_the_cap(spark):
    rows = scoring.guardrail_conflicts(edge(spark)).collect()
    assert [r.product_id for r in rows] == ["E2"]
    assert rows[0].suggested_price == rows[0].max_price < rows[0].min_price


def test_category_filter_selections(spark):
    df = edge(spark)
    assert serving.category_filter(df, []).count() == 8
    assert serving.category_filter(df).count() == 7
    assert serving.category_filter(df, ["D"]).count() == 3


def test_demand_filter_drops_unknown_demand(spark):
    df = edge(spark)
    assert serving.demand_filter(df).count() == 7
    assert serving.demand_filter(df, 10, 30).count() == 4


def test_category_mean_treats_case_variants_apart(spark):
    df = spark.createDataFrame(
        [("A", "Audio", 10, 1.0, None), ("B", "audio", 30, 1.0, None), ("C", "Audio ", 50, 1.0, None)],
        EDGE_SCHEMA,
    )
    means = {r.product_id: r.category_avg_demand for r in scoring.category_avg_demand(df).collect()}
    assert means == {"A": 10.0, "B": 30.0, "C": 50.0}
