"""Marts on hand-built rows: a five-product sample and source edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.operators import marts, quality, rollups, scoring
from tests.builders import edge_sources, sample
from tests.compare import assert_same_rows


def test_pricing_mart_multiplies_sums_by_quote_fanout(spark):
    mart = marts.pricing_mart(sample(spark))
    assert_same_rows(
        mart.collect(),
        [
            ("P001", "Electronics", 10, 19.245, 19.0, 190.96),
            ("P002", "Electronics", 6, 48.25, 49.45, 287.0),
            ("P003", "Accessories", 1, 99.0, 98.5, 99.0),
        ],
    )


def test_product_metrics_are_true_totals(spark):
    metrics = marts.product_metrics(sample(spark))
    assert_same_rows(
        metrics.collect(),
        [
            ("P001", 5, 19.245, 95.48, "Electronics", 19.99, 19.0),
            ("P002", 3, 48.25, 143.5, "Electronics", 49.5, 49.45),
            ("P003", 1, 99.0, 99.0, "Accessories", 99.0, 98.5),
        ],
    )


def test_recommendations_on_the_sample(spark):
    recs = scoring.recommend_price(marts.pricing_mart(sample(spark)))
    assert_same_rows(
        recs.collect(),
        [
            ("P001", "Electronics", 10, 19.245, 19.0, 1.25, 19.57545),
            ("P002", "Electronics", 6, 48.25, 49.45, 0.75, 47.74575),
            ("P003", "Accessories", 1, 99.0, 98.5, 1.0, 98.7),
        ],
    )


def test_quote_grain_recommendations_on_the_sample(spark):
    recs = scoring.recommend_price(marts.quote_comparison(sample(spark)))
    got = [(r.product_id, r.competitor_avg_price, r.demand_factor, r.suggested_price) for r in recs.collect()]
    assert_same_rows(
        got,
        [
            ("P001", 18.75, 1.25, 19.4217),
            ("P001", 19.25, 1.25, 19.7292),
            ("P002", 48.9, 0.75, 47.424),
            ("P002", 50.0, 0.75, 48.0675),
            ("P003", 98.5, 1.0, 98.7),
        ],
    )


def test_collapsed_quotes_equal_true_metrics_on_clean_input(spark):
    t = sample(spark)
    collapsed = marts.collapse_quotes(marts.quote_comparison(t)).select(
        "product_id", "category", "total_demand", "avg_price", "revenue", "competitor_avg_price"
    )
    metrics = marts.product_metrics(t).select(
        "product_id", "category", "total_demand", "avg_price", "revenue", "competitor_avg_price"
    )
    assert_same_rows(collapsed.collect(), metrics.collect())


def test_collapse_passes_other_shapes_unchanged(spark):
    metrics = marts.product_metrics(sample(spark))
    assert marts.collapse_quotes(metrics) is metrics


def test_mart_source_edge_cases(spark):
    mart = marts.pricing_mart(edge_sources(spark))
    assert_same_rows(
        mart.collect(),
        [
            ("X1", "A", 9, 15.0, 15.0, 120.0),
            ("X2", "A", 2, 10.0, None, 20.0),
            ("X3", "A", 1, 10.0, None, 10.0),
            ("X3", "B", 1, 10.0, None, 10.0),
            ("X4", "A", None, 10.0, None, None),
        ],
    )


def test_metrics_source_edge_cases(spark):
    metrics = marts.product_metrics(edge_sources(spark)).select(
        "product_id", "category", "total_demand", "avg_price", "competitor_avg_price", "revenue"
    )
    assert_same_rows(
        metrics.collect(),
        [
            ("X1", "A", 3, 15.0, 15.0, 40.0),
            ("X2", "A", 1, 10.0, None, 10.0),
            ("X2", "A", 1, 10.0, None, 10.0),
            ("X3", "A", 1, 10.0, None, 10.0),
            ("X3", "B", 1, 10.0, None, 10.0),
            ("X4", "A", 0, 10.0, None, 0.0),
            ("X9", None, 1, 10.0, None, 10.0),
        ],
    )


def test_quality_report_on_edge_mart(spark):
    report = quality.quality_report(marts.pricing_mart(edge_sources(spark)))
    assert_same_rows(
        report.collect(),
        [
            ("not_null", "product_id", 0, True),
            ("not_null", "category", 0, True),
            ("not_null", "total_demand", 1, False),
            ("not_null", "avg_price", 0, True),
            ("unique", "product_id", 1, False),
        ],
        ordered=True,
    )


def test_check_not_null_and_unique_agree_with_report(spark):
    mart = marts.pricing_mart(edge_sources(spark))
    broken = quality.check_not_null(mart)
    assert [(r.column_name, r.product_id) for r in broken.collect()] == [("total_demand", "X4")]
    assert [tuple(r) for r in quality.check_unique(mart).collect()] == [("X3", 2)]


def test_fanout_audit_law(spark):
    audit = marts.fanout_audit(edge_sources(spark)).collect()
    for r in audit:
        if r.true_demand is not None:
            assert r.total_demand == r.fanout * r.true_demand
            assert r.revenue == pytest.approx(r.fanout * r.true_revenue)


def test_fanout_row_counts_equal_literal_join(spark):
    t = edge_sources(spark)
    literal = (
        t.transactions.join(t.products, "product_id")
        .join(t.competitors.withColumnRenamed("price", "qp"), "product_id", "left")
        .groupBy("product_id", "category")
        .count()
    )
    counts = marts.fanout_row_counts(t).select("product_id", "category", "joined_rows")
    assert_same_rows(counts.collect(), literal.collect())


def test_rollups_fill_zero_and_skip_null_ids(spark):
    t = edge_sources(spark)
    sales = {r.product_id: (r.total_demand, r.avg_price) for r in rollups.sales_rollup(t.transactions).collect()}
    assert None not in sales and sales["X4"] == (0, 10.0)
    revenue = {r.product_id: r.revenue for r in rollups.revenue_rollup(t.transactions).collect()}
    assert revenue["X4"] == 0.0 and revenue["X1"] == 40.0


def test_competitor_mean_ignores_null_prices(spark):
    t = edge_sources(spark)
    means = {r.product_id: r.competitor_avg_price for r in rollups.competitor_avg_price(t.competitors).collect()}
    assert means == {"X1": 15.0, "X5": 7.0}


def test_fanout_beyond_64_bits_fails_loudly(spark):
    from pyspark.errors import ArithmeticException

    from pricelens.operators.marts import fanout_count

    df = spark.createDataFrame([(4_000_000_000, 4_000_000_000)], "m bigint, n bigint")
    with pytest.raises(ArithmeticException):
        df.select(fanout_count(df.m, df.n).alias("f")).collect()
    assert df.select(fanout_count(df.m, F.lit(None).cast("bigint"))).first()[0] == 4_000_000_000
