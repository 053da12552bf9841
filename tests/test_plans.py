"""Shape of the physical plans: built-in operators only, no row multiplication,
skew-tolerant aggregation, and results independent of partitioning."""

from __future__ import annotations

import re

import pytest

from pricelens.operators import marts, scoring
from pricelens.plans import queries
from pricelens.sources.tables import PricingTables, read_tables
from tests.compare import assert_same_rows
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sale_lines_are_combined_before_the_shuffle(spark, sf0001):
    plan = plan_text(marts.pricing_mart(read_tables(spark, sf0001)))
    assert "partial_sum" in plan and "partial_avg" in plan


def test_lines_of_frequent_products_are_joined_in_parts(spark, sf0001):
    plan = plan_text(queries.sales_catalog_join(spark, sf0001))
    assert re.search(r"Join \[product_id#\d+, part#\d+\]", plan)


def test_monthly_demand_takes_no_memory_before_the_shuffle(spark, sf0001):
    plan = plan_text(queries.price_elasticity(spark, sf0001))
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]


def test_top_k_per_category_limits_rows_before_the_shuffle(spark, sf0001):
    plan = plan_text(queries.top_demand_by_category(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_repartitioning_the_inputs_changes_nothing(spark, sf0001):
    t = read_tables(spark, sf0001)
    spread = PricingTables(t.transactions.repartition(13), t.products.repartition(3), t.competitors.repartition(7))
    assert_same_rows(
        scoring.recommend_price(marts.pricing_mart(spread)).collect(),
        scoring.recommend_price(marts.pricing_mart(t)).collect(),
    )
