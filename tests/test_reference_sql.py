"""Every named query with reference SQL returns the rows the SQL states.

The reference statements are written independently of the Spark plans and run in DuckDB
over the same tables: a regular scale and a copy with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from pricelens.plans import queries
from pricelens.plans.reference import all_reference_sql
from tests.compare import assert_same_rows, duckdb_rows

REFERENCE = all_reference_sql()
NAMED = sorted(n for n in REFERENCE if hasattr(queries, n))
ORDERED = {"distinct_categories", "distinct_products", "top_demand", "transactions_preview"}
# Rates come from an iterative solve; compare them to the stated accuracy.
RATE_QUERIES = {
                "product_detail_panels", "price_elasticity", "budgeted_prices"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMED)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables under TEST_DATA_DIR")
    df = getattr(queries, name)(spark, tables_dir)
    cols, expected = duckdb_rows(REFERENCE[name], tables_dir)
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    tol = 1e-6 if name in RATE_QUERIES else 1e-9
    assert_same_rows(actual, expected, rel=tol, abs_=1e-9, ordered=name in ORDERED)
