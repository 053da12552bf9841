"""CSV round trips, the source loader and the stored jobs."""

from __future__ import annotations

import os
import tempfile

import pytest

from pricelens import schemas
from pricelens.operators import marts
from pricelens.plans import jobs
from pricelens.sources.files import csv_scan, csv_sink, csv_source, load_table, optional_scan
from pricelens.sources.loader import ANALYTICS_FILE
from tests.compare import assert_same_rows

# Made-up catalog rows for the test, with awkward text on purpose.
AWKWARD = [
    ("P1", None, "A", 1.99),
    ("P2", "", "B", None),
    ("P3", "  padded  ", " C ", 0.1 + 0.2),
    ("P4", 'say "hi", ok', "D", 1e20),
    ("P5", "line\nbreak\r\nend", "E", 0.0),
    ("P6", "Crème brûlée 中文", None, 123.456),
    ("P6", "Crème brûlée 中文", None, 123.456),
    ("P7", "NA", "null", 5e-324),
]


def new_dir() -> str:
    return tempfile.mkdtemp(prefix="pricelens-test-")


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(AWKWARD, schemas.PRODUCTS)
    path = os.path.join(new_dir(), "catalog")
    csv_sink(df, path)
    csv_sink(df, path)
    back = csv_scan(spark, path, schemas.PRODUCTS)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_optional_scan_absent_gives_none(spark):
    assert optional_scan(spark, os.path.join(new_dir(), "missing"), schemas.RECOMMENDATIONS) is None


def test_load_table_registers_a_view(spark):
    df = spark.createDataFrame(AWKWARD, schemas.PRODUCTS)
    path = os.path.join(new_dir(), "catalog")
    csv_sink(df, path)
    load_table(spark, "catalog_copy", path, schemas.PRODUCTS)
    assert spark.sql("SELECT COUNT(*) AS n FROM catalog_copy").first().n == len(AWKWARD)


def test_collapse_with_an_order_takes_the_earliest_values(spark):
    rows = [("P1", "B", 5, 1.0, 2.0, 5.0, 2), ("P1", "A", None, 1.5, 4.0, 6.0, 1), ("P2", None, 1, 1.0, None, 1.0, 3)]
    df = spark.createDataFrame(
        rows,
        "product_id string, category string, total_demand bigint, avg_price double, "
        "competitor_price double, revenue double, line bigint",
    )
    got = {r.product_id: r for r in marts.collapse_quotes(df, order_by="line").collect()}
    assert (got["P1"].category, got["P1"].total_demand, got["P1"].avg_price) == ("A", 5, 1.5)
    assert got["P1"].competitor_avg_price == 3.0 and got["P2"].competitor_avg_price is None


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_source_rejects_what_does_not_fit(spark, multi_line):
    # Made-up deliveries: columns out of order with one too many, a bad price, and a missing column.
    files = {
        "good": "list_price,extra,category,product_id,product_name\n1.5,x,NA,P1,\"\"\n,,,P2,\n",
        "bad": "product_id,product_name,category,list_price\nP1,a,b,cheap\n",
        "short": "product_id,product_name,category\nP1,a,b\n",
    }
    folder = new_dir()
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w") as fh:
            fh.write(text)
    rows = csv_source(spark, f"{folder}/good.csv", schemas.PRODUCTS, multi_line).collect()
    assert [tuple(r) for r in rows] == [("P1", "", "NA", 1.5), ("P2", None, None, None)]
    with pytest.raises(Exception, match="cheap|MALFORMED"):
        csv_source(spark, f"{folder}/bad.csv", schemas.PRODUCTS, multi_line).collect()
    with pytest.raises(ValueError, match="list_price"):
        csv_source(spark, f"{folder}/short.csv", schemas.PRODUCTS, multi_line)


def test_display_texts_may_only_differ_on_a_rounding_boundary():
    assert_same_rows([(0.125, "$0.12")], [(0.125, "$0.13")])
    with pytest.raises(AssertionError):
        assert_same_rows([(0.127, "$0.12")], [(0.127, "$0.13")])
