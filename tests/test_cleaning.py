"""Cleaned sources, their quarantine, and stored outputs that stay readable during a write."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pricelens.session import materialize
from pricelens.sources.files import csv_scan, csv_sink, parquet_scan, parquet_sink, parquet_sink_usable

DAY = dt.date(2026, 3, 1)
OTHER = dt.date(2026, 3, 2)


def failing(df):
    """The rows of ``df``, the last of which cannot be written."""
    return df.withColumn("price", F.when(F.col("id") < 99, F.lit(1.0)).otherwise(F.raise_error(F.lit("no more"))))


@pytest.mark.parametrize(("sink", "scan"), [(parquet_sink, parquet_scan), (csv_sink, csv_scan)])
def test_failed_write_keeps_the_previous_output(spark, sink, scan):
    path = os.path.join(tempfile.mkdtemp(prefix="pricelens-test-"), "table")
    rows = spark.range(100)
    with pytest.raises(Exception, match="no more"):
        sink(failing(rows), path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        scan(spark, path)
    sink(rows.limit(7), path)
    reader = scan(spark, path)
    with pytest.raises(Exception, match="no more"):
        sink(failing(rows), path)
    assert scan(spark, path).count() == 7
    sink(rows.limit(8), path)
    assert scan(spark, path).count() == 8
    assert reader.count() == 7  # who reads the earlier version can finish


def test_source_without_usable_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="pricelens-test-"), "table")
    rows = spark.createDataFrame([(1, "no price"), (2, "no price")], "id long, reason string")
    assert sorted(map(tuple, parquet_sink_usable(rows, path).collect())) == [(1, "no price"), (2, "no price")]
    assert (parquet_scan(spark, path).count(), parquet_scan(spark, path).columns) == (0, ["id"])
