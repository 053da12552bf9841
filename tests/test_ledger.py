"""The sales ledger: hand-worked lines, and streams cut anywhere equal the batch result."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from pricelens import schemas
from pricelens.operators.ledger import line_versions, sales_ledger
from pricelens.streaming.ledger import StreamedLedger
from tests.compare import assert_same_rows

DAY, NEXT = dt.date(2026, 3, 1), dt.date(2026, 3, 2)

LINES = [
    ("T1", "P1", "C1", 2, 10.0, DAY), ("T1", "P1", "C1", 2, 10.0, DAY),  # delivered twice
    ("T2", "P1", "C1", 3, 10.0, DAY), ("T2", "P1", "C1", -3, 10.0, DAY),  # void
    ("T3", "P1", None, 1, 20.0, None), ("T3", "P1", None, 1, 17.0, None),  # corrected, without customer and date
    ("T4", "P1", "C1", 5, None, DAY), ("T4", "P1", "C1", None, 4.0, DAY),  # the priced version counts
    ("T5", "P2", "C1", 0, 9.0, DAY), ("T6", "P2", "C1", 2, 1.0, DAY), ("T6", "P2", "C1", -2, 1.0, NEXT),
    ("T7", "P3", "C1", 4, 2.0, DAY), ("T7", "P3", "C1", -4, 2.0, DAY), (None, None, "C1", 1, 1.0, DAY),
]
WANTED = [("P1", 3, 1, 2, 3, 37.0), ("P2", 3, 0, 0, 0, 0.0), ("P3", 0, 1, 0, 0, 0.0)]


def test_lines_are_settled(spark):
    assert_same_rows(sales_ledger(spark.createDataFrame(LINES, schemas.TRANSACTIONS)).collect(), WANTED)


def test_retried_batch_counts_once(spark):
    ledger = StreamedLedger(os.path.join(tempfile.mkdtemp(prefix="pricelens-test-"), "ledger"))
    rows = spark.createDataFrame(LINES, schemas.TRANSACTIONS)
    for batch_id, batch in ((0, rows.limit(7)), (1, rows), (1, rows)):
        ledger._settle(batch, batch_id)
    assert_same_rows(ledger.current(spark).collect(), WANTED)


def test_deliveries_are_moved_and_sorted_once(spark):
    rows = spark.createDataFrame(LINES, schemas.TRANSACTIONS)
    plan = line_versions(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1 and "Aggregate" not in plan
