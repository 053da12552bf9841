"""Property tests: the Spark plans against a direct Python reading of the
definitions, and the CSV round trip on generated text."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelens import schemas
from pricelens.operators import catalog as coverage
from pricelens.operators import marts, quality, scoring
from pricelens.sources.files import csv_scan, csv_sink
from tests.builders import tables
from tests.compare import assert_same_rows

IDS = st.sampled_from(["A", "B", "C", "D", "a", "A ", None])
CATS = st.sampled_from(["x", "y", "X", None])
QTY = st.one_of(st.none(), st.integers(-3, 50))
PRICE = st.one_of(st.none(), st.sampled_from([0.0, 0.01, 1.5, 9.99, 10.0, 99.5, 1000.0]))

LINES = st.lists(st.tuples(IDS, QTY, PRICE), min_size=1, max_size=25)
CATALOG = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "E"]), CATS, st.just(1.0)), min_size=1, max_size=8)
QUOTES = st.lists(st.tuples(IDS, PRICE), max_size=12)

SETTINGS = settings(
    max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _mean(values):
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if vals else None


def _sum(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


def python_mart(lines, catalog, quotes):
    """The mart as defined: group sale lines by catalog (id, category), sums
    multiplied by the catalog rows of the pair times max(quote rows, 1)."""
    by_id = defaultdict(list)
    for pid, q, p in lines:
        if pid is not None:
            by_id[pid].append((q, p))
    pairs = defaultdict(int)
    for pid, cat, _ in catalog:
        pairs[(pid, cat)] += 1
    quote_prices = defaultdict(list)
    for pid, p in quotes:
        if pid is not None:
            quote_prices[pid].append(p)
    rows = []
    for (pid, cat), m in pairs.items():
        if pid not in by_id:
            continue
        f = m * max(len(quote_prices[pid]), 1)
        ls = by_id[pid]
        demand = _sum(q for q, _ in ls)
        revenue = _sum(q * p if q is not None and p is not None else None for q, p in ls)
        rows.append((
            pid, cat,
            None if demand is None else f * demand,
            _mean(p for _, p in ls),
            _mean(quote_prices[pid]),
            None if revenue is None else f * revenue,
        ))
    return rows


def python_scores(mart_rows):
    """The guarded price rule applied row by row."""
    by_cat = defaultdict(list)
    for r in mart_rows:
        if r[1] is not None and r[2] is not None:
            by_cat[r[1]].append(r[2])
    out = []
    for pid, cat, demand, avg, comp, _ in mart_rows:
        mean = _mean(by_cat[cat]) if cat is not None else None
        factor = None if demand is None or mean is None else demand / (1.0 if mean == 0 else mean)
        bench = comp if comp is not None else avg
        if factor is None or bench is None or avg is None:
            price = None
        else:
            x = (bench * 0.6 + avg * 0.4) * (1 + 0.1 * (factor - 1))
            price = min(max(x, avg * 0.9), bench * 1.1)
        out.append((pid, cat, demand, avg, comp, factor, price))
    return out


@SETTINGS
@given(LINES, CATALOG, QUOTES)
def test_mart_and_scores_follow_the_definitions(spark, lines, catalog, quotes):
    t = tables(spark, lines, catalog, quotes)
    mart = marts.pricing_mart(t)
    expected_mart = python_mart(lines, catalog, quotes)
    assert_same_rows(mart.collect(), expected_mart)
    assert_same_rows(scoring.recommend_price(mart).collect(), python_scores(expected_mart))


TEXT = st.one_of(
    st.none(),
    st.text(
        alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
        max_size=30,
    ),
)
LIST_PRICE = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))


@SETTINGS
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, LIST_PRICE), min_size=1, max_size=12))
def test_csv_round_trip_of_generated_text(spark, rows):
    df = spark.createDataFrame(rows, schemas.PRODUCTS)
    path = os.path.join(tempfile.mkdtemp(prefix="pricelens-csv-"), "out")
    csv_sink(df, path)
    back = csv_scan(spark, path, schemas.PRODUCTS).collect()

    def key(r):
        return tuple("" if v is None else repr(v) for v in r)

    got = sorted((tuple(r) for r in back), key=key)
    want = sorted((tuple(r) for r in df.collect()), key=key)
    assert got == want


def python_metrics(lines, catalog, quotes):
    by_id = defaultdict(list)
    for pid, q, p in lines:
        if pid is not None:
            by_id[pid].append((q, p))
    quote_prices = defaultdict(list)
    for pid, p in quotes:
        if pid is not None:
            quote_prices[pid].append(p)
    rows = []
    for pid, ls in by_id.items():
        demand = _sum(q for q, _ in ls)
        revenue = _sum(q * p if q is not None and p is not None else None for q, p in ls)
        base = (pid, demand or 0, _mean(p for _, p in ls), revenue or 0.0)
        listed = [(c, lp) for cpid, c, lp in catalog if cpid == pid] or [(None, None)]
        for cat, lp in listed:
            rows.append((*base, cat, lp, _mean(quote_prices[pid])))
    return rows


def python_coverage(lines, catalog, quotes):
    ids = {pid for pid, _, _ in catalog if pid is not None}
    sold = {pid for pid, _, _ in lines if pid in ids}
    quote_counts = defaultdict(int)
    for pid, _ in quotes:
        if pid is not None:
            quote_counts[pid] += 1
    return (
        len(ids),
        len(sold),
        len(ids - sold),
        sum(1 for i in ids if quote_counts[i] > 0),
        sum(1 for i in sold if quote_counts[i] == 0),
        sum(1 for i in sold if quote_counts[i] >= 2),
        len({pid for pid, _, _ in lines if pid is not None and pid not in ids}),
        sum(1 for pid, _, _ in lines if pid is None or pid not in ids),
    )


@SETTINGS
@given(LINES, CATALOG, QUOTES)
def test_metrics_and_coverage_follow_the_definitions(spark, lines, catalog, quotes):
    t = tables(spark, lines, catalog, quotes)
    metrics_rows = python_metrics(lines, catalog, quotes)
    assert_same_rows(marts.product_metrics(t).collect(), metrics_rows)
    assert tuple(coverage.catalog_coverage(t).first()) == python_coverage(lines, catalog, quotes)
    report = {(r.rule, r.column_name): r.failures for r in quality.quality_report(marts.product_metrics(t)).collect()}
    per_id = defaultdict(int)
    for r in metrics_rows:
        per_id[r[0]] += 1
    assert report[("unique", "product_id")] == sum(1 for n in per_id.values() if n > 1)
    assert report[("not_null", "category")] == sum(1 for r in metrics_rows if r[4] is None)
    assert report[("not_null", "avg_price")] == sum(1 for r in metrics_rows if r[2] is None)
