"""The split-friendly left join returns exactly what a left join returns."""

from __future__ import annotations

from pricelens.operators.joins import PARTS, dealt_in_parts, left_join_in_parts
from tests.compare import assert_same_rows


def test_left_join_in_parts_equals_left_join(spark):
    left = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], "k string, x int"
    )
    right = spark.createDataFrame(
        [("a", 10.0, "p"), ("a", 11.0, None), ("a", 11.0, None), ("b", None, "q"), (None, 9.0, "r"), ("z", 1.0, "s")],
        "k string, y double, z string",
    )
    got = left_join_in_parts(left, right, "k").select("k", "x", "y", "z")
    expected = left.join(right, "k", "left").select("k", "x", "y", "z")
    assert_same_rows(got.collect(), expected.collect())
    assert got.count() == 3 * 2 + 1 + 1 + 1


def test_join_in_parts_spreads_a_frequent_key_and_loses_nothing(spark):
    rows = [("hot" if i % 2 else f"k{i}", f"id{i}") for i in range(4000)] + [(None, "id")]
    left = spark.createDataFrame(rows, "k string, id string")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k0", 3), ("none", 4), (None, 5)], "k string, x int")
    dealt, others = dealt_in_parts(left, right, "k", "id")
    assert dealt.where("k = 'hot'").select("part").distinct().count() == PARTS
    got = dealt.join(others, ["k", "part"]).select("k", "id", "x")
    assert sorted(got.collect()) == sorted(left.join(right, "k").select("k", "id", "x").collect())
