"""Test that the sketch-based approximate reports stay within their error bounds."""

from collections import Counter, defaultdict

import pytest

from tabwright.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    frequent_values,
)
from tabwright.plans.equipment.growth import (
    approx_equip_combination_count,
    approx_equip_frequent_combinations,
)
from tabwright.plans.signals.readings import DEDUP_KEY, approx_signal_refined_size
from tests import brute_force as brute
from tests.support import records, collect_rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_frequency_estimates(estimates, counts):
    total = sum(counts.values())
    required, allowed = (
        {value for value, n in counts.items() if n >= support * total}
        for support in (0.005, 0.004)
    )
    assert required <= set(estimates) <= allowed
    assert all(
        abs(estimate - counts[value]) <= 0.001 * total
        for value, estimate in estimates.items()
    )


def test_deduplicated_size_estimate(spark, odd_dir):
    keys_by_cell = defaultdict(list)
    for reading in records(odd_dir, "signal_readings"):
        for cell in ("all", "null" if reading["cid"] is None else str(reading["cid"])):
            keys_by_cell[cell].append(tuple(reading[name] for name in DEDUP_KEY))
    actual = {
        cell: tuple(counts)
        for cell, *counts in approx_signal_refined_size(spark, odd_dir).collect()
    }
    assert actual == {
        cell: (len(keys), approx_count(len(set(keys))))
        for cell, keys in keys_by_cell.items()
    }


def test_combination_counts(spark, odd_dir):
    combinations_by_month = defaultdict(list)
    seen = set()
    expected = {}
    for sale in brute.valid_sales(odd_dir):
        combinations_by_month[sale["sale_date"].isoformat()[:7]].append(
            sale["combination"]
        )
    for month, combinations in sorted(combinations_by_month.items()):
        seen.update(combinations)
        expected[month] = (
            len(combinations),
            approx_count(len(set(combinations))),
            approx_count(len(seen)),
        )
    assert {
        month: tuple(rest)
        for month, *rest in approx_equip_combination_count(spark, odd_dir).collect()
    } == expected


def test_frequent_combinations(spark, odd_dir):
    counts = Counter(sale["combination"] for sale in brute.valid_sales(odd_dir))
    actual = collect_rows(approx_equip_frequent_combinations(spark, odd_dir))
    assert {row["valid_sales"] for row in actual} == {counts.total()}
    assert_frequency_estimates(
        {row["combination"]: row["estimated_count"] for row in actual}, counts
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2 WHEN id % 300 = 5 THEN -3 ELSE id END AS v"
    df = spark.range(0, 300_000, numPartitions=7).selectExpr(expr)
    estimates = {
        row.v: row.estimated_count
        for row in frequent_values(df, "v", 0.005, 0.001).collect()
    }
    assert_frequency_estimates(estimates, Counter(df.toArrow()["v"].to_pylist()))


def test_high_cardinality_estimate_is_invariant_to_duplicates_and_partitioning(spark):
    def estimate(df):
        return df.select(estimate_distinct_count(distinct_sketch(["id"]))).first()[0]

    ids_df = spark.range(0, 200_000, numPartitions=1)
    assert (
        estimate(ids_df)
        == estimate(ids_df.union(ids_df).repartition(5))
        == approx_count(200_000)
    )


def test_empty_tables(spark, empty_dir):
    assert approx_signal_refined_size(spark, empty_dir).collect() == [("all", 0, 0)]
    assert collect_rows(approx_equip_combination_count(spark, empty_dir)) == []
    assert collect_rows(approx_equip_frequent_combinations(spark, empty_dir)) == []
