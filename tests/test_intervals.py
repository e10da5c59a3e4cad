"""Test conformal margins and price intervals against a sort-based reference and held-out rows."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tabwright.operators.intervals import RESOLUTION, compute_conformal_margins
from tabwright.plans.equipment.intervals import INTERVAL_COLUMNS, equip_price_intervals
from tabwright.plans.equipment.sql import VALIDATED_REQUESTS_SQL
from tests import brute_force as brute
from tests.support import assert_same_rows, run_sql


def reference_margins(residuals):
    """Return the residual count and the lower and upper margins for 90% coverage."""
    bins = np.floor(np.sort(residuals) / RESOLUTION)
    tail_rank = (len(residuals) + 1) // 20
    return len(bins), *(
        (bins[tail_rank - 1] * RESOLUTION, (bins[-tail_rank] + 1) * RESOLUTION)
        if tail_rank
        else (None, None)
    )


def test_margins_match_reference_with_ties_nulls_and_small_strata(spark):
    rng = np.random.default_rng(0)
    strata = {
        "skewed": rng.exponential(3, 9000) - 1,
        "tied": np.repeat([-0.5, 0.25], 5000),
        None: rng.normal(size=99),
    }
    strata |= {
        "just enough": rng.normal(size=19),
        "too few": rng.normal(size=18),
        "wild": np.repeat([0, np.inf], 20),
    }
    rows = [
        (name, float(residual))
        for name, residuals in strata.items()
        for residual in residuals
    ]
    df = spark.createDataFrame(
        [*rows, ("too few", None), ("too few", math.nan)], "key STRING, stratum DOUBLE"
    )
    margins = {
        row[0]: row[1:]
        for row in compute_conformal_margins(df, "stratum", "key").collect()
    }
    assert margins == {
        name: reference_margins(residuals) for name, residuals in strata.items()
    }
    with pytest.raises(ValueError, match="coverage"):
        compute_conformal_margins(df, "stratum", "key", coverage=1)


def test_holdout_coverage_matches_target_in_every_stratum(spark):
    noise = "-ln((pmod(xxhash64(id), 1000003) + 1) / 1000004D)"
    df = spark.range(60_000).selectExpr(
        "id", "string(id % 3) AS kind", f"{noise} * pow(10, id % 3) AS residual"
    )
    holdout_df = df.filter("id >= 30000").join(
        compute_conformal_margins(df.filter("id < 30000"), "residual", "kind", 0.8),
        "kind",
    )
    coverage_df = (
        holdout_df.selectExpr(
            "kind", "int(residual BETWEEN low_margin AND high_margin) AS held"
        )
        .groupBy("kind")
        .avg()
    )
    assert [coverage for _, coverage in coverage_df.collect()] == pytest.approx(
        [0.8] * 3, abs=0.02
    )


def test_price_intervals_match_brute_force_reference(spark, odd_dir):
    model = brute.load_models(odd_dir, "equip")[-1]
    residuals = defaultdict(list)
    sales = brute.filter_known_categories(model, brute.valid_sales(odd_dir))
    for sale, prediction in zip(sales, brute.outputs(model, sales)[:, 0]):
        residuals[sale["main_attrs"]].append(sale["log_price"] - prediction)
    requests = [
        {**request, "status": request["refusal"] or "unseen"}
        for request in run_sql(odd_dir, VALIDATED_REQUESTS_SQL)
    ]
    scorable_requests = brute.filter_known_categories(
        model, [request for request in requests if request["refusal"] is None]
    )
    for request, prediction in zip(
        scorable_requests, brute.outputs(model, scorable_requests)[:, 0]
    ):
        count, *margins = reference_margins(residuals[request["main_attrs"]])
        with np.errstate(over="ignore"):
            low, high = (
                (
                    None
                    if margin is None
                    else max(float(np.expm1(prediction + margin)), 0.0)
                )
                for margin in margins
            )
            request |= {
                "status": "ok",
                "price": float(np.expm1(prediction)),
                "calibration_count": count,
            }
        request |= {"low_price": low, "high_price": high}
    expected = [
        {name: request.get(name) for name in INTERVAL_COLUMNS} for request in requests
    ]
    assert any(row["low_price"] for row in expected)
    assert_same_rows(equip_price_intervals(spark, odd_dir), expected)


def test_empty_input_returns_no_intervals(spark, empty_dir):
    assert equip_price_intervals(spark, empty_dir).isEmpty()
