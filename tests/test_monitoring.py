"""Tests for threshold sweeps, drift detection and range audits."""

import math

import numpy as np
import pytest

from tabwright.operators.drift import compute_feature_drift
from tabwright.operators.encoding import Encoder
from tabwright.operators.features import Features
from tabwright.operators.scaling import Scale, Scaler
from tabwright.plans.equipment.monitoring import (
    DATE_PART_COLUMNS,
    equip_range_audit,
    equip_request_drift,
)
from tabwright.plans.signals.thresholds import signal_threshold_sweep
from tests import brute_force as brute
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    collect_as_pandas,
    get_physical_plan,
    records,
    collect_rows,
)


def test_threshold_sweep_matches_brute_force_alert_counts(spark, odd_dir):
    model = brute.load_models(odd_dir, "signal")[-1]
    usable_ids = {row["row_id"] for row in brute.load_usable_readings(odd_dir)}
    readings = [
        r
        for r in records(odd_dir, "signal_readings")
        if None not in (r["rsrp"], r["rsrq"], r["snr"])
    ]
    logits = brute.outputs(model, readings)
    with np.errstate(over="ignore"):
        scores = np.floor(1e6 / (1 + np.exp(logits[:, 0] - logits[:, 1])) + 0.5)
    labels = np.array(
        [r["ispoor"] if r["row_id"] in usable_ids else -1 for r in readings]
    )
    expected = []
    for threshold in np.unique(scores):
        alerts = scores >= threshold
        tp, fp, fn, tn = (
            int((mask & (labels == label)).sum())
            for mask in (alerts, ~alerts)
            for label in (1, 0)
        )
        row = {
            "model_id": model["model_id"],
            "threshold_millionths": int(threshold),
            "alert_count": alerts.sum(),
        }
        row |= {"alert_share": alerts.mean(), "tp": tp, "fp": fp, "fn": fn, "tn": tn}
        row |= {"weak_precision": tp / max(tp + fp, 1), "weak_recall": tp / (tp + fn)}
        expected.append(row | {"weak_f1": 2 * tp / (2 * tp + fp + fn)})
    assert len({row["threshold_millionths"] // 1000 for row in expected}) > 50
    assert_same_rows(signal_threshold_sweep(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "job", [signal_threshold_sweep, equip_request_drift], ids=lambda job: job.__name__
)
def test_missing_model_or_empty_input_returns_no_rows(
    spark, small_dir, empty_dir, tmp_path, job
):
    empty_models = odd_tables.read(small_dir, "saved_models").slice(0, 0)
    no_model_df = job(
        spark,
        odd_tables.write_first_rows(small_dir, tmp_path, 50, saved_models=empty_models),
    )
    no_input_df = job(spark, empty_dir)
    assert (
        collect_rows(no_model_df) == collect_rows(no_input_df) == []
        and no_model_df.dtypes == no_input_df.dtypes
    )


def test_feature_drift_matches_hand_computed_values(spark):
    df = spark.sql(
        "VALUES (1, 0.1D, 5, 'a'), (3, 0.1D, 5, 'A'), (5, 0.1D, 5, 'A') AS t(x, flat, unscaled, kind)"
    )
    scaler = Scaler(
        (Scale("x", 1.0, 4.0), Scale("flat", 0.1, 3.0), Scale("absent", 0.0, 1.0))
    )
    pipeline = Features(
        scaler, Encoder((("kind", "a"), ("kind", None), ("other", "A")))
    )
    assert sorted(
        compute_feature_drift(
            df, pipeline, ["x", "flat", "unscaled"], ["kind"]
        ).collect()
    ) == [
        ("flat", 3, 0, 0, None, None, None),
        ("kind", 3, None, None, 2, 1, 2 / 3),
        ("x", 3, 0.5, pytest.approx(math.sqrt(8 / 3) / 4), None, None, None),
    ]


def test_date_drift_alone_does_not_trigger_refresh(spark, small_dir):
    mean_shifts = (
        collect_as_pandas(equip_request_drift(spark, small_dir))
        .set_index("field")
        .mean_shift.abs()
    )
    shift_limit = mean_shifts.drop(list(DATE_PART_COLUMNS)).max() + 1e-9
    lenient, strict = (
        collect_as_pandas(
            equip_request_drift(spark, small_dir, shift_limit, unseen_limit)
        )
        for unseen_limit in (1.0, 0.0)
    )
    assert (
        lenient.drifted.any()
        and not lenient.refresh_due.any()
        and strict.refresh_due.all()
    )


def test_range_audit_scans_sales_once_without_shuffling_them(spark, small_dir):
    plan = get_physical_plan(equip_range_audit(spark, small_dir))
    assert plan.count("equip_sales") == 1 and "hashpartitioning" not in plan
