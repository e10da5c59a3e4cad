"""Test the model registry jobs against a dense NumPy reference evaluation of the same models."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabwright.learning import blocks, registry
from tabwright.learning.model import load_model
from tabwright.learning.registry import get_latest_model, to_registry_entry
from tabwright.operators.bounded import TooLargeError
from tabwright.plans.equipment import saved as equipment
from tabwright.plans.equipment.sql import VALIDATED_REQUESTS_SQL
from tabwright.sources.tables import read_table
from tabwright.streaming.equipment import stream_equip_daily_loss, stream_equip_quotes
from tabwright.streaming.signals import stream_signal_alerts
from tests import brute_force as brute
from tests import odd_tables
from tests.support import assert_same_rows, records, collect_rows, run_sql


@pytest.fixture(scope="module")
def reading_logits(odd_dir):
    readings = records(odd_dir, "signal_readings")
    logits = brute.outputs(brute.load_models(odd_dir, "signal")[-1], readings).tolist()
    return [
        (r, z if None not in (r["rsrp"], r["rsrq"], r["snr"]) else None)
        for r, z in zip(readings, logits)
    ]


@pytest.fixture(scope="module")
def quotes(odd_dir):
    model = brute.load_models(odd_dir, "equip")[-1]
    requests = run_sql(odd_dir, VALIDATED_REQUESTS_SQL)
    scorable = brute.filter_known_categories(
        model, [request for request in requests if request["refusal"] is None]
    )
    for request in requests:
        request |= {
            "status": request["refusal"] or "unseen",
            "log_price": None,
            "price": None,
        }
    for request, output in zip(scorable, brute.outputs(model, scorable)[:, 0]):
        with np.errstate(over="ignore"):
            request |= {
                "status": "ok",
                "log_price": float(output),
                "price": float(np.expm1(output)),
            }
    return requests


@pytest.fixture(scope="module")
def sale_errors(odd_dir):
    model = brute.load_models(odd_dir, "equip")[-1]
    sales = brute.valid_sales(odd_dir)
    scored = brute.filter_known_categories(model, sales)
    for sale, output in zip(scored, brute.outputs(model, scored)[:, 0]):
        sale |= {
            "error": output - sale["log_price"],
            "huber": float(brute.huber(output - sale["log_price"])),
        }
    return pd.DataFrame(sales)


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def test_signal_alerts(spark, odd_dir, reading_logits):
    expected = [
        {
            "row_id": r["row_id"],
            "rat": r["rat"],
            "cid": r["cid"],
            "weak_probability": 1 / (1 + np.exp(z[0] - z[1])),
        }
        for r, z in reading_logits
        if z and z[1] > z[0]
    ]
    assert_same_rows(stream_signal_alerts(spark, odd_dir), expected)


def test_equipment_quotes(spark, odd_dir, quotes):
    assert {quote["status"] for quote in quotes} >= {
        "ok",
        "unseen",
        "bad_date",
        "slot_gap",
    }
    assert_same_rows(
        equipment.equip_saved_quotes(spark, odd_dir),
        select_columns(quotes, *equipment.PREDICTION_COLUMNS),
    )


def test_streaming_quotes(spark, odd_dir, quotes):
    assert_same_rows(
        stream_equip_quotes(spark, odd_dir),
        select_columns(quotes, "request_id", "received_at", "status", "price"),
    )


def test_equipment_losses(spark, odd_dir):
    sales, expected = brute.valid_sales(odd_dir), []
    for model in brute.load_models(odd_dir, "equip"):
        scored = brute.filter_known_categories(model, sales)
        errors = brute.outputs(model, scored)[:, 0] - brute.column(scored, "log_price")
        counts = (len(scored), len(sales) - len(scored))
        values = (
            model["model_id"],
            *counts,
            brute.huber(errors).mean(),
            (errors**2).mean(),
        )
        expected.append(dict(zip(equipment.LOSS_COLUMNS, values)))
    assert_same_rows(equipment.equip_saved_huber_loss(spark, odd_dir), expected)


def test_errors_by_server(spark, odd_dir, sale_errors):
    expected = []
    for server, sales in sale_errors.dropna().groupby("serverid"):
        max_error_row_id = sales.row_id[sales.error.abs().round(6).idxmax()]
        values = (
            server,
            len(sales),
            sales.error.mean(),
            sales.huber.mean(),
            max_error_row_id,
        )
        expected.append(dict(zip(equipment.SERVER_COLUMNS, values)))
    assert_same_rows(equipment.equip_error_by_server(spark, odd_dir), expected)


def test_daily_loss(spark, odd_dir, sale_errors):
    expected = [
        {
            "sale_date": day,
            "scored_count": sales.huber.count(),
            "unseen_count": sales.huber.isna().sum(),
            "huber_loss": sales.huber.mean() if sales.huber.count() else None,
        }
        for day, sales in sale_errors.groupby("sale_date")
    ]
    assert_same_rows(stream_equip_daily_loss(spark, odd_dir), expected)


def test_error_quantiles_are_within_rank_tolerance(spark, odd_dir, sale_errors):
    groups = {
        name: np.sort(sales.error.abs())
        for name, sales in sale_errors.dropna().groupby("main_attrs")
    }
    estimates = collect_rows(equipment.approx_equip_error_quantiles(spark, odd_dir))
    assert {row["main_attrs"]: row["scored_count"] for row in estimates} == {
        k: len(v) for k, v in groups.items()
    }
    for row in estimates:
        errors = groups[row["main_attrs"]]
        for percent in equipment.PERCENTILES:
            rank = percent / 100 * len(errors)
            tolerance = 0.005 * len(errors)
            rank_bounds = np.array(
                [np.floor(rank - tolerance), np.ceil(rank + tolerance)]
            )
            lower, upper = errors[rank_bounds.clip(1, len(errors)).astype(int) - 1]
            assert lower - 1e-6 <= row[f"error_p{percent}"] <= upper + 1e-6


def compute_price_errors(predicted, prices):
    return ((predicted - prices) ** 2).mean(), np.sqrt(
        (np.log(np.maximum(predicted, 1) / prices) ** 2).mean()
    )


def assert_saved_weights(spark, output_dir, reference):
    for saved, expected in zip(
        load_model(spark, output_dir / "model").network.layers,
        reference["layers"],
        strict=True,
    ):
        np.testing.assert_allclose(saved.weights.T, expected["weights"], atol=1e-7)


def test_equipment_warm_start(spark, odd_dir, tmp_path):
    model = brute.load_models(odd_dir, "equip")[-1]
    sales = brute.filter_known_categories(model, brute.valid_sales(odd_dir))
    targets = brute.column(sales, "log_price")[:, None]
    steps = brute.run_adam_steps(
        model,
        sales,
        lambda out: (out - targets).clip(-1, 1) / len(sales),
        10,
        0.001,
        shrink=1 - 1e-5,
        clip=True,
    )
    expected = [
        {
            "step_no": step,
            "loss": brute.huber(out - targets).mean(),
            "gradient_norm": grad_norm,
        }
        for step, (out, grad_norm) in enumerate(steps)
    ]
    assert_same_rows(
        equipment.equip_warm_start(spark, odd_dir, tmp_path), expected, 1e-8
    )
    assert_saved_weights(spark, tmp_path, model)


REGISTRY_JOBS = {
    equipment.equip_saved_quotes: 0,
    equipment.equip_saved_huber_loss: 2,
    equipment.equip_error_by_server: 0,
    equipment.approx_equip_error_quantiles: 0,
    equipment.equip_warm_start: 0,
    stream_signal_alerts: 0,
    stream_equip_quotes: 0,
    stream_equip_daily_loss: 0,
}


@pytest.fixture(scope="module")
def incomplete_dir(small_dir, tmp_path_factory):
    models = odd_tables.read(small_dir, "saved_models")
    incomplete = pa.Table.from_pylist(
        [row for row in models.to_pylist() if None in row.values()], models.schema
    )
    return odd_tables.write_first_rows(
        small_dir, tmp_path_factory.mktemp("incomplete"), 10, saved_models=incomplete
    )


@pytest.mark.parametrize("job", REGISTRY_JOBS, ids=lambda job: job.__name__)
def test_jobs_handle_empty_input_and_incomplete_models(
    spark, empty_dir, incomplete_dir, job
):
    empty_input_df = job(spark, empty_dir)
    no_model_df = job(spark, incomplete_dir)
    assert len(collect_rows(empty_input_df)) == REGISTRY_JOBS[job]
    assert collect_rows(no_model_df) == []
    assert no_model_df.dtypes == empty_input_df.dtypes


def test_registry_entry_round_trip(spark, small_dir):
    for row in records(small_dir, "saved_models"):
        if row["task"] in ("equip", "house") and None not in row.values():
            snapshot_df = read_table(spark, small_dir, "saved_models").where(
                f"model_id <= {row['model_id']}"
            )
            model = get_latest_model(snapshot_df, row["task"])
            assert collect_rows(
                to_registry_entry(spark, model, row["model_id"], row["task"])
            ) == [row]


def make_linear_model(model_id, task, field, levels=()):
    """Build a synthetic model with no hidden layers whose last output is its ID plus the sum of its inputs."""
    weights = [[0.0] * (1 + len(levels))] * (task == "signal") + [
        [1.0] * (1 + len(levels))
    ]
    return {
        "model_id": model_id,
        "task": task,
        "scaler": [{"field": field, "center": 0.0, "spread": 1.0}],
        "encoder": [{"field": name, "category": category} for name, category in levels],
        "layers": [
            {"weights": weights, "bias": [0.0] * (len(weights) - 1) + [model_id]}
        ],
    }


def write_tables_with_models(source_dir, output_dir, models):
    models_table = pa.Table.from_pylist(
        models, odd_tables.read(source_dir, "saved_models").schema
    )
    return odd_tables.write_first_rows(
        source_dir, output_dir, 2000, saved_models=models_table
    )
