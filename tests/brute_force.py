"""Slow, plain versions of the jobs that SQL cannot state. They share no logic with the library."""

import csv
import hashlib
import json
import math
import re

import numpy as np

from tabwright.plans.equipment import sql as equipment_sql
from tabwright.plans.signals import sql as signal_sql
from tabwright.sources.tables import SALE_COLUMNS
from tests.support import records, run_sql

LEARNED = ("weights", "bias", "norm_gain", "norm_shift")
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def usable_readings(folder):
    return run_sql(folder, f"{signal_sql.USABLE_READINGS} ORDER BY row_id")


def valid_sales(folder):
    columns = f"row_id, main_attrs, combination, sale_date, price, log_price, {equipment_sql.FEATURES}"
    return run_sql(
        folder, f"SELECT {columns} FROM ({equipment_sql.VALID_SALES}) ORDER BY row_id"
    )


def houses(folder, table):
    rows = records(folder, table)
    for row in rows:
        row |= {
            name: None
            for name, value in row.items()
            if isinstance(value, float) and not math.isfinite(value)
        }
        areas = [row["total_bsmt_sf"], row["first_flr_sf"], row["second_flr_sf"]]
        row["total_sf"] = None if None in areas else sum(areas)
    return rows


def priced_houses(folder):
    return [
        row for row in houses(folder, "house_train") if (row["sale_price"] or 0) > 0
    ]


def column(rows, name):
    return np.array([row[name] for row in rows])


def models(folder, task):
    """The complete models of a task, oldest first."""
    rows = [
        row
        for row in records(folder, "saved_models")
        if row["task"] == task and None not in row.values()
    ]
    for row in rows:
        row["layers"] = [
            {k: np.array(v) for k, v in layer.items() if v is not None}
            for layer in row["layers"]
        ]
    return sorted(rows, key=lambda row: row["model_id"])


def covered(model, rows):
    known = {(level["field"], level["category"]) for level in model["encoder"]}
    return [
        row
        for row in rows
        if {(field, row[field]) for field in ("main_attrs", "combination")} <= known
    ]


def dense_inputs(model, rows):
    def text(value):
        return None if value is None else str(value)

    return np.array(
        [
            [
                (
                    0
                    if row[s["field"]] is None
                    else (row[s["field"]] - s["center"]) / s["spread"]
                )
                for s in model["scaler"]
            ]
            + [
                text(row[level["field"]]) == level["category"]
                for level in model["encoder"]
            ]
            for row in rows
        ]
    ).reshape(len(rows), len(model["scaler"]) + len(model["encoder"]))


def run_layers(layers, x):
    """The outputs, and a function from the slope at the outputs to each layer's gradients."""
    layer, rest = layers[0], layers[1:]
    linear = x @ layer["weights"].T + layer["bias"]
    if not rest:
        return linear, lambda slope: [{"weights": slope.T @ x, "bias": slope.sum(0)}]
    root = np.sqrt(layer["norm_var"] + 1e-5) if "norm_var" in layer else 1
    standard = (np.maximum(linear, 0) - layer.get("norm_mean", 0)) / root
    outputs, later = run_layers(
        rest, standard * layer.get("norm_gain", 1) + layer.get("norm_shift", 0)
    )

    def gradients(output_slope):
        after = later(output_slope)
        slope = after[0].pop("slope", output_slope) @ rest[0]["weights"]
        inner = slope * layer.get("norm_gain", 1) / root * (linear > 0)
        norm = {"norm_gain": (slope * standard).sum(0), "norm_shift": slope.sum(0)}
        return [
            {"weights": inner.T @ x, "bias": inner.sum(0), "slope": inner, **norm},
            *after,
        ]

    return outputs, gradients


def outputs(model, rows):
    return run_layers(model["layers"], dense_inputs(model, rows))[0]


def huber(errors):
    return np.where(np.abs(errors) <= 1, errors**2 / 2, np.abs(errors) - 0.5)


def cross_entropies(logits, labels):
    return (
        np.logaddexp(logits[:, 0], logits[:, 1])
        - logits[np.arange(len(labels)), labels]
    )


def adam_steps(model, rows, slope_of, steps, rate, l2=0.0, shrink=1.0, clip=False):
    """Train ``model`` in place on all rows; yield the outputs and the gradient's norm before every step."""
    x = dense_inputs(model, rows)
    layers = model["layers"]
    moments = {}
    names = [
        (no, name)
        for no, layer in enumerate(layers)
        for name in LEARNED
        if name in layer
    ]
    for step in range(1, steps + 2):
        predicted, gradients_of = run_layers(layers, x)
        gradients = gradients_of(slope_of(predicted))
        norm = math.sqrt(sum((gradients[no][name] ** 2).sum() for no, name in names))
        yield predicted, norm
        for no, name in names if step <= steps else []:
            gradient = (
                gradients[no][name] * (min(1, 1 / (norm + 1e-6)) if clip else 1)
                + l2 * layers[no][name]
            )
            first, second = moments.get((no, name), (0, 0))
            first, second = moments[no, name] = (
                0.9 * first + 0.1 * gradient,
                0.999 * second + 0.001 * gradient**2,
            )
            change = (
                rate
                * first
                / (1 - 0.9**step)
                / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            )
            layers[no][name] = layers[no][name] * shrink - change


def audited_files(folder, datasets):
    published = {
        row["file_name"]: row["published_sha1"]
        for row in records(folder, "file_manifest")
    }
    for file in records(folder, "cached_files"):
        if file["dataset"] in datasets:
            intact = hashlib.sha1(
                file["file_text"].encode()
            ).hexdigest() == published.get(file["file_name"])
            yield file | {
                "audit": (
                    "ok"
                    if intact
                    else "mismatch" if file["file_name"] in published else "unlisted"
                )
            }


def split_files(folder, datasets):
    """The header and the split lines of every verified CSV file that is not empty."""
    for file in audited_files(folder, datasets):
        lines = [
            next(csv.reader([line]))
            for line in re.split("\r|\n", file["file_text"])
            if line
        ]
        if lines and file["audit"] == "ok":
            yield file, lines[0], lines[1:]


def parse(text, sql_type):
    if text is None or sql_type == "STRING":
        return text
    if sql_type == "BIGINT":
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
            else None
        )
    return (
        float(text)
        if re.fullmatch(DECIMAL, text) and math.isfinite(float(text))
        else None
    )


def _json_value(value, sql_type):
    if sql_type == "STRING":
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if sql_type == "BIGINT":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    return float(value) if type(value) in (int, float) else None


def json_records(file_name, text):
    try:
        objects = json.loads(text, parse_constant=int)
    except ValueError:
        objects = None
    if not isinstance(objects, list) or not all(
        isinstance(item, dict) for item in objects
    ):
        return [
            {
                "file_name": file_name,
                "record_no": 0,
                "status": "bad_file",
                **dict.fromkeys(SALE_COLUMNS),
            }
        ]
    return [
        {"file_name": file_name, "record_no": no, "status": "ok"}
        | {
            name: _json_value(item.get(name), sql_type)
            for name, sql_type in SALE_COLUMNS.items()
        }
        for no, item in enumerate(objects, 1)
    ]


def delivered_sales(folder):
    files = audited_files(folder, ["equip"])
    return [
        row
        for file in files
        for row in json_records(file["file_name"], file["file_text"])
    ]
