"""Tests for model tuning, monitoring, publishing and refresh."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabwright.learning.recipes import REGRESSOR_RECIPE
from tabwright.plans.equipment.refresh import equip_model_refresh
from tabwright.plans.equipment.saved import equip_saved_quotes
from tabwright.plans.equipment.sql import VALIDATED_REQUESTS_SQL
from tabwright.sources.tables import read_table
from tests import brute_force as brute
from tests import odd_tables
from tests.support import assert_same_rows, records, collect_rows, run_sql

SHORT_RECIPE = replace(REGRESSOR_RECIPE, epochs=4, workers=4)


def test_refreshed_model_matches_dense_training_on_all_sales(
    spark, small_dir, tmp_path
):
    old_sales = odd_tables.read(small_dir, "equip_sales")
    new_sales = pa.Table.from_pylist(
        [row for row in brute.load_delivered_sales(small_dir) if row["status"] == "ok"],
        old_sales.schema,
    )
    combined_dir = odd_tables.write_first_rows(
        small_dir, tmp_path, 0, equip_sales=pa.concat_tables([old_sales, new_sales])
    )
    sales = brute.valid_sales(combined_dir)
    model = brute.load_models(small_dir, "equip")[-1]
    saved_levels = list(model["encoder"])
    first_layer = model["layers"][0]
    for field in ("main_attrs", "combination"):
        feature_indices = [
            len(model["scaler"]) + i
            for i, level in enumerate(saved_levels)
            if level["field"] == field
        ]
        for category in {sale[field] for sale in sales} - {
            level["category"] for level in saved_levels
        }:
            model["encoder"].append({"field": field, "category": category})
            first_layer["weights"] = np.column_stack(
                [
                    first_layer["weights"],
                    first_layer["weights"][:, feature_indices].mean(axis=1),
                ]
            )
    targets = brute.column(sales, "log_price")[:, None]
    adam_settings = {"steps": 10, "rate": 0.001, "shrink": 1 - 1e-5, "clip": True}
    list(
        brute.run_adam_steps(
            model,
            sales,
            lambda outputs: (outputs - targets).clip(-1, 1) / len(sales),
            **adam_settings
        )
    )
    valid_requests = brute.filter_known_categories(
        model,
        [
            row
            for row in run_sql(small_dir, VALIDATED_REQUESTS_SQL)
            if row["refusal"] is None
        ],
    )
    expected_prices = dict(
        zip(
            brute.column(valid_requests, "request_id"),
            np.expm1(brute.outputs(model, valid_requests)[:, 0]),
        )
    )

    quotes_df = equip_model_refresh(spark, small_dir)
    assert dict(
        quotes_df.where("new_status = 'ok'").select("request_id", "new_price").collect()
    ) == pytest.approx(expected_prices)
    old_quotes = collect_rows(equip_saved_quotes(spark, small_dir).drop("log_price"))
    assert_same_rows(
        quotes_df.selectExpr(
            "request_id", "old_status AS status", "old_price AS price"
        ),
        old_quotes,
    )
    status_changes_df = (
        quotes_df.where("old_status != new_status")
        .select("old_status", "new_status")
        .distinct()
    )
    assert status_changes_df.collect() == [("unseen", "ok")]
