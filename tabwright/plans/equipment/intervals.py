"""Conformal prediction intervals that quantify the uncertainty of predicted prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from tabwright.functions.scalars import clamp_min, inverse_log_transform
from tabwright.learning.model import Model
from tabwright.operators.bounded import join_lookup, create_empty_df
from tabwright.operators.intervals import compute_conformal_margins
from tabwright.plans.equipment.declared import (
    MAIN_ATTR_COLUMN,
    Declared,
    read_declared_attributes,
    read_sales,
)
from tabwright.plans.equipment.preparation import deduplicate_requests
from tabwright.plans.equipment.saved import load_latest_price_model
from tabwright.plans.equipment.scoring import score_requests, score_sales
from tabwright.plans.equipment.validation import valid_sales
from tabwright.session import run_concurrently
from tabwright.sources.tables import read_table

INTERVAL_COLUMNS = {"request_id": "BIGINT", "status": "STRING", "price": "DOUBLE"}
INTERVAL_COLUMNS |= {
    "low_price": "DOUBLE",
    "high_price": "DOUBLE",
    "calibration_count": "BIGINT",
}
_BYTES_PER_MARGIN = 64


def predict_price_intervals(
    model: Model,
    sales: DataFrame,
    requests: DataFrame,
    declared: Declared,
    coverage: float = 0.9,
) -> DataFrame:
    """Predict each request's price with an interval at the given ``coverage``, calibrated per main attribute.

    The coverage guarantee holds if the model was not trained on ``sales`` and the requests follow the same distribution.
    The interval is null if there is no prediction or the model covers too few sales of that attribute. Bounds are
    clamped to a minimum of 0.
    """
    residuals = score_sales(model, valid_sales(sales, declared)).selectExpr(
        MAIN_ATTR_COLUMN, "log_price - predicted AS residual"
    )
    margins = compute_conformal_margins(
        residuals, "residual", MAIN_ATTR_COLUMN, coverage
    )
    size_bytes = (
        margins.select(
            F.sum(octet_length(MAIN_ATTR_COLUMN) + _BYTES_PER_MARGIN)
        ).first()[0]
        or 0
    )
    predictions = join_lookup(
        score_requests(model, deduplicate_requests(requests), declared),
        margins,
        MAIN_ATTR_COLUMN,
        size_bytes,
    )
    bounds = {
        f"{side}_price": inverse_log_transform(expr(f"log_price + {side}_margin"))
        for side in ("low", "high")
    }
    intervals_df = predictions.withColumns(
        {name: clamp_min(price, 0.0) for name, price in bounds.items()}
    )
    result_df = intervals_df.withColumn(
        "calibration_count",
        expr("if(status = 'ok', coalesce(calibration_count, 0), NULL)"),
    )
    return result_df.select(*INTERVAL_COLUMNS)


def equip_price_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Predict price intervals with the latest saved model, calibrated on the sales. Return no rows if there is no model."""
    model, declared = run_concurrently(
        spark,
        lambda: load_latest_price_model(spark, data_dir),
        lambda: read_declared_attributes(spark, data_dir),
    )
    if model is None:
        return create_empty_df(spark, INTERVAL_COLUMNS)
    requests = read_table(spark, data_dir, "equip_requests")
    return predict_price_intervals(
        model, read_sales(spark, data_dir), requests, declared, coverage
    )
