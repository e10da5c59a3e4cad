"""Refresh the deployed price model with newly ingested sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.learning.model import Model
from tabwright.learning.objectives import Huber
from tabwright.learning.recipes import ROBUST_REGRESSOR_RECIPE
from tabwright.learning.registry import publish_to_registry_copy
from tabwright.learning.warm_start import continue_training
from tabwright.operators.bounded import create_empty_df
from tabwright.operators.encoding import Encoder
from tabwright.plans.deliveries.ingest import ingest_sales, read_cache
from tabwright.plans.equipment.declared import (
    CATEGORICAL_COLUMNS,
    Declared,
    read_declared_attributes,
    read_sales,
)
from tabwright.plans.equipment.preparation import deduplicate_requests
from tabwright.plans.equipment.saved import TASK, load_latest_price_model
from tabwright.plans.equipment.scoring import score_requests
from tabwright.plans.equipment.validation import quarantine_invalid, with_features
from tabwright.sources.storage import (
    accepted,
    child,
    resolve_output_folder,
    write_table,
)
from tabwright.sources.tables import SALE_COLUMNS, read_table

REFRESH_COLUMNS = {"request_id": "BIGINT", "model_id": "BIGINT"}
REFRESH_COLUMNS |= {
    "old_status": "STRING",
    "old_price": "DOUBLE",
    "new_status": "STRING",
    "new_price": "DOUBLE",
}


def _load_all_sales(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Union the stored and ingested sales. An ingested sale's ``row_id`` is a hash of its file name and record number."""
    ingested_df = accepted(
        ingest_sales(read_cache(spark, data_dir), child(output, "delivered"))
    )
    keyed_df = ingested_df.selectExpr(
        "xxhash64(file_name, record_no) AS row_id",
        *SALE_COLUMNS,
        "file_name",
        "record_no",
    )
    return read_sales(spark, data_dir).unionByName(keyed_df, allowMissingColumns=True)


def _with_predicted_price(
    requests: DataFrame, model: Model, declared: Declared, prefix: str
) -> DataFrame:
    scored_df = score_requests(
        model, requests.selectExpr("*", "struct(*) AS as_given"), declared
    )
    return scored_df.selectExpr(
        "as_given.*", f"status AS {prefix}_status", f"price AS {prefix}_price"
    )


def equip_model_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, steps: int = 10
) -> DataFrame:
    """Extend the latest model to all observed combinations, continue training, publish it, and rescore the requests.

    Corrupt files are quarantined under ``delivered`` and invalid sales under ``sales``. The model is published to a copy
    of the registry and reloaded from there. ``quotes`` holds each request's status and price before and after the refresh.
    Returns no rows if there is no complete model or no valid sale.
    """
    old_model = load_latest_price_model(spark, data_dir)
    output = resolve_output_folder(spark, output)
    if old_model is None:
        return create_empty_df(spark, REFRESH_COLUMNS)
    declared = read_declared_attributes(spark, data_dir)
    sales = with_features(
        accepted(
            quarantine_invalid(
                _load_all_sales(spark, data_dir, output), declared, output
            )
        )
    )
    row_count = sales.count()
    if not row_count:
        return create_empty_df(spark, REFRESH_COLUMNS)
    extended_model = old_model.with_levels(
        Encoder.fit(sales, CATEGORICAL_COLUMNS).levels
    )
    new_model, report = continue_training(
        extended_model,
        sales,
        "log_price",
        Huber(),
        ROBUST_REGRESSOR_RECIPE.optimizer,
        steps,
        rows=row_count,
    )
    write_table(report.coalesce(1), child(output, "steps"))
    model_id = publish_to_registry_copy(
        read_table(spark, data_dir, "saved_models"), new_model, TASK, output
    )

    old_prices_df = _with_predicted_price(
        deduplicate_requests(read_table(spark, data_dir, "equip_requests")),
        old_model,
        declared,
        "old",
    )
    comparison_df = _with_predicted_price(
        old_prices_df, load_latest_price_model(spark, output), declared, "new"
    )
    predictions = comparison_df.selectExpr("*", f"{model_id}L AS model_id").select(
        *REFRESH_COLUMNS
    )
    return write_table(predictions, child(output, "quotes"))
