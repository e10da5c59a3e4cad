"""Publish a newly trained classifier to the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.learning.model import load_model
from tabwright.learning.recipes import DEFAULT_WORKERS
from tabwright.learning.registry import publish_to_registry_copy
from tabwright.operators.bounded import create_empty_df
from tabwright.plans.signals.detection import signal_weak_detection
from tabwright.plans.signals.readings import LABEL_COLUMN, read_readings
from tabwright.plans.signals.saved import (
    LOGITS_AND_CLASS,
    PREDICTION_COLUMNS,
    TASK,
    classify,
    newest_classifier,
)
from tabwright.sources.storage import child, resolve_output_folder, write_table
from tabwright.sources.tables import read_table

RELEASE_COLUMNS = (
    dict.fromkeys(("row_id", LABEL_COLUMN, "model_id"), "BIGINT") | PREDICTION_COLUMNS
)


def signal_model_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Train the classifier, publish it to a copy of the registry, and classify every raw reading with it.

    The ``predictions`` use the model reloaded from ``saved_models``, which verifies the published version.
    If there are no training rows, nothing is published and an empty DataFrame is returned.
    """
    output = resolve_output_folder(spark, output)
    if (
        signal_weak_detection(spark, data_dir, output, workers)
        .filter("subset = 'train'")
        .isEmpty()
    ):
        return create_empty_df(spark, RELEASE_COLUMNS)
    model = load_model(spark, child(output, "model"))
    model_id = publish_to_registry_copy(
        read_table(spark, data_dir, "saved_models"), model, TASK, output
    )
    scored = classify(newest_classifier(spark, output), read_readings(spark, data_dir))
    predictions = scored.selectExpr(
        "row_id", LABEL_COLUMN, f"{model_id}L AS model_id", *LOGITS_AND_CLASS
    )
    return write_table(predictions, child(output, "predictions"))
