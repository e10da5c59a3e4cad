"""Scoring, monitoring and warm-start jobs for the price models in the model registry.

Every job in this module returns no rows if the registry has no complete price model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, percentile_approx

from tabwright.functions import sqltext
from tabwright.functions.metrics import huber, mse
from tabwright.learning.model import Model, load_model, save_model
from tabwright.learning.objectives import Huber
from tabwright.learning.recipes import ROBUST_REGRESSOR_RECIPE
from tabwright.learning.registry import (
    compare_models,
    get_complete_entries,
    get_latest_model,
    fill_missing_summaries,
    score_with_models,
)
from tabwright.learning.warm_start import continue_training
from tabwright.operators.bounded import create_empty_df
from tabwright.operators.encoding import observed_categories
from tabwright.plans.equipment.declared import (
    CATEGORICAL_COLUMNS,
    MAIN_ATTR_COLUMN,
    read_declared_attributes,
)
from tabwright.plans.equipment.preparation import deduplicate_requests
from tabwright.plans.equipment.scoring import covered_by, score_requests, score_sales
from tabwright.plans.equipment.validation import read_valid_sales
from tabwright.session import run_concurrently
from tabwright.sources.storage import child, resolve_output_folder, write_table
from tabwright.sources.tables import read_table
from tabwright.workspace import materialize

TASK = "equip"

PREDICTION_COLUMNS = {
    "request_id": "BIGINT",
    "status": "STRING",
    "log_price": "DOUBLE",
    "price": "DOUBLE",
}
LOSS_COLUMNS = {
    **dict.fromkeys(("model_id", "scored_count", "unseen_count"), "BIGINT"),
    **dict.fromkeys(("huber_loss", "mse"), "DOUBLE"),
}
SERVER_COLUMNS = {
    "serverid": "BIGINT",
    "scored_count": "BIGINT",
    "mean_error": "DOUBLE",
    "huber_loss": "DOUBLE",
    "worst_row_id": "BIGINT",
}
PERCENTILES = (50, 90, 99)
QUANTILE_COLUMNS = {
    MAIN_ATTR_COLUMN: "STRING",
    "scored_count": "BIGINT",
    **{f"error_p{p}": "DOUBLE" for p in PERCENTILES},
}
STEP_COLUMNS = {"step_no": "INT", "loss": "DOUBLE", "gradient_norm": "DOUBLE"}

COVERAGE_COUNT_EXPRS = (
    "count(predicted) AS scored_count",
    "count(*) - count(predicted) AS unseen_count",
)


def load_latest_price_model(spark: SparkSession, data_dir: str) -> Model | None:
    return get_latest_model(read_table(spark, data_dir, "saved_models"), TASK)


def _load_model_and_sales(spark: SparkSession, data_dir: str) -> list:
    return run_concurrently(
        spark,
        lambda: load_latest_price_model(spark, data_dir),
        lambda: read_valid_sales(spark, data_dir),
    )


def _compute_residuals(model: Model, sales: DataFrame) -> DataFrame:
    return (
        score_sales(model, sales)
        .filter("predicted IS NOT NULL")
        .selectExpr("*", "predicted - log_price AS error")
    )


def equip_saved_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deploy the latest model to the ``model`` folder, reload it, and write its predictions to ``quotes``."""
    model, output = load_latest_price_model(spark, data_dir), resolve_output_folder(
        spark, output
    )
    if model is None:
        return create_empty_df(spark, PREDICTION_COLUMNS)
    declared, _ = run_concurrently(
        spark,
        lambda: read_declared_attributes(spark, data_dir),
        lambda: save_model(spark, model, child(output, "model")),
    )
    requests = deduplicate_requests(read_table(spark, data_dir, "equip_requests"))
    predictions = score_requests(
        load_model(spark, child(output, "model")), requests, declared
    )
    return write_table(predictions.select(*PREDICTION_COLUMNS), child(output, "quotes"))


def equip_saved_huber_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all saved models by their loss on log prices, over the valid sales that each one covers."""
    sales = read_valid_sales(spark, data_dir)
    losses = (huber("log_price", "predicted"), mse("log_price", "predicted"))

    def summarize(models: dict[int, Model]) -> DataFrame:
        scored_df = score_with_models(models, sales, covered_by).selectExpr(
            "*", "outputs[0] AS predicted"
        )
        summaries = scored_df.groupBy("model_id").agg(
            *map(expr, COVERAGE_COUNT_EXPRS), *losses
        )
        return fill_missing_summaries(
            models, summaries.toDF(*LOSS_COLUMNS), ["scored_count", "unseen_count"]
        )

    return compare_models(
        read_table(spark, data_dir, "saved_models"), TASK, summarize, LOSS_COLUMNS
    )


def equip_error_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest model's error metrics per game server, including the sale with the largest absolute error."""
    model, sales = _load_model_and_sales(spark, data_dir)
    if model is None:
        return create_empty_df(spark, SERVER_COLUMNS)
    # Round the error so that ties are broken by row_id rather than floating-point noise.
    worst_row_id = expr(
        "min(struct(-round(abs(error), 6) AS closeness, row_id)).row_id"
    )
    aggregations = (
        count("error"),
        avg("error"),
        huber("log_price", "predicted"),
        worst_row_id,
    )
    return (
        _compute_residuals(model, sales)
        .groupBy("serverid")
        .agg(*aggregations)
        .toDF(*SERVER_COLUMNS)
    )


def approx_equip_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the latest model's absolute error per main attribute."""
    model, sales = _load_model_and_sales(spark, data_dir)
    if model is None:
        return create_empty_df(spark, QUANTILE_COLUMNS)
    quantiles = percentile_approx(F.abs("error"), [p / 100 for p in PERCENTILES]).alias(
        "quantiles"
    )
    quantiles_df = (
        _compute_residuals(model, sales)
        .groupBy(MAIN_ATTR_COLUMN)
        .agg(expr("count(*) AS scored_count"), quantiles)
    )
    percentile_exprs = (
        f"quantiles[{i}] AS error_p{percentile}"
        for i, percentile in enumerate(PERCENTILES)
    )
    return quantiles_df.selectExpr(MAIN_ATTR_COLUMN, "scored_count", *percentile_exprs)


def equip_encoder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each saved model's encoder covers the categories in the current valid sales."""
    observed_df = materialize(
        observed_categories(read_valid_sales(spark, data_dir), CATEGORICAL_COLUMNS),
        "levels",
    )
    field_expr = f"explode({sqltext.array(map(sqltext.text, CATEGORICAL_COLUMNS), 'STRING')}) AS field"
    saved_df = (
        get_complete_entries(read_table(spark, data_dir, "saved_models"), TASK)
        .selectExpr("model_id", "encoder", field_expr)
        .selectExpr(
            "model_id",
            "field",
            "explode_outer(filter(encoder, entry -> entry.field = field)) AS entry",
        )
        .selectExpr(
            "model_id", "field", "entry.category", "entry IS NOT NULL AS is_saved"
        )
    )
    coverage_exprs = (
        "count_if(is_saved) AS saved_levels",
        "count(row_count) AS shared",
        "sum(row_count) AS covered_sales",
    )
    coverage_df = (
        saved_df.join(observed_df, ["field", "category"], "left")
        .groupBy("model_id", "field")
        .agg(*map(expr, coverage_exprs))
    )
    totals_df = observed_df.groupBy("field").agg(
        expr("count(*) AS observed_levels"), expr("sum(row_count) AS sales")
    )
    return (
        coverage_df.join(totals_df, "field", "left")
        .fillna(0)
        .selectExpr(
            "model_id",
            "field",
            "saved_levels",
            "observed_levels",
            "observed_levels - shared AS new_levels",
            "saved_levels - shared AS vanished_levels",
            "sales - covered_sales AS unseen_sales",
        )
    )


def equip_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None, steps: int = 10
) -> DataFrame:
    """Continue training the latest model on the valid sales it covers, and save the result to ``model``."""
    model, sales = _load_model_and_sales(spark, data_dir)
    if model is None:
        return create_empty_df(spark, STEP_COLUMNS)
    covered_sales = model.features.encoder.locate(sales).filter(covered_by(model))
    updated_model, report = continue_training(
        model,
        covered_sales,
        "log_price",
        Huber(),
        ROBUST_REGRESSOR_RECIPE.optimizer,
        steps,
    )
    save_model(
        spark, updated_model, child(resolve_output_folder(spark, output), "model")
    )
    return report.select(*STEP_COLUMNS)
