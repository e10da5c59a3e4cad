"""Epoch metrics, learning curves, cross-validation summaries and learning rate schedules from batch logs.

Every report first aggregates the logs to one row per epoch and phase, so window partitions hold only
epoch-level rows, regardless of how many batches a run logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.learning.recipes import ROBUST_REGRESSOR_RECIPE
from tabwright.operators.history import (
    COUNTED,
    cv_summary_final,
    cv_summary_pooled,
    epoch_loss,
    learning_curve,
    plateau_schedule,
)
from tabwright.sources.tables import read_table

EPOCH_KEY = ("run_id", "fold", "epoch", "phase")
BATCH_KEY = (*EPOCH_KEY, "batch_no")


def read_deduplicated_batches(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    """Read the batch logs matching a SQL condition, deduplicating records that were sent more than once."""
    return (
        read_table(spark, data_dir, "batch_logs")
        .filter(condition)
        .drop("logged_at")
        .distinct()
    )


def run_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy per run, fold, epoch and phase."""
    return epoch_loss(read_deduplicated_batches(spark, data_dir), EPOCH_KEY)


def run_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation scores per epoch, with the running best validation score.

    House runs log mean squared log error, so their score is the square root of the loss.
    """
    group_cols = ("run_id", "task", "fold")
    epochs = epoch_loss(
        read_deduplicated_batches(spark, data_dir, COUNTED), [*EPOCH_KEY, "task"]
    )
    scored = epochs.selectExpr(
        "*",
        "CASE WHEN task != 'house' THEN loss WHEN loss >= 0 THEN sqrt(loss) END AS score",
    )
    best_score_expr = f"min(valid_score) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY epoch) AS best_valid_score"
    return learning_curve(scored, group_cols, {"score": "score"}).selectExpr(
        "*", best_score_expr
    )


def run_pooled_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier run's mean and stddev of validation loss and accuracy over all folds and epochs."""
    epochs = epoch_loss(
        read_deduplicated_batches(spark, data_dir, f"task = 'signal' AND {COUNTED}"),
        EPOCH_KEY,
    )
    return cv_summary_pooled(epochs, ["loss", "accuracy"], ["run_id"])


def run_final_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each house run's final-epoch training and validation log RMSE, averaged over folds."""
    epochs = epoch_loss(
        read_deduplicated_batches(spark, data_dir, f"task = 'house' AND {COUNTED}"),
        EPOCH_KEY,
    )
    return cv_summary_final(
        epochs.selectExpr("*", "sqrt(greatest(loss, 0D)) AS log_rmse"),
        "log_rmse",
        ["run_id"],
    )


def run_plateau_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning rate after each epoch of each equipment run, reduced when validation loss plateaus."""
    batches = read_deduplicated_batches(
        spark, data_dir, f"task = 'equip' AND phase = 'valid' AND {COUNTED}"
    )
    epochs = epoch_loss(batches, EPOCH_KEY).selectExpr(
        "run_id", "fold", "epoch", "loss AS valid_loss"
    )
    schedule = plateau_schedule(
        epochs,
        ["run_id", "fold"],
        ROBUST_REGRESSOR_RECIPE.plateau,
        ROBUST_REGRESSOR_RECIPE.optimizer.rate,
    )
    return schedule.select(
        *epochs.columns, "best_loss", "stalled_epochs", "learning_rate"
    )
