"""Threshold sweep for tuning the probability at which a reading triggers an alert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, desc, expr, lit, min_by

from tabwright.learning.registry import get_latest_entry
from tabwright.operators.bounded import create_empty_df
from tabwright.plans.signals.readings import (
    DEDUP_KEY,
    LABEL_COLUMN,
    MEASURES_NOT_NULL,
    read_readings,
)
from tabwright.plans.signals.saved import TASK, classify
from tabwright.sources.tables import read_table
from tabwright.workspace import materialize

SCORE_SCALE = 1_000_000
_SCORES_PER_BUCKET = 1000
_COUNT_COLUMNS = ("alert_count", "tp", "fp")
SWEEP_COLUMNS = {
    **dict.fromkeys(("model_id", "threshold_millionths", "alert_count"), "BIGINT"),
    "alert_share": "DOUBLE",
    **dict.fromkeys(("tp", "fp", "fn", "tn"), "BIGINT"),
    **dict.fromkeys(("weak_precision", "weak_recall", "weak_f1"), "DOUBLE"),
}


def _add_cumulative_counts(
    score_counts_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Replace each count with its cumulative sum by descending score, and add its grand total as ``all_<count>``.

    Scores are bucketed so the cumulative sums run in parallel. Only the bucket totals (at most 1,001 rows) are
    shuffled to a single partition.
    """
    bucketed_df = score_counts_df.withColumn(
        "band", expr(f"score DIV {_SCORES_PER_BUCKET}")
    )
    higher_buckets_window = Window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals_df = bucketed_df.groupBy("band").agg(
        *(
            coalesce(F.sum(F.sum(col)).over(higher_buckets_window), lit(0)).alias(
                f"above_{col}"
            )
            for col in count_cols
        ),
        *(
            F.sum(F.sum(col)).over(Window.partitionBy()).alias(f"all_{col}")
            for col in count_cols
        ),
    )
    bucket_window = Window.partitionBy("band").orderBy(desc("score"))
    cumulative_cols = {
        col: F.sum(col).over(bucket_window) + F.col(f"above_{col}")
        for col in count_cols
    }
    return bucketed_df.join(broadcast(bucket_totals_df), "band").withColumns(
        cumulative_cols
    )


def signal_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest classifier's alert volume, precision and recall using each distinct score as a threshold.

    A reading's score is its weak-signal probability rounded to millionths, and it triggers an alert when
    ``score >= threshold``. Alert volume covers all readings with non-null measures, including duplicates, to match the
    alert stream. The confusion matrix covers only usable (deduplicated and labeled) readings. Ratios with a zero
    denominator are 0. Duplicates are aggregated before inference, so each distinct reading is scored once. Returns an
    empty DataFrame if there is no complete classifier.
    """
    entry = get_latest_entry(read_table(spark, data_dir, "saved_models"), TASK)
    if entry is None:
        return create_empty_df(spark, SWEEP_COLUMNS)
    readings_df = read_readings(spark, data_dir).filter(MEASURES_NOT_NULL)
    deduped_df = readings_df.groupBy(*DEDUP_KEY).agg(
        count("*").alias("copies"), min_by(LABEL_COLUMN, "row_id").alias(LABEL_COLUMN)
    )
    score_col = expr(
        f"bigint(round({SCORE_SCALE} / (1 + exp(logits[0] - logits[1])))) AS score"
    )
    count_aggs = map(
        expr,
        (
            "sum(copies)",
            f"count_if({LABEL_COLUMN} = 1)",
            f"count_if({LABEL_COLUMN} = 0)",
        ),
    )
    score_counts_df = materialize(
        classify(entry.model, deduped_df)
        .groupBy(score_col)
        .agg(*count_aggs)
        .toDF("score", *_COUNT_COLUMNS)
    )

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

    volume_exprs = (
        f"{entry.model_id}L",
        "score",
        "alert_count",
        safe_divide("alert_count", "all_alert_count"),
    )
    confusion_exprs = ("tp", "fp", "all_tp - tp", "all_fp - fp")
    metric_exprs = (
        safe_divide("tp", "tp + fp"),
        safe_divide("tp", "all_tp"),
        safe_divide("2 * tp", "tp + fp + all_tp"),
    )
    return (
        _add_cumulative_counts(score_counts_df, _COUNT_COLUMNS)
        .selectExpr(*volume_exprs, *confusion_exprs, *metric_exprs)
        .toDF(*SWEEP_COLUMNS)
    )
