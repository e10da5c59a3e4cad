"""Live monitoring of training runs from their streamed batch logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tabwright.operators.history import COUNTED
from tabwright.plans.runs.reports import BATCH_KEY
from tabwright.sources.storage import resolve_output_folder
from tabwright.streaming.backfill import backfill
from tabwright.streaming.resends import deduplicate_stream
from tabwright.streaming.sinks import SummaryTable


class _ProgressTable(SummaryTable):
    def merge(self, summaries: DataFrame) -> DataFrame:
        # A fold's latest validation epoch never decreases, so losses from earlier epochs can be dropped.
        is_latest_expr = (
            "valid_epoch = max(valid_epoch) OVER (PARTITION BY run_id, fold) AS newest"
        )
        return super().merge(summaries.selectExpr("*", is_latest_expr))


PROGRESS_TABLE = _ProgressTable(
    "progress",
    {
        **dict.fromkeys(
            ("run_id", "fold", "batch_count", "skipped_count", "latest_epoch"), "BIGINT"
        ),
        "last_logged_at": "TIMESTAMP_NTZ",
        "valid_epoch": "BIGINT",
        "valid_loss": "DOUBLE",
        "valid_rows": "DOUBLE",
    },
    {
        "batch_count": "sum(batch_count)",
        "skipped_count": "sum(skipped_count)",
        "latest_epoch": "max(latest_epoch)",
        "last_logged_at": "max(last_logged_at)",
        "valid_epoch": "max(valid_epoch)",
        "valid_loss": "sum(valid_loss * valid_rows) FILTER (WHERE newest) / sum(valid_rows) FILTER (WHERE newest)",
        "valid_rows": "sum(valid_rows) FILTER (WHERE newest)",
    },
)


def _summarize_batches(batches: DataFrame) -> DataFrame:
    """Aggregate to one row per fold and validation epoch, plus one row for each fold's remaining batches."""
    with_valid_epoch = batches.selectExpr(
        "*", f"if({COUNTED} AND phase = 'valid', epoch, NULL) AS valid_epoch"
    )
    weighted_df = with_valid_epoch.selectExpr(
        "*", "if(valid_epoch IS NULL, NULL, double(batch_rows)) AS weight"
    )
    agg_exprs = (
        "count(*) AS batch_count",
        f"count_if(NOT {COUNTED}) AS skipped_count",
        "max(epoch) AS latest_epoch",
        "max(logged_at) AS last_logged_at",
        "sum(loss * weight) / sum(weight) AS valid_loss",
        "sum(weight) AS valid_rows",
    )
    return weighted_df.groupBy("run_id", "fold", "valid_epoch").agg(
        *map(expr, agg_exprs)
    )


def start_monitor(
    logs: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :data:`PROGRESS_TABLE`. Deduplication state never expires, so no batch is counted twice."""
    return PROGRESS_TABLE.maintain(
        deduplicate_stream(logs, BATCH_KEY),
        _summarize_batches,
        output,
        trigger_interval,
    )


def stream_run_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the batch logs through the monitor, and return each fold's progress and latest validation loss."""
    output = resolve_output_folder(spark, output)
    backfill(
        spark, data_dir, "batch_logs", lambda logs: start_monitor(logs, output), output
    )
    return PROGRESS_TABLE.read(spark, output).drop("valid_rows")
