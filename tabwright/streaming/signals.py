"""Streaming jobs for radio readings: deduplication into the refined table, and weak-signal alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright.learning.model import Model
from tabwright.operators.bounded import create_empty_df
from tabwright.plans.signals.readings import LABEL_COLUMN
from tabwright.plans.signals.saved import classify, newest_classifier
from tabwright.sources.storage import resolve_output_folder
from tabwright.sources.tables import TABLES
from tabwright.streaming.backfill import backfill, open_table_stream
from tabwright.streaming.sinks import SummaryTable, append_to_table, read_appended

# This table grows with the input, so most micro-batches write a delta instead of a full snapshot.
REFINED_TABLE = SummaryTable(
    "refined",
    {**TABLES["signal_readings"], "reading_count": "BIGINT"},
    {
        "row_id": "min(row_id)",
        LABEL_COLUMN: f"min_by({LABEL_COLUMN}, row_id)",
        "reading_count": "sum(reading_count)",
    },
    snapshot_every=16,
)

ALERT_COLUMNS = {
    "row_id": "BIGINT",
    "rat": "BIGINT",
    "cid": "BIGINT",
    "weak_probability": "DOUBLE",
}


def start_refining(
    readings: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :data:`REFINED_TABLE`. A late duplicate with a lower ``row_id`` replaces the stored reading."""
    return REFINED_TABLE.maintain(
        readings,
        lambda batch_df: batch_df.selectExpr("*", "1L AS reading_count"),
        output,
        trigger_interval,
    )


def start_alerting(
    readings: DataFrame, model: Model, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a row to the ``alerts`` table for each reading that the model classifies as weak."""
    weak_readings = classify(model, readings).filter("predicted = 1")
    alerts = weak_readings.selectExpr(
        "row_id",
        "rat",
        "cid",
        "1 / (1 + exp(logits[0] - logits[1])) AS weak_probability",
    )
    return append_to_table(alerts, output, "alerts", trigger_interval)


def stream_signal_refine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the readings table as a stream, and return the refined table."""
    output = resolve_output_folder(spark, output)
    backfill(
        spark,
        data_dir,
        "signal_readings",
        lambda readings: start_refining(readings, output),
        output,
    )
    return REFINED_TABLE.read(spark, output)


def stream_signal_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the readings table as a stream with the latest saved classifier, and return the alerts."""
    model = newest_classifier(spark, data_dir)
    output = resolve_output_folder(spark, output)
    if model is None:
        return create_empty_df(spark, ALERT_COLUMNS)
    start_alerting(
        open_table_stream(spark, data_dir, "signal_readings", output), model, output
    ).awaitTermination()
    return read_appended(spark, output, "alerts", ALERT_COLUMNS)
