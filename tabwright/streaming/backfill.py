"""Backfill a streaming job from a stored table, reading its files in place and tracking them in the checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright.operators.bounded import create_small_df
from tabwright.sources.storage import (
    PathStatus,
    VersionedFolder,
    child,
    get_path_status,
)
from tabwright.sources.tables import MAX_BATCH_BYTES, stream_table


def _require_unchanged_file(
    spark: SparkSession, data_dir: str, table: str, output: str
) -> PathStatus:
    """Return the table's path status, raising if a single-file table has changed since it was first streamed.

    The file source tracks files by name, so it would skip the new rows of an overwritten file.
    """
    path = child(data_dir, f"{table}.parquet")
    status = get_path_status(spark, path)
    status_log = VersionedFolder(spark, child(output, "streamed_file"))
    if status_log.newest() is None:
        if status.is_file:
            status_log.add(
                create_small_df(
                    spark,
                    [status],
                    {"is_file": "BOOLEAN", "size": "BIGINT", "modified": "BIGINT"},
                )
            )
    elif (
        status_log.read("is_file BOOLEAN, size BIGINT, modified BIGINT").first()
        != status
    ):
        raise ValueError(
            f"{path} was replaced after it was streamed; use a new output, and add rows as new files"
        )
    return status


def open_table_stream(
    spark: SparkSession, data_dir: str, table: str, output: str
) -> DataFrame:
    """Stream a table for the job checkpointed in ``output``. Raise if an overwritten file would make it miss rows."""
    _require_unchanged_file(spark, data_dir, table, output)
    return stream_table(spark, data_dir, table)


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    output: str,
    num_batches: int = 3,
) -> None:
    """Run a streaming job over a table's unprocessed files in several micro-batches, without copying any data.

    A folder is split at file boundaries. A single-file table is split into ``num_batches`` slices by row index, and
    the job restarts from its checkpoint for each slice.
    """
    status = _require_unchanged_file(spark, data_dir, table, output)
    if not status.is_file:
        batch_bytes = min(status.size // num_batches + 1, MAX_BATCH_BYTES)
        start_query(
            stream_table(spark, data_dir, table, batch_bytes)
        ).awaitTermination()
        return
    for batch_index in range(num_batches):
        streams = (
            stream_table(spark, data_dir, table, paused=i > batch_index)
            for i in range(num_batches)
        )
        slices = (
            stream_df.filter(f"_metadata.row_index % {num_batches:d} = {i}")
            for i, stream_df in enumerate(streams)
        )
        start_query(reduce(DataFrame.union, slices)).awaitTermination()
