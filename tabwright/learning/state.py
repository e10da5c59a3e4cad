"""Training state (network weights and Adam moments), stored as a table on shared storage.

The table has one row per ``run`` and matrix ``row``, and lists the tasks that read that row. Each training round reads
one state table and writes the next, so the driver never holds the moments and fetches the weights only at the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabwright.learning.partials import (
    PIECE_BYTES,
    SHUFFLE_CLEANUP_CONF,
    PartialSum,
    merge_partials,
    tree_reduce_chunks,
)
from tabwright.session import unless_configured
from tabwright.workspace import ScratchTable

# ``moments`` may be empty when all moments are 0.
STATE_ROW_SCHEMA = "run BIGINT, row BIGINT, weights BINARY, moments BINARY"
# ``earlier`` holds weight snapshots for the last round's intermediate epochs that need scoring.
_SCHEMA = (
    f"{STATE_ROW_SCHEMA}, readers ARRAY<BIGINT>, earlier BINARY, totals ARRAY<DOUBLE>"
)
# Weights do not benefit from compression or dictionary encoding. Small row groups bound reader memory.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(16 << 20),
}
_MERGE_TASK_BYTES = (8 << 20, 128 << 20)

# Maps (run index, a chunk's weights and moments, the workers' partial sum or None) to the chunk's updated matrices.
StateUpdateFn = Callable[[int, np.ndarray, PartialSum | None], np.ndarray]


def _serialize_rows(matrices: np.ndarray) -> pa.Array:
    """Serialize stacked matrices to one binary value per row index, containing that row of every matrix."""
    data = np.ascontiguousarray(matrices.swapaxes(0, 1))
    offsets = np.arange(len(data) + 1, dtype=np.int32) * data[0].nbytes
    return pa.Array.from_buffers(
        pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


@dataclass(frozen=True)
class ParameterLayout:
    """The shape and dtype of a parameter matrix, and the maximum number of ``matrices`` per run in a round."""

    rows: int
    width: int
    dtype: type
    matrices: int

    @property
    def row_bytes(self) -> int:
        return self.matrices * self.width * np.dtype(self.dtype).itemsize

    @property
    def run_bytes(self) -> int:
        return self.rows * self.row_bytes

    @property
    def firsts(self) -> range:
        """The start row of each independently merged chunk."""
        return range(0, self.rows, max(PIECE_BYTES // self.row_bytes, 1))

    def read(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the run, row indices and ``values`` (as stacked matrices) for each contiguous slice of one ``run``."""
        runs = batch["run"].to_numpy()
        rows = batch["row"].to_numpy()
        serialized = batch["values"].cast(pa.large_binary())
        _, offsets, data = serialized.buffers()
        offsets = np.frombuffer(offsets, np.int64)[serialized.offset :]
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(runs)) + 1), len(runs)]
        ):
            values = np.frombuffer(data[offsets[start] : offsets[stop]], self.dtype)
            yield int(runs[start]), rows[start:stop], values.reshape(
                stop - start, -1, self.width
            ).swapaxes(0, 1)


def build_initial_state_rows(
    spark: SparkSession,
    layout: ParameterLayout,
    weights: Sequence[Callable[[], np.ndarray]],
) -> DataFrame:
    """Build :data:`STATE_ROW_SCHEMA` rows by calling each run's ``weights`` initializer in a Spark task."""

    def initialize_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in batch["id"].to_pylist()):
            matrix = weights[run]().astype(layout.dtype, copy=False)
            for rows in np.split(np.arange(layout.rows), layout.firsts[1:]):
                columns = {
                    "weights": _serialize_rows(matrix[None, rows]),
                    "moments": [b""] * len(rows),
                }
                yield pa.record_batch(
                    {"run": np.full(len(rows), run), "row": rows, **columns}
                )

    return spark.range(0, len(weights), numPartitions=len(weights)).mapInArrow(
        initialize_weights, STATE_ROW_SCHEMA
    )


def _update_chunk(
    layout: ParameterLayout, update_fn: StateUpdateFn, group: pa.Table
) -> pa.Table:
    """Compute one chunk of the next state table from its previous rows and the worker groups' partial sums."""
    is_previous = group["payload"].is_null()
    previous = (
        group.select(["run", "row", "readers", "values"])
        .filter(is_previous)
        .sort_by("row")
        .combine_chunks()
    )
    partials = group.select(["source", "payload"]).filter(pc.invert(is_previous))
    ((run, rows, matrices),) = layout.read(previous.to_batches()[0])
    merged = merge_partials(partials) if len(partials) else None
    totals = [None] * len(rows)
    if merged is not None:
        merged = merged._replace(rows=merged.rows - rows[0])
        totals[0] = None if rows[0] else merged.totals.ravel()
    weights, moments, snapshots = map(
        _serialize_rows,
        np.split(update_fn(run, with_moments(matrices), merged), [1, 3]),
    )
    columns = {
        "run": previous["run"],
        "row": rows,
        "weights": weights,
        "moments": moments,
        "readers": previous["readers"],
    }
    return pa.table(
        {
            **columns,
            "earlier": snapshots,
            "totals": pa.array(totals, pa.list_(pa.float64())),
        }
    )


def with_moments(matrices: np.ndarray) -> np.ndarray:
    """Return the stacked weights and both Adam moments, zero-filling the moments if they were omitted."""
    if len(matrices) > 1:
        return matrices
    state = np.zeros((3, *matrices.shape[1:]), matrices.dtype)
    state[0] = matrices[0]
    return state


class StateTable:
    """A materialized state table, written from ``rows`` with :data:`STATE_ROW_SCHEMA` plus a ``readers`` column."""

    def __init__(self, layout: ParameterLayout, rows: DataFrame):
        with unless_configured(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
            self._layout = layout
            self._table = ScratchTable(rows, "state", _WRITE_OPTIONS)

    def kept(self) -> DataFrame:
        return self._table.rows.select("run", "row", "weights", "moments")

    def for_learning(self) -> DataFrame:
        return self._table.rows.selectExpr(
            "readers", "run", "row", "concat(weights, moments) AS values"
        )

    def for_scoring(self) -> DataFrame:
        return self._table.rows.selectExpr(
            "readers", "run", "row", "concat(earlier, weights) AS values"
        )

    def after(
        self,
        chunks_df: DataFrame,
        num_sources: int,
        runs: int,
        update_fn: StateUpdateFn,
    ) -> StateTable:
        """Merge the worker groups' chunks with the matching rows of this table and return the next state table."""
        layout = self._layout
        chunk_starts = self._layout.firsts
        spark = chunks_df.sparkSession
        previous_df = self.for_learning().withColumn(
            "piece", expr(f"row DIV {chunk_starts.step}")
        )
        combined_df = tree_reduce_chunks(
            chunks_df, num_sources, leave=num_sources
        ).unionByName(previous_df, allowMissingColumns=True)
        max_tasks, min_tasks = (
            math.ceil(num_sources * runs * layout.run_bytes / size)
            for size in _MERGE_TASK_BYTES
        )
        num_tasks = min(
            max(spark.sparkContext.defaultParallelism, min_tasks),
            max_tasks,
            runs * len(chunk_starts),
        )
        partitioned_df = combined_df.withColumn(
            "group", expr(f"int(run * {len(chunk_starts)} + piece)")
        ).repartitionById(num_tasks, "group")
        updated_df = partitioned_df.groupBy("group").applyInArrow(
            lambda group: _update_chunk(layout, update_fn, group), _SCHEMA
        )
        return StateTable(layout, updated_df)

    def totals(self) -> dict[int, np.ndarray]:
        """Return the last round's flattened totals for each run that had training rows."""
        totals_df = self._table.rows.filter("totals IS NOT NULL").select(
            "run", "totals"
        )
        return {run: np.array(totals) for run, totals in totals_df.collect()}

    def fetch_weights(self, runs: int) -> Sequence[np.ndarray]:
        """Collect every run's parameter matrix to the driver to build the final model."""
        weights = np.empty(
            (runs, self._layout.rows, self._layout.width), self._layout.dtype
        )
        for batch in (
            self._table.rows.selectExpr("run", "row", "weights AS values")
            .toArrow()
            .to_batches()
        ):
            for run, rows, values in self._layout.read(batch):
                weights[run, rows] = values[0]
        return weights

    def discard(self) -> None:
        self._table.discard()
