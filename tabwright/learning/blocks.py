"""Training data that is hash-partitioned across workers, materialized once and read many times.

A worker can have any number of rows. They are further partitioned into windows, which the worker reads sequentially
and shuffles one at a time. Each window is stored as blocks: table rows holding serialized arrays, so a pass over the
data needs no per-row conversion. The table is on shared storage, so losing an executor only causes task retries.
"""

from __future__ import annotations

import io
import math
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sqltext
from tabwright.operators.batches import buffer_batches, iter_sorted_groups
from tabwright.operators.bounded import TooLargeError
from tabwright.operators.features import Features
from tabwright.operators.splits import SEED, draw
from tabwright.workspace import ScratchTable

# Target block size when splitting windows for storage. Does not affect results.
BLOCK_BYTES = 4 << 20
# A task holds one window in memory at a time.
MAX_WINDOW_BYTES = 1 << 30
# Every task holds the parameters in memory, so no execution strategy could handle larger ones.
MAX_PARAMETER_BYTES = 2 << 30
NO_FOLD = -1
_BLOCK_SCHEMA = "window BIGINT, part BIGINT, checksum BIGINT, indicators ARRAY<INT>, examples BINARY"
# By default, Parquet first checks row group size after 100 rows (here, blocks), and readers load a whole row group.
_WRITE_OPTIONS = {
    "parquet.block.size": str(BLOCK_BYTES),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_TASK_BYTES = 64 << 20
_MAX_SHUFFLE_TASKS = 50_000


class Examples(NamedTuple):
    """A batch of examples: scaled numeric features, indices of active one-hot features, labels and folds."""

    numbers: np.ndarray
    places: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Examples]) -> Examples:
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, rows: np.ndarray | slice) -> Examples:
        return Examples(*(column[rows] for column in self))


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a NumPy matrix. Null elements become NaN."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def retain_freed_memory() -> None:
    """Prevent a worker from releasing temporary arrays to the OS and page-faulting them back in at every step.

    The C allocator retains as much memory as the largest allocation it has freed. This buffer is never accessed.
    """
    np.empty(30 << 20, np.uint8)


def validate_parameter_size(size: int) -> None:
    """Raise if ``size`` bytes of parameters would not fit in a task. The size depends on the network, not the row count."""
    if size > MAX_PARAMETER_BYTES:
        raise TooLargeError(
            f"{size:,} bytes of parameters; use fewer levels or a narrower first layer"
        )


def broadcast_parameters(
    spark: SparkSession, matrices: Sequence[np.ndarray]
) -> Broadcast:
    """Validate the size of the parameter matrices and broadcast them to the executors."""
    validate_parameter_size(sum(matrix.nbytes for matrix in matrices))
    return spark.sparkContext.broadcast(list(matrices))


def row_bytes(features: Features) -> int:
    """Return an upper bound on the size of one row in a block, in bytes."""
    return 8 * (features.numbers + len(features.encoder.places) + 2)


def _pack(rows: pa.Table, block_rows: int) -> Iterator[pa.RecordBatch]:
    """Sort one window's rows by key and serialize them into blocks."""
    rows = rows.sort_by("key")
    inputs = as_matrix(rows["_numbers"]), as_matrix(rows["_places"])
    window = Examples(*inputs, rows["label"].to_numpy(), rows["fold"].to_numpy())
    is_finite = np.isfinite(window.numbers).all(axis=1) & np.isfinite(window.labels)
    if not is_finite.all():
        invalid_key = rows["key"][int(is_finite.argmin())]
        raise ValueError(
            f"training rows must have finite features and labels, but row {invalid_key} has not"
        )
    window_id = rows["window"][0].as_py()
    checksum = sum(map(zlib.crc32, window))
    for part, start in enumerate(range(0, len(rows), block_rows)):
        block = window.take(slice(start, start + block_rows))
        buffer = io.BytesIO()
        for array in block:
            np.save(buffer, array)
        payload = {
            "indicators": np.unique(block.places[block.places >= 0]),
            "examples": buffer.getvalue(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"window": window_id, "part": part, "checksum": checksum, **payload}]
        )


def _pack_windows(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition into blocks on the executor. The input must be sorted by window."""
    return buffer_batches(
        block
        for rows in iter_sorted_groups(batches, "window")
        for block in _pack(rows, block_rows)
    )


def deserialize_block(data: bytes) -> Examples:
    """Deserialize the examples in a stored block."""
    stream = io.BytesIO(data)
    return Examples(*(np.load(stream) for _ in Examples._fields))


def read_windows(blocks: Iterable[Mapping[str, Any]]) -> Iterator[Examples]:
    """Reassemble windows from an ordered stream of their blocks."""
    for _, parts in groupby(blocks, itemgetter("window")):
        yield Examples.joined(deserialize_block(part["examples"]) for part in parts)


@dataclass(frozen=True)
class BlockStore:
    """The materialized blocks of one training set. Each of the ``workers`` has ``windows`` windows.

    Windows are numbered consecutively across all workers. ``size`` is an upper bound in bytes.
    """

    table: DataFrame
    workers: int
    windows: int
    size: int
    dtype: type

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        features: Features,
        label: str,
        *,
        key: str,
        rows: int,
        workers: int,
        window_rows: int | None = None,
        fold: str = "NULL",
        seed: int = SEED,
        element_type: str = "FLOAT",
    ) -> BlockStore:
        """Encode ``df``, which has ``rows`` rows, and hash-partition it into workers and windows by its unique ``key``.

        Partitioning ignores feature and label values, so frequent values cannot cause skew, and each window is a uniform
        sample of at most roughly ``window_rows`` rows. If ``window_rows`` is omitted, each worker gets a single block.
        ``fold`` is a SQL expression for each row's fold.
        """
        size = rows * row_bytes(features)
        windows = max(math.ceil(rows / workers / (window_rows or math.inf)), 1)
        if size > workers * windows * MAX_WINDOW_BYTES:
            raise TooLargeError(
                f"a task can shuffle {MAX_WINDOW_BYTES // row_bytes(features):,} such rows at a time"
            )
        worker_expr = f"pmod({draw(key, 'block', seed)}, {workers})"
        window_expr = f"pmod({draw(key, 'window', seed)}, {windows})"
        examples_df = features.sparse(df, element_type).selectExpr(
            f"int({worker_expr} * {windows} + {window_expr}) AS window",
            f"{sqltext.name(key)} AS key",
            "_numbers",
            "_places",
            f"double({sqltext.name(label)}) AS label",
            f"coalesce(int({fold}), {NO_FOLD}) AS fold",
        )
        num_tasks = max(
            df.sparkSession.sparkContext.defaultParallelism, size // _SHUFFLE_TASK_BYTES
        )
        partitioned_df = examples_df.repartitionById(
            min(num_tasks, workers * windows, _MAX_SHUFFLE_TASKS), "window"
        )
        block_rows = (
            max(BLOCK_BYTES // row_bytes(features), 1)
            if window_rows
            else MAX_WINDOW_BYTES
        )
        blocks_df = partitioned_df.sortWithinPartitions("window").mapInArrow(
            partial(_pack_windows, block_rows), _BLOCK_SCHEMA
        )
        table = ScratchTable(blocks_df, "blocks", _WRITE_OPTIONS).rows.selectExpr(
            "*", f"window DIV {windows} AS worker"
        )
        return cls(
            table,
            workers,
            windows,
            size,
            np.float32 if element_type == "FLOAT" else np.float64,
        )

    def fingerprint(self) -> int:
        """Return a hash of all stored examples that is independent of how they are split into blocks."""
        return (
            self.table.filter("part = 0")
            .selectExpr("coalesce(bit_xor(xxhash64(window, checksum)), 0L)")
            .first()[0]
        )
