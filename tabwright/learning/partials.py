"""Deterministic tree aggregation of worker matrices, first within tasks and then across shuffles.

The summation order depends only on the worker IDs: four consecutive workers are added in order, then four such sums,
and so on. The result is therefore bitwise reproducible regardless of which task handles a subtree, finishes first
or is retried. Matrices are transferred in chunks of a few rows, and each process receives a bounded number of
partial sums per chunk.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.session import unless_configured

CHUNK_SCHEMA = "run BIGINT, piece BIGINT, source BIGINT, payload BINARY"
PIECE_BYTES = 1 << 20
TREE_ARITY = 4
# Must be a power of TREE_ARITY.
FAN_IN = 64
COLLECT_BYTES = 128 << 20

# Clean up eagerly: if left to garbage collection, a thousand epochs of shuffle files would fill the executors' disks.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Summand = TypeVar("Summand")


class PartialSum(NamedTuple):
    """A partial aggregate: a few ``totals``, and the ``values`` of one or more matrices at sorted indices ``rows``."""

    totals: np.ndarray
    rows: np.ndarray = np.zeros(0, np.int64)
    values: Sequence[np.ndarray] = ()


def add(left: PartialSum, right: PartialSum) -> PartialSum:
    """Add two partial sums. ``left`` may be modified in place and must not be reused."""
    rows = np.union1d(left.rows, right.rows)
    values = []
    left_indices = np.searchsorted(rows, left.rows)
    right_indices = np.searchsorted(rows, right.rows)
    for left_values, right_values in zip(left.values, right.values):
        total = left_values
        if len(left_values) < len(rows):
            total = np.zeros((len(rows), left_values.shape[1]), left_values.dtype)
            total[left_indices] = left_values
        total[
            slice(None) if len(right_values) == len(rows) else right_indices
        ] += right_values
        values.append(total)
    return PartialSum(left.totals + right.totals, rows, values)


def tree_sum(
    nodes: Iterable[tuple[int, Summand]],
    span: int,
    add_fn: Callable[[Summand, Summand], Summand],
) -> Summand:
    """Sum ``(source ID, value)`` pairs, sorted by ID, within one subtree of ``span`` sources.

    Only one running sum per tree level is held in memory.
    """
    while span > 1:
        groups = groupby(nodes, lambda node: node[0] // TREE_ARITY)
        nodes = (
            (parent_id, reduce(add_fn, (value for _, value in children)))
            for parent_id, children in groups
        )
        span //= TREE_ARITY
    ((_, total),) = nodes
    return total


def _serialize_chunk(
    run: int, piece: int, source: int, partial: PartialSum
) -> pa.RecordBatch:
    payload = pa.py_buffer(pickle.dumps(tuple(partial), pickle.HIGHEST_PROTOCOL))
    payload_array = pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(np.int32([0, len(payload)])), payload]
    )
    return pa.record_batch(
        {"run": [run], "piece": [piece], "source": [source], "payload": payload_array}
    )


def to_pieces(
    run: int, source: int, partial: PartialSum, firsts: Sequence[int] = (0,)
) -> Iterator[pa.RecordBatch]:
    """Split a partial sum into :data:`CHUNK_SCHEMA` records that start at the matrix rows ``firsts``.

    Every chunk includes the totals.
    """
    bounds = pairwise([*np.searchsorted(partial.rows, firsts), len(partial.rows)])
    for chunk_id, (start, stop) in enumerate(bounds):
        values = [matrix[start:stop] for matrix in partial.values]
        yield _serialize_chunk(
            run,
            chunk_id,
            source,
            PartialSum(partial.totals, partial.rows[start:stop], values),
        )


def merge_partials(copies: pa.Table) -> PartialSum:
    """Merge one chunk's partial sums from a single subtree of :data:`FAN_IN` sources."""
    sources = copies["source"].to_numpy()
    payloads = copies["payload"]
    partials = (
        (sources[i], PartialSum(*pickle.loads(payloads[i].as_buffer())))
        for i in np.argsort(sources)
    )
    return tree_sum(partials, FAN_IN, add)


def _merge_branch(key, copies):
    return pa.Table.from_batches(
        [_serialize_chunk(*(scalar.as_py() for scalar in key), merge_partials(copies))]
    )


def tree_reduce_chunks(chunks_df: DataFrame, num_sources: int, leave: int) -> DataFrame:
    """Tree-reduce chunks until at most ``leave`` partial sums remain per chunk. Source IDs must start at 0."""
    while num_sources > min(leave, FAN_IN):
        grouped = chunks_df.withColumn("branch", expr(f"source DIV {FAN_IN}")).groupBy(
            "run", "piece", "branch"
        )
        chunks_df = grouped.applyInArrow(_merge_branch, CHUNK_SCHEMA)
        num_sources = math.ceil(num_sources / FAN_IN)
    return chunks_df


def collect_sums(
    df: DataFrame, num_sources: int, bytes_per_source: int = 1
) -> dict[int, PartialSum]:
    """Collect to the driver the complete sum of each run that has chunks in ``df``."""
    with unless_configured(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        # The config is read when a DataFrame is created, so a new one must be created inside this block.
        table = tree_reduce_chunks(
            df.select("*"), num_sources, max(COLLECT_BYTES // bytes_per_source, 1)
        ).toArrow()
    partials_by_chunk = defaultdict(list)
    chunks_by_run = defaultdict(list)
    for i, key in enumerate(zip(table["run"].to_pylist(), table["piece"].to_pylist())):
        partials_by_chunk[key].append(table.slice(i, 1))
    for run, chunk_id in sorted(partials_by_chunk):
        chunks_by_run[run].append(
            merge_partials(pa.concat_tables(partials_by_chunk[run, chunk_id]))
        )
    sums = {}
    for run, chunks in chunks_by_run.items():
        totals, rows, values = zip(*chunks)
        sums[run] = PartialSum(
            totals[0],
            np.concatenate(rows),
            [np.concatenate(matrix) for matrix in zip(*values)],
        )
    return sums
