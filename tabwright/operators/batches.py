"""Helpers for ``mapInArrow`` tasks whose output is about as large as their input."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa

# In-memory output buffer limit per task. Larger output spills to a per-task temporary file.
MAX_BUFFER_BYTES = 32 << 20


def buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all batches before yielding any, so the task consumes its entire input before writing output.

    Input and output share one socket. A worker that writes megabytes to it while unread input fills the other
    direction can deadlock, with the executor waiting for the rest of the batch being written.
    """
    with SpooledTemporaryFile(MAX_BUFFER_BYTES) as buffer:
        for batch in batches:
            pickle.dump(batch, buffer, pickle.HIGHEST_PROTOCOL)
        end = buffer.tell()
        buffer.seek(0)
        while buffer.tell() < end:
            yield pickle.load(buffer)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per value of the integer column ``key``. The input must be sorted by ``key``."""
    slices = (
        batch.slice(start, stop - start)
        for batch in filter(len, batches)
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(batch[key].to_numpy())) + 1), len(batch)]
        )
    )
    for _, group in groupby(slices, lambda batch_slice: batch_slice[key][0].as_py()):
        yield pa.Table.from_batches(group)
