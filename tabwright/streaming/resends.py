"""Deduplication of rows that a stream delivers more than once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, no matter how late a duplicate arrives. Only the keys are stored in state.

    Streaming ``dropDuplicates`` shuffles every duplicate to its key's partition. Each task therefore
    deduplicates its Arrow batches first, so a producer stuck in a retry loop cannot skew one partition.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                [*batch.select(keys).columns, np.arange(len(batch))], [*keys, "_place"]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
