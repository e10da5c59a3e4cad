"""Store a corpus as one flat array of token ids, with Elias-Fano encoded document boundaries.

The array is split into *segments* of whole documents, stored as Parquet rows so that Spark can commit them on any
file system and task retries do not duplicate data. The output folder contains two tables:

``segments``
    ``ids``: little-endian unsigned integers of ``id_bytes`` each. ``boundaries``: the document boundary offsets,
    encoded with :mod:`tabwright.llm.elias_fano`. ``keys``: the document ids. ``part``, ``first_document`` and
    ``first_token``: the partition id, and the segment's document and token offsets within that partition.
``parts``
    One row per partition with the cumulative document and token counts of all preceding partitions. It is written
    last, so incomplete output cannot be read.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tabwright.llm import elias_fano
from tabwright.llm.columns import named, null_to_empty
from tabwright.llm.joins import adaptive_left_join
from tabwright.llm.tasks import WorkerCache, batch_by_size
from tabwright.llm.tokenizing import TextEncoder, WordEncoder, read_tokenizer_json
from tabwright.sources.storage import (
    child,
    escape_glob,
    move_aside_existing_output,
    write_table,
)

SEGMENT_TOKENS = 1 << 18
_MAX_BATCH_TEXT_BYTES = 4 << 20
_COUNT_COLUMNS = (
    "part",
    "first_document",
    "first_token",
    "documents",
    "tokens",
    "id_bytes",
)
# Segment rows are large, so Parquet must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}


def _segments(
    shared: WorkerCache[TextEncoder],
    segment_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = shared.get()
    partition_id = TaskContext.get().partitionId()
    doc_offset = 0
    token_offset = 0
    for batch in batches:
        keys = batch["key"]
        texts = (text.as_py() for text in batch["text"])
        encoded = chain.from_iterable(
            map(encoder.encode, batch_by_size(texts, _MAX_BATCH_TEXT_BYTES))
        )
        for docs in batch_by_size(encoded, segment_tokens * encoder.id_bytes):
            offsets = np.cumsum([0, *map(len, docs)]) // encoder.id_bytes
            counts = (
                partition_id,
                doc_offset,
                token_offset,
                len(docs),
                offsets[-1],
                encoder.id_bytes,
            )
            yield pa.record_batch(
                {
                    **{name: [count] for name, count in zip(_COUNT_COLUMNS, counts)},
                    "keys": pa.ListArray.from_arrays([0, len(docs)], keys[: len(docs)]),
                    "boundaries": [elias_fano.encode(offsets)],
                    "ids": [b"".join(docs)],
                }
            )
            keys = keys[len(docs) :]
            doc_offset = doc_offset + len(docs)
            token_offset = token_offset + offsets[-1]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    by_words: bool = False,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the token ids in ascending document id order.

    ``by_words`` selects the faster :class:`WordEncoder`. Null or empty text produces only the end id, and a document
    longer than ``segment_tokens`` gets its own segment. Duplicate rows are preserved. Null ids sort last and ties
    are broken by a hash of the text. Other columns are ignored, and empty input produces an empty array.
    """
    spark = docs.sparkSession
    factory = functools.partial(WordEncoder if by_words else TextEncoder, end_id=end_id)
    encoder = WorkerCache(spark, read_tokenizer_json(tokenizer_path), factory)
    texts = docs.select(
        named(id_column).alias("key"), null_to_empty(text).cast("binary").alias("text")
    )
    # Use the source partition id as the final tie-breaker, so duplicate rows can span several range partitions.
    with_origin = texts.withColumn("origin", spark_partition_id())
    sorted_df = with_origin.orderBy(
        col("key").asc_nulls_last(), xxhash64("text"), "origin"
    )
    count_fields = ", ".join(f"{name} BIGINT" for name in _COUNT_COLUMNS)
    schema = f"{count_fields}, keys ARRAY<{dict(texts.dtypes)['key']}>, boundaries BINARY, ids BINARY"
    segments = sorted_df.mapInArrow(
        functools.partial(_segments, encoder, segment_tokens), schema
    )
    for table in ("parts", "segments"):
        move_aside_existing_output(spark, child(folder, table))
    segments.write.options(**_PARQUET_OPTIONS).parquet(child(folder, "segments"))

    stored = spark.read.schema(schema).parquet(escape_glob(child(folder, "segments")))
    parts = stored.groupBy("part").agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    offsets = {
        f"{name}_before": F.sum(name).over(Window.orderBy("part")) - col(name)
        for name in parts.columns[1:]
    }
    write_table(parts.withColumns(offsets), child(folder, "parts"))


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in (
        segment for batch in batches for segment in batch.to_struct_array()
    ):
        first, stop, base, id_bytes = (
            segment[name].as_py() for name in ("first", "stop", "base", "id_bytes")
        )
        offsets = elias_fano.EliasFano(segment["boundaries"].as_py()).select(
            first, stop + 1
        )
        ids = np.frombuffer(segment["ids"].as_buffer(), f"<u{id_bytes}")[
            offsets[0] : offsets[-1]
        ].astype("<u4")
        buffers = [
            None,
            pa.py_buffer(((offsets - offsets[0]) * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "key": segment["keys"].values[first:stop],
                "start": base + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(pa.binary(), stop - first, buffers),
            }
        )


def read_token_files(
    spark: SparkSession,
    folder: str,
    first: int = 0,
    stop: int = 1 << 62,
    id_column: str = "doc_id",
) -> DataFrame:
    """Read the documents at positions ``[first, stop)`` (all by default), scanning only the files that contain them.

    Each row has the document id, its ``start`` offset in the full array, ``n_tokens``, and ``ids`` as little-endian
    32-bit integers.
    """
    segments, parts = (
        spark.read.parquet(escape_glob(child(folder, table)))
        for table in ("segments", "parts")
    )
    parts = parts.filter(
        f"documents_before < {stop:d} AND documents_before + documents > {first:d}"
    )
    min_part, max_part = parts.select(F.min("part"), F.max("part")).first()
    joined = adaptive_left_join(
        segments.filter(col("part").between(min_part, max_part)),
        parts.drop("documents", "tokens"),
        "part",
    )
    slices = joined.selectExpr(
        f"greatest({first:d} - documents_before - first_document, 0) AS first",
        f"least({stop:d} - documents_before - first_document, documents) AS stop",
        "tokens_before + first_token AS base",
        "id_bytes",
        "keys",
        "boundaries",
        "ids",
    )
    key_type = segments.schema["keys"].dataType.elementType.simpleString()
    schema = f"key {key_type}, start BIGINT, n_tokens BIGINT, ids BINARY"
    return (
        slices.filter("first < stop")
        .mapInArrow(_decode_segments, schema)
        .withColumnRenamed("key", id_column)
    )
