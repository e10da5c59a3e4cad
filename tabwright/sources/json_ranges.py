"""Split JSON array files of any size into small arrays, with one task per byte range.

Spark can split a file at every ``}``, but a task knows neither its range's starting nesting depth nor whether the
range starts inside a string. The first pass therefore summarizes each range for both cases, outside and inside a
string. Prefix sums over these summaries give each range its actual start state and the index of its first record.
The second pass splits after the braces that close records. Only records that span a range boundary are shuffled, and
all parsing is left to Spark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabwright.functions import sqltext
from tabwright.operators.batches import buffer_batches
from tabwright.operators.bounded import collect_bounded
from tabwright.session import unless_configured
from tabwright.sources.storage import list_input_files
from tabwright.workspace import ScratchTable

PIECE_BYTES = 256 << 10
MAX_RECORD_BYTES = 1 << 30
# Half a petabyte at Spark's default split size of 128 MB. Spark itself already keeps a list of the same length.
MAX_RANGES = 1 << 22

_RANGE_SUMMARY_SCHEMA = """file STRING, start BIGINT, file_size BIGINT, size BIGINT, quotes BIGINT,
    cases ARRAY<STRUCT<depth: BIGINT, closed: ARRAY<ARRAY<BIGINT>>>>"""
_CASES_ARROW_TYPE = pa.list_(
    pa.struct({"depth": pa.int64(), "closed": pa.list_(pa.list_(pa.int64()))})
)
_SPLIT_SCHEMA = "file STRING, start BIGINT, position BIGINT, opens BOOLEAN, records BIGINT, whole BINARY, part BINARY"
_QUOTE_CODE = 2
_DEPTH_DELTA_TABLE = bytes(
    {"[": 1, "{": 1, "]": 255, "}": 255, '"': _QUOTE_CODE}.get(chr(byte), 0)
    for byte in range(256)
)
_COMPRESSED_SUFFIX_PATTERN = re.compile(r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$")
_BOM_LENGTH = 3
_WHITESPACE = " \t\r\n"

RangeKey = tuple[str, int, int]


class MalformedJsonError(ValueError):
    """Raised when a file is not exactly one JSON array of objects."""


class RangeStartState(NamedTuple):
    """Scanner state at the start of a range: quote count, nesting depth, record index and file's first record index."""

    quotes: int
    depth: int
    position: int
    first_position: int


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[RangeKey, bytes]]:
    """Yield ``(range key, bytes)`` chunks in order, without creating a Python object per fragment."""
    for batch in batches:
        keys, fragments = batch["range"], batch["fragment"].cast(pa.large_binary())
        _, offsets, data = fragments.buffers()
        offsets = np.frombuffer(offsets, np.int64)[fragments.offset :]
        key_changes = (
            pc.not_equal(field[1:], field[:-1]) for field in keys.flatten()[:2]
        )
        for first, stop in pairwise(
            [0, *(np.flatnonzero(pc.or_(*key_changes)) + 1), len(batch)]
        ):
            yield tuple(keys[first].as_py().values()), data[
                offsets[first] : offsets[stop]
            ].to_pybytes()


def _scan_brackets(chunk: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return each bracket's offset, depth delta and count of preceding unescaped quotes, plus the total quote count."""
    codes = np.frombuffer(
        chunk.replace(b"\\\\", b"__")
        .replace(b'\\"', b"__")
        .translate(_DEPTH_DELTA_TABLE),
        np.int8,
    )
    offsets = np.flatnonzero(codes != 0)
    is_quote = codes[offsets] == _QUOTE_CODE
    return (
        offsets[~is_quote],
        codes[offsets[~is_quote]],
        np.cumsum(is_quote)[~is_quote],
        int(is_quote.sum()),
    )


def _find_closing_braces(
    chunk: bytes, brackets: tuple, quotes: int, depth: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Given a chunk's start state, return its object end offsets, the depth after each, and the final depth."""
    offsets, depth_deltas, quotes_before, _ = brackets
    outside_string = (quotes + quotes_before) % 2 == 0
    offsets = offsets[outside_string]
    depths = depth + np.cumsum(depth_deltas[outside_string])
    is_closing_brace = np.frombuffer(chunk, np.uint8)[offsets] == ord("}")
    return (
        offsets[is_closing_brace] + 1,
        depths[is_closing_brace],
        depth + int(depth_deltas[outside_string].sum()),
    )


def _summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each range's net depth change and its closing-brace counts at the three shallowest depths.

    Runs on the executors and covers both cases: the range starting outside a string and inside one.
    """
    for (file, start, file_size), chunks in groupby(
        _iter_chunks(batches), itemgetter(0)
    ):
        size, quotes, depths, close_counts = 0, 0, [0, 0], [Counter(), Counter()]
        for _, chunk in chunks:
            brackets = _scan_brackets(chunk)
            for in_string in (0, 1):
                _, close_depths, depths[in_string] = _find_closing_braces(
                    chunk, brackets, quotes + in_string, depths[in_string]
                )
                close_counts[in_string].update(
                    close_depths[
                        close_depths <= close_depths.min(initial=2**62) + 2
                    ].tolist()
                )
            size = size + len(chunk)
            quotes = quotes + brackets[-1]
        cases = [
            {"depth": depth, "closed": sorted(counts.items())[:3]}
            for depth, counts in zip(depths, close_counts)
        ]
        summary = {
            "file": [file],
            "start": [start],
            "file_size": [file_size],
            "size": [size],
            "quotes": [quotes],
        }
        yield pa.record_batch(
            {**summary, "cases": pa.array([cases], _CASES_ARROW_TYPE)}
        )


def _starts(sums: Iterable[Row]) -> dict[RangeKey, RangeStartState]:
    """Compute each range's start state from prefix sums over the range summaries.

    The reader appends a ``}`` to a file's last fragment, so a well-formed file ends at depth -1.
    """
    start_states, position = {}, 0
    for file, summaries in groupby(sorted(sums), itemgetter(0)):
        first_position, quotes, depth, size, pending_bytes, outer_brace_count = (
            position,
            0,
            0,
            0,
            0,
            0,
        )
        for summary in summaries:
            start_states[summary[:3]], case = (
                RangeStartState(quotes, depth, position, first_position),
                summary.cases[quotes % 2],
            )
            record_count = sum(
                count
                for relative_depth, count in case.closed
                if depth + relative_depth == 1
            )
            outer_brace_count += sum(
                count
                for relative_depth, count in case.closed
                if depth + relative_depth < 1
            )
            pending_bytes = 0 if record_count else pending_bytes + summary.size
            if pending_bytes > MAX_RECORD_BYTES:
                raise MalformedJsonError(
                    f"no record ends in the {pending_bytes:,} bytes around byte {summary.start:,} of {file}"
                )
            quotes, depth, position, size = (
                quotes + summary.quotes,
                depth + case.depth,
                position + record_count,
                size + summary.size,
            )
        ends_in_brace = summary.file_size - size in (
            0,
            _BOM_LENGTH,
        ) and not _COMPRESSED_SUFFIX_PATTERN.search(file)
        if (quotes % 2, depth, outer_brace_count) != (0, -1, 1) or ends_in_brace:
            raise MalformedJsonError(f"{file} is cut short or is not one JSON array")
    return start_states


def _split_range(
    chunks: Iterable[bytes], start: RangeStartState
) -> Iterator[tuple[int, int, bytes, bool]]:
    """Yield each run of consecutive records as (first index, count, text, whether it is fully within this range)."""
    (quotes, depth, position, _), remainder = start, []
    for chunk in chunks:
        brackets = _scan_brackets(chunk)
        end_offsets, close_depths, depth = _find_closing_braces(
            chunk, brackets, quotes, depth
        )
        end_offsets = end_offsets[close_depths == 1]
        quotes = quotes + brackets[-1]
        consumed = 0
        split_points = {
            0,
            min(len(end_offsets), position == start.position),
            *np.flatnonzero(np.diff(end_offsets // PIECE_BYTES)) + 1,
        }
        for first, stop in pairwise(sorted({*split_points, len(end_offsets)})):
            yield position, stop - first, b"".join(
                [*remainder, chunk[consumed : end_offsets[stop - 1]]]
            ), position > start.position
            position = position + stop - first
            remainder = []
            consumed = end_offsets[stop - 1]
        remainder.append(chunk[consumed:])
    yield position, 0, b"".join(remainder), False


def _split_fragments(
    fragments_df: DataFrame, start_states: Mapping[RangeKey, RangeStartState]
) -> DataFrame:
    broadcast_states = fragments_df.sparkSession.sparkContext.broadcast(
        {key: tuple(start) for key, start in start_states.items()}
    )

    def split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunks in groupby(_iter_chunks(batches), itemgetter(0)):
            start = RangeStartState(*broadcast_states.value[key])
            for position, record_count, text, is_complete in _split_range(
                map(itemgetter(1), chunks), start
            ):
                position_fields = {
                    "position": position,
                    "opens": position == start.first_position,
                    "records": record_count,
                }
                text_fields = {
                    "whole": text if is_complete else b"",
                    "part": b"" if is_complete else text,
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "file": key[0],
                            "start": key[1],
                            **position_fields,
                            **text_fields,
                        }
                    ]
                )

    try:
        small_row_group_options = {
            "parquet.block.size": str(32 * PIECE_BYTES),
            "parquet.enable.dictionary": "false",
        }
        splits_df = fragments_df.mapInArrow(
            lambda batches: buffer_batches(split_ranges(batches)), _SPLIT_SCHEMA
        )
        return ScratchTable(splits_df, "json-pieces", small_row_group_options).rows
    finally:
        broadcast_states.destroy()


def read_json_array_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 JSON array files as chunks with the columns ``file``, ``position``, ``records`` and ``text``.

    ``text`` is a JSON array of ``records`` consecutive records. ``position`` is the 0-based index of its first record
    across all files, ordered by path. Files with unbalanced quotes or brackets fail immediately. Any other malformed
    input produces a ``text`` that is not such an array, which the caller's parser must reject.
    """
    scan_df = spark.read.text(str(path), lineSep="}")
    range_key_expr = "struct(_metadata.file_path, _metadata.file_block_start, _metadata.file_size) AS range"
    fragments_df = scan_df.selectExpr(
        range_key_expr, "binary(value || '}') AS fragment"
    )
    # Both passes must see the same ranges, even if executors are added or removed between them.
    with unless_configured(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        # Without the shuffle, the limit would make Spark run this pass a few tasks at a time.
        summaries_df = fragments_df.mapInArrow(
            _summarize_ranges, _RANGE_SUMMARY_SCHEMA
        ).repartition(1)
        start_states = _starts(collect_bounded(summaries_df, MAX_RANGES, "byte ranges"))
        if len({file for file, *_ in start_states}) < list_input_files(scan_df).count():
            raise MalformedJsonError(f"a file at {path} is empty")
        splits_df = _split_fragments(fragments_df, start_states)
    concat_parts_expr = "array_join(transform(array_sort(collect_list(struct(start, part))), p -> string(p.part)), '') AS text"
    reassembled_df = (
        splits_df.filter("part != X''")
        .groupBy("file", "position", "opens")
        .agg(F.sum("records"), expr(concat_parts_expr))
    )
    complete_df = splits_df.filter("whole != X''").selectExpr(
        "file", "position", "opens", "records", "string(whole) AS text"
    )
    whitespace_literal = sqltext.text(_WHITESPACE)
    chunks_df = complete_df.union(reassembled_df).withColumn(
        "text", expr(f"trim(LEADING {whitespace_literal} FROM text)")
    )
    array_expr = f"""CASE WHEN records > 0 AND startswith(text, if(opens, '[', ',')) THEN '[' || substr(text, 2) || ']'
                        WHEN records = 0 AND translate(text, {whitespace_literal}, '') = if(opens, '[]}}', ']}}') THEN '[]'
                        ELSE '' END"""
    return chunks_df.selectExpr("file", "position", "records", f"{array_expr} AS text")
