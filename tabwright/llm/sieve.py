"""Select or drop corpus rows by file and row position, without shuffling any text.

Row locations are encoded as one bitmap per block of rows in a file, and the task that reads a row tests its bit.
One broadcast covers up to half a billion rows. Larger inputs are processed in batches, each reading only its own files.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)

from tabwright.llm.columns import pack_row, unpack_row
from tabwright.operators.bounded import MAX_BROADCAST_BYTES
from tabwright.operators.ranking import with_row_index
from tabwright.workspace import materialize

# Spark's fixed bitmap size.
_BITMAP_BYTES = 4096
ROWS_PER_BLOCK = 8 * _BITMAP_BYTES
WAVE_BITMAPS = MAX_BROADCAST_BYTES // _BITMAP_BYTES
_BEFORE_ALL = (-(2**63), 0)
_AFTER_ALL = (2**63 - 1, 2**63 - 1)
_BIT_IS_SET = "getbit(int(conv(hex(substring(bitmap, int(bit DIV 8) + 1, 1)), 16, 10)), int(bit % 8)) = 1"

BlockKey = tuple[int, int]


def ensure_materialized(docs: DataFrame) -> DataFrame:
    """Return the same rows, backed by files so that each has a unique location that is stable across reads.

    A Parquet scan with only filters and projections is returned as is. Any other plan is materialized once.
    """
    plan = docs._jdf.queryExecution().analyzed()
    for passthrough_nodes in (("Project", "Filter"), ("SubqueryAlias",)):
        while plan.nodeName() in passthrough_nodes:
            plan = plan.child()
    is_parquet_scan = (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    )
    return docs if is_parquet_scan else materialize(docs, "rows")


def row_location(docs: DataFrame) -> Column:
    """Return each row's ``file`` (64-bit path hash) and ``position`` in it. Requires :func:`ensure_materialized`."""
    metadata = docs.metadataColumn("_metadata")
    return struct(
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("position"),
    )


def _bitmap_address(location: Column) -> dict[str, Column]:
    block_index = call_function("div", location["position"], lit(ROWS_PER_BLOCK))
    return {
        "file": location["file"],
        "stretch": block_index,
        "bit": location["position"] % ROWS_PER_BLOCK,
    }


def _block_range_predicate(start: BlockKey, stop: BlockKey) -> str:
    """Build a SQL predicate for a range of blocks. The leading terms use only ``file``, which enables file pruning."""
    (start_file, start_block), (stop_file, stop_block) = start, stop
    block_bounds = f"(file > {start_file} OR stretch >= {start_block}) AND (file < {stop_file} OR stretch < {stop_block})"
    return f"file >= {start_file} AND file <= {stop_file if stop_block else stop_file - 1} AND {block_bounds}"


def _batch_predicates(bitmaps_df: DataFrame) -> list[str]:
    """Return predicates that partition all blocks into ranges of at most :data:`WAVE_BITMAPS` bitmaps each."""
    if bitmaps_df.count() <= WAVE_BITMAPS:
        return ["true"]
    ranked_df = with_row_index(
        bitmaps_df.select("file", "stretch"), ["file", "stretch"], "rank"
    )
    batch_starts = (
        ranked_df.filter(f"rank > 0 AND rank % {WAVE_BITMAPS} = 0")
        .drop("rank")
        .collect()
    )
    return [
        _block_range_predicate(*bounds)
        for bounds in pairwise([_BEFORE_ALL, *sorted(batch_starts), _AFTER_ALL])
    ]


def _filter_by_bitmap(
    rows: DataFrame, location: Column, places: DataFrame, how: str
) -> DataFrame:
    addresses_df = places.toDF("place").withColumns(_bitmap_address(col("place")))
    bitmaps_df = addresses_df.groupBy("file", "stretch").agg(
        bitmap_construct_agg("bit").alias("bitmap")
    )
    bitmaps_df = materialize(bitmaps_df, "bitmaps")
    packed_df = pack_row(rows, **_bitmap_address(location))
    filtered_batches = []
    join_condition = expr(
        f"file = marked_file AND stretch = marked_stretch AND {_BIT_IS_SET}"
    )
    for batch_predicate in _batch_predicates(bitmaps_df):
        # Materialize the previous batch before starting the next, so that no query holds two broadcasts.
        filtered_batches[-1:] = (
            materialize(batch_df, "sifted") for batch_df in filtered_batches[-1:]
        )
        batch_bitmaps_df = bitmaps_df.filter(batch_predicate).toDF(
            "marked_file", "marked_stretch", "bitmap"
        )
        filtered_batches.append(
            unpack_row(
                packed_df.filter(batch_predicate).join(
                    broadcast(batch_bitmaps_df), join_condition, how
                )
            )
        )
    return reduce(DataFrame.union, filtered_batches)


def select_rows_at(rows: DataFrame, location: Column, places: DataFrame) -> DataFrame:
    """Return the rows whose ``location`` is in ``places``, a single column that may have duplicate or unmatched values."""
    return _filter_by_bitmap(rows, location, places, "semi")


def drop_rows_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Drop the rows at the locations in ``places``, keeping all columns. Requires :func:`ensure_materialized`."""
    return _filter_by_bitmap(docs, row_location(docs), places, "anti")
