"""Stable sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. Adding a shard
moves only that shard's proportional share of the rows, all of them into the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tabwright.llm.columns import named, pack_row, row_digest, unpack_row
from tabwright.llm.joins import adaptive_left_join
from tabwright.sources.storage import (
    child,
    escape_glob,
    move_aside_existing_output,
    write_table,
)

# Multiplier of the linear congruential generator used in the paper.
_MULTIPLIER = np.uint64(2862933555777941757)
# monotonically_increasing_id() stores the row counter in this many low bits, and the partition id above them.
_COUNTER_BITS = 33


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorized over all keys, with about ln(num_shards) iterations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * _MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_id(df: DataFrame, key_column: str, num_shards: int) -> Column:
    """Return each row's shard. Integer keys are used directly, other types are hashed, and null is treated as 0."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    is_integral = isinstance(
        df.select(named(key_column)).schema[0].dataType, IntegralType
    )
    numeric_key = (
        named(key_column).cast("bigint") if is_integral else xxhash64(named(key_column))
    )
    return jump_hash_udf(when(named(key_column).isNull(), 0).otherwise(numeric_key))


def rows_to_move(
    df: DataFrame, key_column: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that change shard when resharding, with ``shard`` and ``new_shard`` columns added.

    Existing columns with those names are overwritten. Duplicate rows move together. Empty input produces empty output.
    """
    assignments_df = df.withColumns(
        {
            "shard": shard_id(df, key_column, num_shards),
            "new_shard": shard_id(df, key_column, new_num_shards),
        }
    )
    return assignments_df.filter("shard <> new_shard")


def write_shards(
    df: DataFrame, key_column: str, num_shards: int, folder: str
) -> DataFrame:
    """Write the rows to ``folder/rows/shard=N`` sorted by key, and return the result of :func:`read_shards`.

    A single range shuffle splits each shard into as many files as its size requires, so neither a low shard count
    nor a skewed key causes oversized tasks. Slots are not stored: a small index maps a row's position in its file
    to its slot.

    Rows are written unchanged, including duplicate, long, empty and null ones. Null keys sort first, and ties are
    broken by a row hash. Existing ``shard``, ``slot`` and ``_place`` columns are overwritten.
    Empty input produces empty shards.
    """
    spark = df.sparkSession
    packed_df = pack_row(
        df,
        shard=shard_id(df, key_column, num_shards),
        key=named(key_column),
        tie=row_digest(df),
        origin=spark_partition_id(),
    )
    sorted_df = packed_df.orderBy("shard", "key", "tie", "origin").withColumn(
        "_place", monotonically_increasing_id()
    )
    move_aside_existing_output(spark, child(folder, "slots"))
    written_df = write_table(
        unpack_row(sorted_df, "_place", "shard").drop("slot"),
        child(folder, "rows"),
        ["shard"],
    )
    write_table(written_df.limit(0), child(folder, "schema"))

    grouped_by_file = written_df.groupBy(
        "shard", shiftright("_place", _COUNTER_BITS).alias("part")
    )
    file_stats_df = grouped_by_file.agg(
        F.min("_place").alias("first"), count("*").alias("size")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("shard").orderBy("part")
    ) - col("size")
    write_table(
        file_stats_df.select(
            "shard", "part", (preceding_rows - col("first")).alias("shift")
        ),
        child(folder, "slots"),
    )
    return read_shards(spark, folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_shards`, with each row's ``shard`` and ``slot`` (0-based index in the shard).

    The index is written last, so reading an incomplete write raises an error instead of returning partial data.
    """
    rows_path, schema_path, slots_path = (
        escape_glob(child(folder, name)) for name in ("rows", "schema", "slots")
    )
    rows_df = spark.read.schema(spark.read.parquet(schema_path).schema).parquet(
        rows_path
    )
    packed_df = pack_row(
        rows_df, shard=col("shard"), part=shiftright("_place", _COUNTER_BITS)
    )
    joined_df = adaptive_left_join(
        packed_df, spark.read.parquet(slots_path), "shard", "part"
    )
    return unpack_row(
        joined_df.withColumn("slot", col("row._place") + col("shift")), "slot"
    ).drop("_place")
