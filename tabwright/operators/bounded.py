"""Size-checked helpers for collecting data to the driver and broadcasting it to executors."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr

from tabwright.functions import sqltext

MAX_BROADCAST_BYTES = 64 << 20
NUM_SALT_BUCKETS = 64

_ARROW_TYPES = {
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
}


class TooLargeError(ValueError):
    """Raised when data that must be small, such as a list of classes, exceeds its size limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of a small DataFrame, raising instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from local rows, such as fitted state or a report; ``columns`` maps names to SQL types."""
    column_values = list(zip(*rows)) or [()] * len(columns)
    arrays = [
        pa.array(values, _ARROW_TYPES[sql_type])
        for values, sql_type in zip(column_values, columns.values())
    ]
    return spark.createDataFrame(pa.table(arrays, names=list(columns)))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, table_bytes: int | None = None
) -> DataFrame:
    """Left-join a lookup table that has one row per ``key``, preserving the column order of ``df``.

    The lookup table is broadcast if ``table_bytes``, an upper bound on its size, is within the broadcast
    limit. Otherwise the join is salted to spread skewed keys across many tasks.
    """
    if table_bytes is not None and table_bytes <= MAX_BROADCAST_BYTES:
        joined = df.join(broadcast(lookup_df), key, "left")
    else:
        salted = df.withColumn(
            "_salt", expr(f"pmod(spark_partition_id(), {NUM_SALT_BUCKETS})")
        )
        replicated = lookup_df.withColumn(
            "_salt", expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
        )
        joined = salted.join(replicated, [key, "_salt"], "left")
    lookup_cols = [column for column in lookup_df.columns if column != key]
    return joined.selectExpr(*map(sqltext.name, [*df.columns, *lookup_cols]))


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame; ``columns`` maps names to SQL types."""
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {dtype}) AS {sqltext.name(col)}"
            for col, dtype in columns.items()
        )
    )
