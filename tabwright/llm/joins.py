"""Skew-resistant joins for tables with hot keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tabwright.operators.bounded import MAX_BROADCAST_BYTES

SALT_BUCKETS = 1024
_BYTES_PER_FIELD = 16


def _salt(spread: Column) -> Column:
    return pmod(xxhash64(spread), lit(SALT_BUCKETS)).cast("int")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within both the session's broadcast threshold and the library's limit."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    max_bytes = min(int(number) << 10 * " kmgtp".index(unit), MAX_BROADCAST_BYTES)
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        df.columns
    )
    return (df.select(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_twin_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, spread: Column | None = None
) -> DataFrame:
    """Left-join a lookup table of any size that has one row per join key, using null-safe equality.

    Rows are salted by ``spread``, which should vary within a key, and each lookup row is replicated once per salt
    value that occurs for its key. This distributes a hot key across many tasks at no extra cost for rare keys.
    """
    # Force a sort-merge join: Spark estimates size from the compressed files and would far exceed the broadcast limit.
    lookup_df = lookup_df.hint("merge")
    if spread is None:
        return _join(df, lookup_df, keys, "left")
    salted_df = df.withColumn("_salt", _salt(spread))
    replicated_df = _join(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys, "inner"
    )
    return _join(salted_df, replicated_df, [*keys, "_salt"], "left").drop("_salt")


def adaptive_left_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, spread: Column | None = None
) -> DataFrame:
    """Left-join like :func:`salted_left_join`, but broadcast the materialized lookup table if it is small enough."""
    if fits_broadcast(lookup_df):
        return _join(df, broadcast(lookup_df), keys, "left")
    return salted_left_join(df, lookup_df, *keys, spread=spread)


def with_group_min(
    df: DataFrame, key: str, value_column: str, output_column: str
) -> DataFrame:
    """Add the minimum of ``value_column`` per non-null ``key``. A window would send all rows of a key to one task."""
    salted_df = df.withColumn("_salt", _salt(col(value_column)))
    min_df = salted_df.groupBy(key).agg(
        F.min(value_column).alias(output_column), collect_set("_salt").alias("_salt")
    )
    return salted_df.join(
        min_df.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")
