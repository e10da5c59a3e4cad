"""Approximate aggregates from fixed-size sketches, built per task and merged without shuffling rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, theta_sketch_estimate, theta_union_agg

from tabwright.functions import sqltext

# The theta sketch keeps the 2^14 smallest hashes: exact up to that cardinality, with about 0.8% error above it.
# The retained hashes do not depend on duplicates or row order.
SKETCH_BITS = 14


def distinct_sketch(cols: Sequence[str]) -> Column:
    """Aggregate the distinct tuples of ``cols`` into a theta sketch; null counts as a value in each column."""
    hash_args = ", ".join(f"isnull({col}), {col}" for col in map(sqltext.name, cols))
    return expr(f"theta_sketch_agg(xxhash64({hash_args}), {SKETCH_BITS})")


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate sketches built by :func:`distinct_sketch` into their union."""
    return theta_union_agg(sketch, SKETCH_BITS)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the number of distinct tuples in a sketch."""
    return theta_sketch_estimate(sketch)


def frequent_values(
    df: DataFrame, col: str, share: float, tolerance: float
) -> DataFrame:
    """Return the values that occur in at least ``share`` of the rows, with ``estimated_count`` and ``total_rows``.

    No value below ``share - tolerance`` is returned, and the count error is at most ``tolerance * total_rows``.
    These bounds are deterministic, not probabilistic: a sketch with m counters is off by at most 3.5 n / m.
    """
    if not 0 < tolerance < share:
        raise ValueError("tolerance must lie between 0 and share")
    threshold = share - tolerance / 2
    top_k = f"approx_top_k({sqltext.name(col)}, {math.ceil(1 / (share - tolerance))}, {math.ceil(8 / tolerance)})"
    candidates = df.selectExpr(f"{top_k} AS top", "count(*) AS total_rows").selectExpr(
        "inline(top)", "total_rows"
    )
    frequent = candidates.filter(f"count >= total_rows * {sqltext.number(threshold)}")
    return frequent.toDF(col, "estimated_count", "total_rows")
