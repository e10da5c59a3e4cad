"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are aggregated per source before any shuffle. The plan is a DataFrame with one row per source, so it scales to
millions of sources, and applying it takes only a lookup join and a projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tabwright.llm.columns import named, pack_row, unpack_row
from tabwright.llm.joins import adaptive_left_join
from tabwright.operators.ranking import with_row_index
from tabwright.workspace import materialize

_RANDOM_BITS = 53


def compute_source_sizes(
    docs: DataFrame, size: Column, source: str = "source"
) -> DataFrame:
    """Sum ``size`` per ``source`` into ``source_size``. Null sources form one group, and null sizes count as 0."""
    sizes_df = docs.select(
        named(source).alias("source"), coalesce(size, lit(0)).alias("size")
    )
    return materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )


def with_weights(sources_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Add ``weight`` from a (source, weight) table. Duplicate entries are summed, and unmatched sources get null."""
    summed_df = (
        weights_df.toDF("source", "weight")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    return materialize(adaptive_left_join(sources_df, summed_df, "source"), "weights")


def with_cyclic_weights(sources_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources, ordered by name with nulls last."""
    indexed_df = with_row_index(sources_df, [col("source").asc_nulls_last()], "weight")
    return indexed_df.withColumn(
        "weight", lit(list(map(float, weights)))[col("weight") % len(weights)]
    )


def _size_per_weight(sources_df: DataFrame, budget: float, max_size: Column) -> float:
    """Return the size per unit of weight, iteratively redistributing the excess of sources capped at ``max_size``."""
    size_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_capped = col("weight") * size_per_weight > max_size
        capped_size, uncapped_weight, uncapped_count = sources_df.select(
            F.sum(when(is_capped, max_size).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(~is_capped),
        ).first()
        if not uncapped_weight or uncapped_count == prev_uncapped_count:
            return size_per_weight
        size_per_weight = max((budget - capped_size) / uncapped_weight, size_per_weight)
        prev_uncapped_count = uncapped_count


def plan_mix(
    sources_df: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Add a ``target`` size and sampling ``rate`` to a DataFrame of ``source``, ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at ``max_repeats`` times
    its source's size; the excess is redistributed by weight, or left unused if every source is capped. Null weights
    count as 0, and a source with zero weight or size gets a rate of 0.
    """
    sources_df = sources_df.withColumn(
        "weight", coalesce(col("weight").cast("double"), lit(0.0))
    )
    total_size, has_invalid_weight = sources_df.selectExpr(
        "sum(source_size)", "any(weight < 0 OR weight >= double('inf'))"
    ).first()
    if has_invalid_weight or not (0 <= share < math.inf and 0 < max_repeats < math.inf):
        raise ValueError(
            "weights and share must be finite and not negative, and max_repeats finite and positive"
        )
    max_size = col("source_size") * float(max_repeats)
    target = least(
        col("weight")
        * _size_per_weight(sources_df, share * (total_size or 0), max_size),
        max_size,
    )
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources_df.withColumns({"target": target, "rate": rate})


def mix(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_column: str = "doc_id",
    source: str = "source",
    seed: int = 42,
    numbered: bool = False,
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.

    Sampling hashes the seed and the ID, so it is deterministic across reruns and task retries, and raising a rate
    only adds copies. Duplicate rows are processed individually; rows with equal IDs, including null, get the same
    random value. Sources missing from the plan are dropped. Text is not inspected and all columns are preserved;
    ``numbered`` adds or replaces a zero-based ``copy`` column. Empty input produces empty output.
    """
    hash_bits = shiftrightunsigned(
        xxhash64(lit(f"mix {seed}"), named(id_column)), 64 - _RANDOM_BITS
    )
    packed_df = pack_row(
        docs, source=named(source), draw=hash_bits / float(1 << _RANDOM_BITS)
    )
    with_rate_df = adaptive_left_join(
        packed_df, plan.select("source", "rate"), "source", spread=col("draw")
    )
    with_copies_df = with_rate_df.withColumn(
        "copies", expr("int(floor(rate)) + int(draw < rate - floor(rate))")
    )
    sampled_df = with_copies_df.filter("copies > 0").withColumn(
        "copy", expr("explode(sequence(0, copies - 1))")
    )
    return unpack_row(sampled_df, "copy") if numbered else unpack_row(sampled_df)
