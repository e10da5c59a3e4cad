"""Exact global ranking without moving the data into a single partition."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id, shiftright

from tabwright.functions import sqltext
from tabwright.operators.bounded import collect_bounded
from tabwright.workspace import materialize

# monotonically_increasing_id() stores a row counter in this many low bits and the partition ID in the high bits.
_COUNTER_BITS = 33
_MAX_PARTITIONS = 1 << 24

_HISTOGRAM_BITS = 10
_MAX_LISTED_KEYS = 1 << 12
_MAX_BUCKETS = 1 << 22


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "row_index"
) -> DataFrame:
    """Add each row's 0-based global rank. ``order_by`` must have no ties.

    The data is range-partitioned, sorted and materialised so that the partition boundaries cannot change.
    A row's rank is its index within its partition plus the row count of all preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id()),
        "sorted",
    )
    partition_id = f"int(shiftright(_place, {_COUNTER_BITS}))"
    sizes = dict(
        collect_bounded(
            sorted_df.groupBy(expr(partition_id)).count(), _MAX_PARTITIONS, "partitions"
        )
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    rank = f"{sqltext.array(map(str, offsets), 'BIGINT')}[{partition_id}] + (_place & {(1 << _COUNTER_BITS) - 1})"
    return sorted_df.selectExpr("* EXCEPT (_place)", f"{rank} AS {sqltext.name(name)}")


class _Bucket(NamedTuple):
    low: int
    high: int
    size: int


class KeyRankSelector:
    """Select the keys at given ranks (order statistics) without sorting or shuffling the rows.

    ``keys`` has the columns ``stratum`` (low cardinality) and ``key`` (non-null BIGINT). The first
    pass builds a histogram of the keys. Each later pass refines only the buckets containing a target
    rank, narrowing them about a thousandfold, so a trillion random keys take four passes.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._histogram = self._count(keys, 64 - _HISTOGRAM_BITS)
        self.sizes = {
            stratum: sum(b.size for b in buckets)
            for stratum, buckets in self._histogram.items()
        }

    def keys_at(
        self, ranks: Mapping[Hashable, Sequence[int]], ties: bool = False
    ) -> dict[Hashable, list[int]]:
        """Return the keys at the given 0-based ranks for each stratum. Ranks past the end are skipped.

        Each selected key must be unique within its stratum unless ``ties`` is true.
        """
        searches = {
            stratum: [
                _find_bucket(self._histogram[stratum], rank)
                for rank in targets
                if rank < self.sizes[stratum]
            ]
            for stratum, targets in ranks.items()
        }
        while ranges := {
            b for matches in searches.values() for b, _ in matches if b.low < b.high
        }:
            max_width_bits = max(b.high - b.low for b in ranges).bit_length()
            can_list_keys = all(b.size <= _MAX_LISTED_KEYS for b in ranges)
            candidates_df = self._keys.filter(
                " OR ".join(f"key BETWEEN {b.low} AND {b.high}" for b in ranges)
            )
            sub_buckets = self._count(
                candidates_df,
                0 if can_list_keys else max(max_width_bits - _HISTOGRAM_BITS, 0),
            )
            searches = {
                stratum: [
                    _refine_bucket(sub_buckets[stratum], bucket, rank)
                    for bucket, rank in matches
                ]
                for stratum, matches in searches.items()
            }
        if not ties and any(
            bucket.size > 1 for matches in searches.values() for bucket, _ in matches
        ):
            raise ValueError(
                "the key is not unique, so rows cannot be told apart at a cut"
            )
        return {
            stratum: [bucket.low for bucket, _ in matches]
            for stratum, matches in searches.items()
        }

    @staticmethod
    def _count(keys: DataFrame, shift: int) -> dict[Hashable, list[_Bucket]]:
        counts_df = keys.groupBy("stratum", shiftright("key", shift)).agg(
            F.min("key"), F.max("key"), count("key")
        )
        histogram = defaultdict(list)
        for stratum, _, *bucket in collect_bounded(
            counts_df, _MAX_BUCKETS, "key ranges; there are too many strata"
        ):
            if not bucket[-1]:
                raise ValueError("the key must not be null")
            histogram[stratum].append(_Bucket(*bucket))
        return defaultdict(
            list, {stratum: sorted(buckets) for stratum, buckets in histogram.items()}
        )


def _find_bucket(buckets: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing ``rank`` and the relative rank within that bucket."""
    offsets = list(accumulate((bucket.size for bucket in buckets), initial=0))
    index = bisect_right(offsets, rank) - 1
    return buckets[index], rank - offsets[index]


def _refine_bucket(
    sub_buckets: Sequence[_Bucket], bucket: _Bucket, rank: int
) -> tuple[_Bucket, int]:
    if bucket.low == bucket.high:
        return bucket, rank
    return _find_bucket(
        [b for b in sub_buckets if bucket.low <= b.low <= bucket.high], rank
    )
