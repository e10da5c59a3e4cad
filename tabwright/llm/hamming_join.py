"""Exact Hamming-distance self-join of 64-bit fingerprints, with bounded group sizes.

If a set of bits is split into ``max_distance + 1`` blocks, any two fingerprints within that distance match on at
least one whole block (Manku et al., 2007). The top of the trie can therefore be traversed by exact match, once per
block, and each subtrie below is a *group* that only needs a self-join. Oversized groups are split again on their
remaining bits. Fingerprints are distinct, so splitting terminates regardless of skew.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabwright.llm.hamming_trie import FINGERPRINT_BITS, label_components
from tabwright.llm.joins import adaptive_left_join
from tabwright.workspace import materialize

MAX_GROUP_SIZE = 1 << 18


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Return the signed masks that each extend ``mask`` by one block of its free bits."""
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    blocks = np.array_split(free_bits, max_distance + 1)
    return [mask | int(np.bitwise_or.reduce(np.int64(1) << block)) for block in blocks]


def _split_groups(
    members: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    """Explode each group member into one row per subgroup. A group is keyed by a ``mask`` and the masked ``bits``."""
    cases = (
        f"WHEN {mask}L THEN array({', '.join(f'{refined}L' for refined in _refine_masks(mask, max_distance))})"
        for mask in masks
    )
    masked = members.selectExpr(
        "fingerprint", f"explode(CASE mask {' '.join(cases)} END) AS mask"
    )
    subgroups = masked.selectExpr("mask", "fingerprint & mask AS bits", "fingerprint")
    # Deduplicate, since different masks can produce the same refined mask.
    return subgroups.distinct() if len(masks) > 1 else subgroups


def _build_bounded_groups(
    fingerprints: DataFrame, max_distance: int, max_group_size: int
) -> DataFrame:
    # A group with fewer free bits than blocks cannot be split, but has at most 2 ** max_distance members.
    max_group_size = max(max_group_size, 1 << max_distance)
    members = fingerprints.selectExpr("fingerprint", "0L AS mask")
    masks = [0]
    bounded_dfs = []
    while True:
        members = _split_groups(members, masks, max_distance)
        oversized = materialize(
            members.groupBy("mask", "bits")
            .count()
            .filter(col("count") > max_group_size),
            "crowded",
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return functools.reduce(DataFrame.union, bounded_dfs, members)
        flagged = adaptive_left_join(
            members, oversized, "mask", "bits", spread=col("fingerprint")
        )
        bounded_dfs.append(flagged.filter("count IS NULL").drop("count"))
        members = materialize(
            flagged.filter("count IS NOT NULL").drop("count"), "members"
        )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and group ids from sorted batches, buffering the last group as it may span batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, [column.to_numpy() for column in batch.columns]], axis=1
        )
        group_ids = np.cumsum(
            (buffer[:2] != np.roll(buffer[:2], 1, axis=1)).any(axis=0)
        )
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        yield buffer[2, :last_group_start], group_ids[:last_group_start]
        buffer = buffer[:, last_group_start:]
    yield buffer[2], np.zeros(buffer.shape[1], np.int64)


def _join_groups(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fingerprints, group_ids in _iter_complete_groups(batches):
        # Deduplicate: the same group can be produced at different split depths, and the trie requires unique members.
        is_first = np.ones(len(group_ids), bool)
        is_first[1:] = (fingerprints[1:] != fingerprints[:-1]) | (
            group_ids[1:] != group_ids[:-1]
        )
        fingerprints = fingerprints[is_first]
        group_ids = group_ids[is_first]
        roots = fingerprints[
            label_components(fingerprints.view(np.uint64), group_ids, max_distance)
        ]
        has_edge = roots != fingerprints
        yield pa.record_batch(
            {"fingerprint": fingerprints[has_edge], "other": roots[has_edge]}
        )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_group_size: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Return edges with the same connected components as all ``fingerprint`` pairs within ``max_distance`` bits.

    Each group emits fewer edges than it has members, however many of its pairs match. ``max_group_size`` bounds
    per-task memory and does not affect the components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    groups = _build_bounded_groups(distinct, max_distance, max_group_size).repartition(
        "mask", "bits"
    )
    unsigned_order = (col("fingerprint") < 0, "fingerprint")
    sorted_groups = groups.sortWithinPartitions("mask", "bits", *unsigned_order)
    return sorted_groups.mapInArrow(
        functools.partial(_join_groups, max_distance),
        "fingerprint BIGINT, other BIGINT",
    )
