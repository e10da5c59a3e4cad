"""Exact integer inner products using the Method of Four Russians (Arlazarov, Dinic, Kronrod and Faradzev, 1970).

Each candidate is stored as the two's complement bit planes of its components, with eight dimensions per byte. For
each group of eight dimensions, an anchor has a lookup table of all 256 subset sums of its components. Each byte of a
plane indexes one sum, and the per-plane totals are combined by shift-and-add, so no multiplication is needed.

A plane's total is bounded by the anchor's L1 norm, which is far smaller than a score. Nearly all arithmetic therefore
uses narrow integer types, and only one shift and one addition per plane use wide ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GROUP_SIZE = 8


class SubsetSumTables(NamedTuple):
    """Subset ``sums`` indexed by (group, subset, anchor), and a dtype wide enough for any score of these anchors."""

    sums: np.ndarray
    score_type: type


def pack_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Pack vectors into bytes indexed by (vector, plane, group). The last plane holds the sign bits."""
    bit_planes = ((vectors >> plane & 1).astype(np.uint8) for plane in range(planes))
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little") for plane in bit_planes], axis=1
    )


def unpack_planes(packed: np.ndarray) -> np.ndarray:
    """Reconstruct the vectors from their bit planes, zero-padded to a multiple of the group size."""
    *lower_planes, sign_plane = np.unpackbits(
        packed, axis=2, bitorder="little"
    ).swapaxes(0, 1)
    vectors = -sign_plane.astype(np.int64)
    for plane in reversed(lower_planes):
        vectors = 2 * vectors + plane
    return vectors


def _smallest_int_dtype(bound: float) -> type:
    """Return the narrowest integer dtype whose range strictly contains ``[-bound, bound]``."""
    for dtype in (np.int16, np.int32, np.int64):
        if bound < float(np.iinfo(dtype).max):
            return dtype
    raise OverflowError("scores would not fit 64 bits; choose a smaller scale")


def build_subset_sum_tables(anchors: np.ndarray, planes: int) -> SubsetSumTables:
    """Build the lookup tables for scoring ``anchors`` against candidates with ``planes`` bits per component."""
    max_l1_norm = np.abs(anchors).sum(axis=1, dtype=np.float64).max(initial=0)
    components = anchors.T.reshape(-1, GROUP_SIZE, len(anchors)).astype(
        _smallest_int_dtype(max_l1_norm), order="C"
    )
    sums = np.zeros((len(components), 1 << GROUP_SIZE, len(anchors)), components.dtype)
    for bit in range(GROUP_SIZE):
        np.add(
            sums[:, : 1 << bit],
            components[:, bit, None],
            out=sums[:, 1 << bit : 2 << bit],
        )
    return SubsetSumTables(sums, _smallest_int_dtype(max_l1_norm * 2.0 ** (planes - 1)))


def scores(tables: SubsetSumTables, packed: np.ndarray) -> np.ndarray:
    """Compute the inner product of every packed candidate (rows) with every anchor in ``tables`` (columns)."""
    first_table, *remaining_tables = tables.sums
    total = np.zeros((len(packed), first_table.shape[1]), tables.score_type)
    plane_total, lookup_buffer = np.empty((2, *total.shape), first_table.dtype)
    for plane_index, plane in enumerate(
        packed.transpose(1, 2, 0)[::-1].astype(np.intp, order="C")
    ):
        first_table.take(plane[0], axis=0, out=plane_total, mode="clip")
        for table, subsets in zip(remaining_tables, plane[1:]):
            plane_total += table.take(subsets, axis=0, out=lookup_buffer, mode="clip")
        total <<= 1
        (np.add if plane_index else np.subtract)(total, plane_total, out=total)
    return total
