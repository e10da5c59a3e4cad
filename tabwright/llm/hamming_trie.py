"""Hamming-distance self-join on a binary trie, run within a single task over its groups of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FINGERPRINT_BITS = 64
_PAIRS_PER_BATCH = 1 << 17
_POWERS_OF_TWO = np.uint64(1) << np.arange(FINGERPRINT_BITS, dtype=np.uint64)


class Trie(NamedTuple):
    """Path-compressed binary tries, one per group. Leaves come first in the node arrays, in input order.

    All leaves below a node match its ``prefix`` except in the lowest ``height`` bits.
    """

    prefix: np.ndarray
    height: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, group_ids: np.ndarray) -> Trie:
        """Build the tries from unsigned fingerprints. Each group must be contiguous and strictly increasing.

        Each pair of adjacent leaves diverges at one internal node. Internal nodes are linked to their children
        bottom-up, starting from the lowest bit.
        """
        num_leaves = len(fingerprints)
        split_heights = np.searchsorted(
            _POWERS_OF_TWO, fingerprints[:-1] ^ fingerprints[1:], "right"
        )
        split_heights[group_ids[:-1] != group_ids[1:]] = 0
        height = np.concatenate(
            [np.zeros(num_leaves, np.uint8), split_heights.astype(np.uint8)]
        )
        left, right = np.zeros((2, len(height)), np.int32)
        # The first and last leaf of each completed subtree store its root and the leaf at the opposite end.
        root = np.arange(num_leaves)
        other_end = np.arange(num_leaves)
        for level in np.unique(split_heights[split_heights > 0]):
            splits = np.flatnonzero(split_heights == level)
            nodes = num_leaves + splits
            first = other_end[splits]
            last = other_end[splits + 1]
            left[nodes], right[nodes] = root[splits], root[splits + 1]
            root[first], root[last], other_end[first], other_end[last] = (
                nodes,
                nodes,
                last,
                first,
            )
        return cls(
            np.concatenate([fingerprints, fingerprints[:-1]]), height, left, right
        )

    def close_leaves(
        self, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of same-group leaf pairs that differ in at most ``max_distance`` bits, each pair once.

        Traversal starts from the two children of every internal node and expands the taller node of each pair. A
        pair is pruned once the bits fixed on both sides exceed the distance. Depth-first order bounds memory use.
        """
        is_internal = self.height > 0
        stack = [(self.left[is_internal], self.right[is_internal])]
        while stack:
            nodes_a, nodes_b = stack.pop()
            if len(nodes_a) > _PAIRS_PER_BATCH:
                stack.append((nodes_a[_PAIRS_PER_BATCH:], nodes_b[_PAIRS_PER_BATCH:]))
                nodes_a = nodes_a[:_PAIRS_PER_BATCH]
                nodes_b = nodes_b[:_PAIRS_PER_BATCH]
            swap = self.height[nodes_a] < self.height[nodes_b]
            taller = np.where(swap, nodes_b, nodes_a)
            shorter = np.where(swap, nodes_a, nodes_b)
            free_bits = self.height[taller]
            in_range = (
                np.bitwise_count(
                    (self.prefix[taller] ^ self.prefix[shorter]) >> free_bits
                )
                <= max_distance
            )
            is_match = in_range & (free_bits == 0)
            should_expand = in_range & (free_bits > 0)
            if is_match.any():
                yield taller[is_match], shorter[is_match]
            if should_expand.any():
                children = np.concatenate(
                    [
                        self.left[taller[should_expand]],
                        self.right[taller[should_expand]],
                    ]
                )
                stack.append((children, np.tile(shorter[should_expand], 2)))


def label_components(
    fingerprints: np.ndarray, group_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each fingerprint with the smallest index in its connected component within its group (union-find)."""
    roots = np.arange(len(fingerprints))
    for src, dst in Trie.build(fingerprints, group_ids).close_leaves(max_distance):
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(roots, compressed := roots[roots]):
                roots = compressed
    return roots
