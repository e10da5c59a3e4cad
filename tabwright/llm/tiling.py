"""Greedy string tiling with Karp-Rabin hashes (Wise, 1993), over sequences of word ids."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Any odd number is invertible modulo 2 ** 64. Hash collisions only affect speed, since tiles are compared in full.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A span of ``length`` words that occurs in both the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class RollingHash:
    """A sequence with Karp-Rabin prefix sums, which give the hash of any window in constant time."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            codes.astype(np.uint64) * np.full(len(codes), _BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._back = np.full(len(codes), _INVERSE_BASE, np.uint64).cumprod()

    def windows(self, length: int) -> np.ndarray:
        """Return the hashes of all windows of the given length."""
        num_windows = max(len(self.codes) - length + 1, 0)
        return (self._sums[length:] - self._sums[:num_windows]) * self._back[
            :num_windows
        ]

    def windows_at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self._sums[starts + length] - self._sums[starts]) * self._back[starts]


class _TilingSequence:
    """Tiling state for the pattern or the text. ``seeds`` holds the positions where a match can start.

    Tiles are created longest first, so a window is unmarked if both of its endpoints are unmarked.
    """

    def __init__(self, sequence: RollingHash, seeds: np.ndarray):
        self.sequence = sequence
        self.seeds = seeds
        self.marked = np.zeros(len(sequence.codes), bool)

    def is_free(self, start, length: int):
        return ~(self.marked[start] | self.marked[start + length - 1])

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the unmarked windows."""
        starts = self.seeds[self.seeds + length <= len(self.marked)]
        starts = starts[self.is_free(starts, length)]
        return starts, self.sequence.windows_at(starts, length)

    def words(self, start: int, length: int) -> bytes:
        return self.sequence.codes[start : start + length].tobytes()


def _mark_matches(
    pattern: _TilingSequence, text: _TilingSequence, length: int
) -> Iterator[Tile]:
    """Mark the unmarked matches of the given length from left to right, yielding a tile for each."""
    text_starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(*text.free_windows(length)):
        text_starts_by_hash[window_hash].append(start)
    for start, window_hash in zip(*pattern.free_windows(length)):
        candidates = text_starts_by_hash[window_hash]
        while candidates and not text.is_free(candidates[0], length):
            candidates.popleft()
        for text_start in candidates if pattern.is_free(start, length) else ():
            if text.is_free(text_start, length) and text.words(
                text_start, length
            ) == pattern.words(start, length):
                pattern.marked[start : start + length] = text.marked[
                    text_start : text_start + length
                ] = True
                yield Tile(int(start), int(text_start), length)
                break


def greedy_tiles(pattern: RollingHash, text: RollingHash, min_match: int) -> list[Tile]:
    """Return tiles of at least ``min_match`` words, longest first, with no overlaps in the pattern or the text.

    The longest remaining match is found by binary search on its length, so repetitive texts, which match at
    many positions, are no slower than others.
    """
    pattern_hashes = pattern.windows(min_match)
    text_hashes = text.windows(min_match)
    sequences = (
        _TilingSequence(pattern, np.flatnonzero(np.isin(pattern_hashes, text_hashes))),
        _TilingSequence(text, np.flatnonzero(np.isin(text_hashes, pattern_hashes))),
    )

    def has_no_match(length: int) -> bool:
        free_pattern_hashes, free_text_hashes = (
            sequence.free_windows(length)[1].tolist() for sequence in sequences
        )
        return set(free_pattern_hashes).isdisjoint(free_text_hashes)

    tiles = []
    lengths = range(min_match, len(pattern.codes) + 1)
    while lengths := lengths[: bisect_left(lengths, True, key=has_no_match)]:
        tiles.extend(_mark_matches(*sequences, lengths[-1]))
        lengths = lengths[:-1]
    return tiles
