"""Find the periodic runs in a sequence using its dictionary of basic factors (Karp, Miller and Rosenberg, 1972).

A basic factor is a substring whose length is a power of two. Equal factors get the same rank (their "name"), and each
level is built from pairs of ranks in the level below. A run of period ``q`` that repeats three times contains a factor
of length ``L``, with ``L <= q < 2L``, that starts at a multiple of ``L`` and recurs ``q`` positions later. Every run's
period is therefore among the distances from such factors to their later occurrences within ``2L``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

MIN_REPEATS = 3
_UNIQUE_FACTOR = -1
_POSITION_BITS = 32


class FactorLevel(NamedTuple):
    """The factors of one ``length``: the rank at each position, and the candidate periods with their positions."""

    length: int
    names: np.ndarray
    proposed_at: np.ndarray
    periods: np.ndarray


def _find_candidate_periods(
    ranks: np.ndarray, positions: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate positions and periods, given one level's occurrences sorted by rank and position.

    Occurrences that start ``length`` to ``2 * length - 1`` positions after a factor overlap one another, so they form
    an arithmetic progression defined by its endpoints. If the factor itself continues that progression, they all lie
    in a run with a shorter period and yield no new candidates.
    """
    occurrences = ranks << _POSITION_BITS | positions
    gaps = np.diff(occurrences)
    anchors = np.flatnonzero((gaps < 2 * length) & (positions[:-1] % length == 0))
    start, stop = (
        np.searchsorted(occurrences, occurrences[anchors] + offset)
        for offset in (length, 2 * length)
    )
    progression_ids = np.cumsum(np.diff(gaps, prepend=0) != 0)
    is_candidate = (stop > start) & (
        (gaps[anchors] >= length)
        | (progression_ids[anchors] != progression_ids[stop - 2])
    )
    anchors, start, counts = (
        anchors[is_candidate],
        start[is_candidate],
        (stop - start)[is_candidate],
    )
    steps = (positions[start + counts - 1] - positions[start]) // np.maximum(
        counts - 1, 1
    )
    term_indices = np.arange(counts.sum()) - np.repeat(
        np.cumsum(counts) - counts, counts
    )
    periods = np.repeat(
        positions[start] - positions[anchors], counts
    ) + term_indices * np.repeat(steps, counts)
    return np.repeat(positions[anchors], counts), periods


def dictionary(symbols: np.ndarray) -> Iterator[FactorLevel]:
    """Yield factor levels from length 1 up. Unique factors are not doubled, so typical text needs only a few levels."""
    keys = symbols
    positions = np.arange(len(symbols))
    length = 1
    while len(keys):
        order = np.argsort(keys, kind="stable")
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        is_repeated = ~(is_boundary[:-1] & is_boundary[1:])
        ranks = np.cumsum(is_boundary[:-1] & is_repeated)[is_repeated]
        positions = positions[order[is_repeated]]
        rank_by_position = np.full(len(symbols) + 1, _UNIQUE_FACTOR, np.int32)
        rank_by_position[positions] = ranks
        yield FactorLevel(
            length, rank_by_position, *_find_candidate_periods(ranks, positions, length)
        )
        next_ranks = rank_by_position[positions + length]
        can_double = next_ranks != _UNIQUE_FACTOR
        keys = ranks[can_double] << _POSITION_BITS | next_ranks[can_double]
        positions = positions[can_double]
        length = 2 * length


def _extend_periodic_spans(
    levels: Sequence[FactorLevel], positions: np.ndarray, periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the maximal span with the given period at each position, using binary lifting."""
    start, stop = positions.copy(), positions.copy()
    for length, ranks, _, _ in reversed(levels):
        next_ranks = ranks[stop]
        prev_start = np.maximum(start - length, -1)
        stop += length * (
            (next_ranks != _UNIQUE_FACTOR) & (next_ranks == ranks[stop + periods])
        )
        start -= length * (
            (ranks[prev_start] != _UNIQUE_FACTOR)
            & (ranks[prev_start] == ranks[prev_start + periods])
        )
    return start, stop + periods - start


def find_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int = MIN_REPEATS
) -> np.ndarray:
    """Return a (start, length, smallest period) row for each maximal run, sorted by start and period.

    ``symbols`` must be non-negative integers. A run spans at least ``min_length`` symbols and ``min_repeats`` periods.
    """
    levels = list(dictionary(symbols.astype(np.int64)))
    runs_by_level = [np.zeros((0, 3), np.int64)]
    for level in (level for level in levels if len(level.periods)):
        starts, lengths = _extend_periodic_spans(
            levels, level.proposed_at, level.periods
        )
        is_long_enough = lengths >= np.maximum(min_length, min_repeats * level.periods)
        runs_by_level.append(
            np.column_stack([starts, lengths, level.periods])[is_long_enough]
        )
    runs = np.concatenate(runs_by_level)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    # Deduplicate by span: a multiple of a run's period extends to the same span and sorts after the smallest period.
    _, first_indices = np.unique(
        runs[:, 0] << _POSITION_BITS | runs[:, 1], return_index=True
    )
    return runs[np.sort(first_indices)]
