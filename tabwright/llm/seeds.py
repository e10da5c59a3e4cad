"""Build side of the join between benchmark items and documents. The join keys are *seeds*: short word n-grams."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np

from tabwright.llm.tiling import RollingHash, Tile, greedy_tiles

# Kana and Han characters are written without spaces, so each counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_UNKNOWN_WORD_ID = 0
# Seeds with at most this many occurrences are always probed. The value affects performance only, not results.
_RARE_SEED_THRESHOLD = 8

Item = tuple[int | None, str]


class Match(NamedTuple):
    """A matched item, the fraction of its words found in a text, and the tiles that cover those words."""

    item_id: int | None
    coverage: float
    tiles: list[Tile]


def normalize_words(text: str) -> list[str]:
    """Split text into alphanumeric words, normalizing case and Unicode form and dropping punctuation and spacing."""
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


class SeedIndex:
    """Inverted index from sorted seed hashes to their positions in the concatenated items.

    A text matches an item if tiles cover at least ``min_coverage`` of the item and at least ``min_words`` words
    (or the whole item, if it is shorter).
    """

    def __init__(
        self,
        items: Sequence[Item],
        min_match: int,
        min_coverage: float,
        min_words: int = 0,
    ):
        self._ids = [item_id for item_id, _ in items]
        self._min_match = min_match
        self._vocabulary = {}
        self._min_coverage = min_coverage
        self._min_words = min_words
        encoded_items = [self._learn(normalize_words(text)) for _, text in items]
        self._codes = np.concatenate([self._learn([]), *encoded_items])
        self._lengths = np.array(
            [len(word_ids) for word_ids in encoded_items], np.int64
        )
        self._ends = self._lengths.cumsum()
        places = np.flatnonzero(
            np.arange(len(self._codes)) + min_match
            <= np.repeat(self._ends, self._lengths)
        )
        seed_hashes = RollingHash(self._codes).windows_at(places, min_match)
        probe_indices, self._granted = self._set_aside(places, seed_hashes)
        sort_order = probe_indices[np.argsort(seed_hashes[probe_indices])]
        self._seeds = seed_hashes[sort_order]
        self._places = places[sort_order]

    def _enough(
        self, item_indices: np.ndarray | int, covered_words: np.ndarray | int
    ) -> np.ndarray:
        lengths = self._lengths[item_indices]
        return (covered_words / lengths >= self._min_coverage) & (
            covered_words >= np.minimum(lengths, self._min_words)
        )

    def _set_aside(
        self, places: np.ndarray, seed_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the seeds to probe and, per item, the most words its pruned seeds can cover.

        Each item's most frequent seeds are pruned as long as they cannot reach the match threshold on their own,
        and are then assumed to occur in every text. Boilerplate phrases therefore generate no candidates, and
        there are no false negatives.
        """
        _, inverse, counts = np.unique(
            seed_hashes, return_inverse=True, return_counts=True
        )
        frequent_indices = np.flatnonzero(counts[inverse] > _RARE_SEED_THRESHOLD)
        item_indices = self._ends.searchsorted(places[frequent_indices], "right")
        frequent_indices = frequent_indices[
            np.lexsort((-counts[inverse[frequent_indices]], item_indices))
        ]
        gaps = np.diff(places[frequent_indices], prepend=0)
        group_starts = item_indices.searchsorted(item_indices)
        added_coverage = np.where(
            (gaps > 0) & (group_starts < np.arange(len(item_indices))),
            gaps.clip(max=self._min_match),
            self._min_match,
        )
        is_pruned = ~self._enough(
            item_indices,
            added_coverage.cumsum()
            - (added_coverage.cumsum() - added_coverage)[group_starts],
        )
        pruned_coverage = np.bincount(
            item_indices[is_pruned], added_coverage[is_pruned], len(self._lengths)
        )
        return (
            np.delete(np.arange(len(seed_hashes)), frequent_indices[is_pruned]),
            pruned_coverage,
        )

    def _learn(self, words: list[str]) -> np.ndarray:
        return np.array(
            [
                self._vocabulary.setdefault(word, len(self._vocabulary) + 1)
                for word in words
            ],
            np.uint32,
        )

    def _encode(self, words: list[str]) -> np.ndarray:
        return np.fromiter(
            map(self._vocabulary.get, words, repeat(_UNKNOWN_WORD_ID)),
            np.uint32,
            len(words),
        )

    def _shared_places(self, text: RollingHash) -> np.ndarray:
        """Return the sorted positions of the indexed seeds that also occur in the text."""
        seed_hashes = np.sort(text.windows(self._min_match))
        seed_hashes = np.unique(
            seed_hashes[
                self._seeds.take(self._seeds.searchsorted(seed_hashes), mode="clip")
                == seed_hashes
            ]
        )
        match_slices = map(
            slice,
            self._seeds.searchsorted(seed_hashes),
            self._seeds.searchsorted(seed_hashes, "right"),
        )
        return np.sort(
            np.concatenate(
                [
                    self._places[:0],
                    *(self._places[match_slice] for match_slice in match_slices),
                ]
            )
        )

    def _candidates(self, text: RollingHash) -> np.ndarray:
        """Return the items whose seed coverage meets the threshold. Tiles consist of seeds, so cannot cover more."""
        places = self._shared_places(text) if len(self._seeds) else self._places
        if not len(places):
            return places
        item_indices, group_starts = np.unique(
            self._ends.searchsorted(places, "right"), return_index=True
        )
        seed_coverage = np.add.reduceat(
            np.diff(places, append=len(self._codes)).clip(max=self._min_match),
            group_starts,
        )
        return item_indices[
            self._enough(item_indices, seed_coverage + self._granted[item_indices])
        ]

    def matches(self, words: list[str]) -> Iterator[Match]:
        """Yield each item that the text matches. ``words`` is the output of :func:`normalize_words`."""
        text_hash = RollingHash(self._encode(words))
        for item_index in self._candidates(text_hash):
            length = int(self._lengths[item_index])
            end = self._ends[item_index]
            tiles = greedy_tiles(
                RollingHash(self._codes[end - length : end]), text_hash, self._min_match
            )
            covered_words = sum(tile.length for tile in tiles)
            if self._enough(item_index, covered_words):
                yield Match(self._ids[item_index], covered_words / length, tiles)


def build_seed_indexes(
    items: Sequence[Item], min_match: int, min_item_words: int, *thresholds: float
) -> list[SeedIndex]:
    """Build one index for items of at least ``min_match`` words, and one per length for shorter (exact-match) items."""
    items_by_seed_length = defaultdict(list)
    for item in items:
        if (length := len(normalize_words(item[1]))) >= min_item_words:
            items_by_seed_length[min(length, min_match)].append(item)
    return [
        SeedIndex(group, length, *thresholds)
        for length, group in items_by_seed_length.items()
    ]
