"""A minimal perfect hash function using about three bits per key (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array. A key with no collision sets its bit, and colliding keys move to the next, smaller
level. A key's slot is the number of set bits before its own, so ``n`` keys map to slots 0 to ``n - 1``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NO_SLOT = -1
_BITS_PER_KEY = 2
# The odd number nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_to_bit_index(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64) * _MULTIPLIER
    for word in (*keys.T, np.uint64(level)):
        hashes = (hashes ^ word) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return (hashes % np.uint64(num_bits)).astype(np.intp)


class PerfectHash(NamedTuple):
    """A minimal perfect hash stored as one packed bit array per level. Keys are rows of unsigned 64-bit words."""

    levels: Sequence[bytes]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            num_bits = 64 * (len(keys) * _BITS_PER_KEY // 64 + 1)
            bit_indices = _hash_to_bit_index(keys, len(levels), num_bits)
            has_single_key = np.bincount(bit_indices, minlength=num_bits) == 1
            if not has_single_key.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
            levels.append(np.packbits(has_single_key).tobytes())
            keys = keys[~has_single_key[bit_indices]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get :data:`NO_SLOT` or another key's slot, so callers must verify."""
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        slot_offset = 0
        for level, packed_bits in enumerate(self.levels):
            bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8)).astype(bool)
            bit_indices = _hash_to_bit_index(keys[pending], level, len(bits))
            ranks = np.cumsum(bits)
            is_resolved = bits[bit_indices]
            slots[pending[is_resolved]] = (
                slot_offset + ranks[bit_indices[is_resolved]] - 1
            )
            pending = pending[~is_resolved]
            slot_offset = slot_offset + ranks[-1]
        return slots
