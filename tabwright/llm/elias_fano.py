"""Elias-Fano encoding of sorted offsets, with random access (Elias, 1974; Vigna, 2013).

Each value takes about 2 + log2(last / count) bits. The low bits are packed contiguously, and the high part plus the
value's rank gives the position of a set bit in a bit vector. The position of every 128th set bit is sampled, so a
select query scans only a short range.

The binary layout is a header (count, low-bit width), the sampled positions as 32-bit integers, the low bits and the
bit vector, all little-endian.
"""

from __future__ import annotations

import struct

import numpy as np

ONES_PER_SAMPLE = 128
_HEADER_FORMAT = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")[
        start % 8 :
    ][: stop - start]


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of non-negative integers."""
    values = np.asarray(values, np.int64)
    if not len(values) or (np.diff(values, prepend=0) < 0).any():
        raise ValueError("expected one or more ascending offsets")
    low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    bit_positions = (values >> low_width) + np.arange(len(values))
    high_bits = np.zeros(bit_positions[-1] + 1, bool)
    high_bits[bit_positions] = True
    low_bits = values[:, None] >> np.arange(low_width) & 1
    samples = bit_positions[::ONES_PER_SAMPLE].astype("<u4")
    return (
        struct.pack(_HEADER_FORMAT, len(values), low_width)
        + samples.tobytes()
        + _pack_bits(low_bits)
        + _pack_bits(high_bits)
    )


class EliasFano:
    """Random-access reader for the bytes produced by :func:`encode`."""

    def __init__(self, encoded: bytes):
        self._count, self._width = struct.unpack_from(_HEADER_FORMAT, encoded)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // ONES_PER_SAMPLE), _HEADER_BYTES
        )
        payload = np.frombuffer(
            encoded, np.uint8, offset=_HEADER_BYTES + self._samples.nbytes
        )
        self._low, self._high = np.split(
            payload, [(self._count * self._width + 7) // 8]
        )

    def __len__(self) -> int:
        return self._count

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values with ranks in ``[start, stop)``. The cost depends only on the length of the range."""
        if not 0 <= start < stop <= self._count:
            raise IndexError(f"ranks {start} to {stop} of {self._count}")
        (start_sample, offset), stop_sample = divmod(start, ONES_PER_SAMPLE), -(
            -stop // ONES_PER_SAMPLE
        )
        start_bit = int(self._samples[start_sample])
        stop_bit = (
            int(self._samples[stop_sample])
            if stop_sample < len(self._samples)
            else 8 * len(self._high)
        )
        bit_positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self._high, start_bit, stop_bit))[
                offset : offset + stop - start
            ]
        )
        low_bits = _unpack_bits(
            self._low, start * self._width, stop * self._width
        ).reshape(stop - start, self._width)
        return (bit_positions - np.arange(start, stop)) << self._width | low_bits @ (
            1 << np.arange(self._width)
        )
