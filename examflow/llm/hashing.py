"""Hashes of many parts of one text at once, with numpy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next text."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.ones(1 << max(12, count.bit_length()), np.uint64)
        np.multiply.accumulate(np.full(len(known) - 1, base, np.uint64), out=known[1:])
        _POWERS[base] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class PartHashes:
    """64-bit hashes of any parts of a byte string, or of a sequence of 64-bit hashes.

    Equal parts have equal hashes wherever they stand.  Hashing a part takes the
    same time whatever its length.
    """

    def __init__(self, data: bytes | np.ndarray) -> None:
        self.codes = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        values = _BYTE_VALUES[self.codes] if self.codes.dtype == np.uint8 else self.codes
        self.sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(self.codes)), out=self.sums[1:])

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers(_INVERSE, len(self.sums))[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all parts of that length, by start."""
        if len(self.codes) < length:
            return np.zeros(0, np.uint64)
        count = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:count]) * _powers(_INVERSE, count))
