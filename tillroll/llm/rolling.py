"""Hashes of any stretches of a byte string, from one pass over it.

The hash of a stretch is a polynomial in its bytes modulo 2**64, each byte
first replaced by a fixed random number. Running sums over the whole string
give it for all stretches at once, the same wherever the stretch lies.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 5
_VALUES = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(count: int, base: int) -> np.ndarray:
    """1, base, base**2 and so on, wrapping at 2**64."""
    powers = np.ones(count, dtype=np.uint64)
    filled = 1
    while filled < count:
        more = min(filled, count - filled)
        powers[filled:filled + more] = powers[:more] * np.uint64(pow(base, filled, 1 << 64))
        filled += more
    return powers


def _table(count: int, base: int) -> np.ndarray:
    """Powers for at least ``count``; the lengths asked for are few, so tables are found again."""
    return _powers(1 << max(21, int(count).bit_length()), base)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Stretches:
    def __init__(self, data: np.ndarray):
        """``data`` holds bytes as unsigned 8-bit integers."""
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * _table(len(data), _BASE)[:len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each stretch from a start up to its end; stretches of different lengths are told apart."""
        back = _table(len(self.sums), pow(_BASE, -1, 1 << 64))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
