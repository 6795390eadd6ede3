"""SetSketch registers: exponentially spaced, truncated minima.

Register i keeps the smallest of the i-th random ranks of a set's elements, on
a logarithmic scale to the base ``BASE``: a larger value stands for a smaller
minimum. The sketch of a union is the larger of both values, register by
register. Two sets agree in a register about as often as their similarity
says, so equal stretches of registers (bands) find similar sets.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 128
#: Spacing of the scale, its rate, and the highest value of a 16-bit register.
BASE, RATE, HIGHEST = 1.001, 20.0, (1 << 16) - 2

_random = np.random.Generator(np.random.PCG64(7))
_FACTORS = (_random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)[:, None]
#: Elements ranked at a time, to bound memory.
_CHUNK = 1 << 14


def registers(elements: np.ndarray) -> np.ndarray:
    """The sketch of a set of 64-bit hashes; all zeros for the empty set."""
    if not len(elements):
        return np.zeros(REGISTERS, dtype=np.uint16)
    short = (elements >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    for first in range(0, len(short), _CHUNK):
        np.minimum(least, (_FACTORS * short[first:first + _CHUNK] + _SHIFTS).min(axis=1), out=least)
    minimum = -np.log1p(-(least + 0.5) / 2.0**32) / RATE  # as drawn from an exponential distribution
    return np.clip(np.floor(1 - np.log(minimum) / np.log(BASE)), 0, HIGHEST).astype(np.uint16)


def likely(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, least: float) -> np.ndarray:
    """Whether the likeliest similarity of each pair of sketches is ``least`` or more.

    Given the sets' sizes, a similarity fixes how often the left register, the
    right one or neither is larger. The likelihood of the three counts has one
    peak, so its slope at ``least`` tells on which side the peak lies.
    """
    left_more, right_more = (left > right).sum(axis=-1), (left < right).sum(axis=-1)
    equal = left.shape[-1] - left_more - right_more
    u = n_left / (n_left + n_right)
    v = 1 - u
    possible = np.minimum(u, v) > least * np.maximum(u, v)
    with np.errstate(divide="ignore", invalid="ignore"):
        slope = equal / least - left_more * v / (u - v * least) - right_more * u / (v - u * least)
    return possible & (slope >= 0)
