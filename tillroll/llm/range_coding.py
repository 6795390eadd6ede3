"""Interleaved range asymmetric numeral systems over a static table of frequencies.

A block holds ids dealt row by row to a number of lanes. Each lane is a coder
with its own state; all lanes share one frequency table and one stream of
32-bit words, so that numpy advances them together. Ids are encoded from last
to first and decoded from first to last. At every few rows the block notes the
lanes' states and the place in the stream: decoding can start at each of these
checkpoints on its own. A checksum guards the ids of a block.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Frequencies of a table add up to two to this power.
PRECISION = 20
#: States stay at or above this bound; below it, a decoder takes the next word.
LOWEST = np.uint64(1 << 31)
LANES = 1024
#: Rows of lanes between two checkpoints.
CHECKPOINT_ROWS = 256

_BITS, _WORD = np.uint64(PRECISION), np.uint64(32)
_SLOTS = np.uint64((1 << PRECISION) - 1)
_LOW = np.uint64(0xFFFFFFFF)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to ``2**PRECISION``, at least 1 for each id that occurs."""
    total, whole = int(counts.sum()), 1 << PRECISION
    if total == 0:
        return np.zeros(len(counts), dtype=np.uint32)
    if np.count_nonzero(counts) > whole:
        raise ValueError(f"more than {whole} distinct ids")
    scaled = np.maximum(counts * (whole / total), counts > 0).astype(np.int64)
    excess = int(scaled.sum()) - whole
    if excess < 0:
        scaled[scaled.argmax()] -= excess
    while excess > 0:  # taken from the frequent ids, in proportion to what they have over 1
        spare = scaled - (scaled > 0)
        taken = np.minimum(spare, -(-spare * excess // int(spare.sum())))
        over = np.cumsum(taken) - excess
        taken -= np.clip(over, 0, taken)
        scaled -= taken
        excess -= int(taken.sum())
    return scaled.astype(np.uint32)


@dataclass
class Table:
    """Frequencies by id and what follows from them."""

    frequency: np.ndarray

    def __post_init__(self):
        self.width = self.frequency.astype(np.uint64)
        self.start = np.cumsum(self.width) - self.width
        self.id_of_slot = np.repeat(np.arange(len(self.width), dtype=np.uint32), self.frequency)


def encode(ids: np.ndarray, table: Table, lanes: int = LANES) -> dict:
    """A block for at least one id."""
    lanes = max(1, min(lanes, len(ids) // 64))
    rows = -(-len(ids) // lanes)
    states = np.full(lanes, LOWEST, dtype=np.uint64)
    words, checkpoints, written = [], [], 0
    for row in reversed(range(rows)):
        symbols = ids[row * lanes:(row + 1) * lanes]
        active = states[:len(symbols)]
        width = table.width[symbols]
        full = active >= (width << np.uint64(63 - PRECISION))
        if full.any():
            words.append((active[full] & _LOW).astype(np.uint32))
            written += len(words[-1])
            active[full] >>= _WORD
        quotient = active // width
        active[:] = (quotient << _BITS) + (active - quotient * width) + table.start[symbols]
        if row % CHECKPOINT_ROWS == 0:
            checkpoints.append((written, states.copy()))
    checkpoints.reverse()
    return {"n_ids": len(ids), "lanes": lanes, "words": np.concatenate(words[::-1] or [np.zeros(0, np.uint32)]).tobytes(),
            "places": [written - before for before, _ in checkpoints],
            "states": np.concatenate([state for _, state in checkpoints]).tobytes(),
            "checksum": zlib.crc32(ids.astype("<u4").tobytes())}


def decode_from(block: dict, table: Table, checkpoint: int) -> np.ndarray:
    """The ids from one checkpoint to the next."""
    lanes, first = block["lanes"], checkpoint * CHECKPOINT_ROWS
    words = np.frombuffer(block["words"], dtype=np.uint32)
    states = np.frombuffer(block["states"], dtype=np.uint64)[checkpoint * lanes:(checkpoint + 1) * lanes].copy()
    place, out = block["places"][checkpoint], []
    for row in range(first, min(first + CHECKPOINT_ROWS, -(-block["n_ids"] // lanes))):
        active = states[:block["n_ids"] - row * lanes]
        slots = active & _SLOTS
        symbols = table.id_of_slot[slots]
        active[:] = table.width[symbols] * (active >> _BITS) + slots - table.start[symbols]
        low = np.flatnonzero(active < LOWEST)
        if len(low):
            active[low] = (active[low] << _WORD) | words[place:place + len(low)]
            place += len(low)
        out.append(symbols)
    return np.concatenate(out)


def decode(block: dict, table: Table) -> np.ndarray:
    """All ids of a block, checked against its checksum."""
    ids = np.concatenate([decode_from(block, table, i) for i in range(len(block["places"]))])
    if zlib.crc32(ids.astype("<u4").tobytes()) != block["checksum"]:
        raise ValueError("a block of ids doesn't match its checksum")
    return ids
