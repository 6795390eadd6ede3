"""Sorting the suffixes of many short texts column by column.

The texts are aligned and as long as each other. Going from the last column to
the first, every round puts one more symbol in front of each text's suffix: a
stable sort by that symbol turns the order of the suffixes from one column on
into the order from this column on, as in building the Burrows-Wheeler
transform of a collection. The common prefixes of neighbours follow along: one
more than the least common prefix between the two in the order before, or none
where the new symbols differ. Texts of different groups are never neighbours.
"""

from __future__ import annotations

import numpy as np


def repeated_windows(texts: np.ndarray, known: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """For each text and column, whether the ``length`` symbols from there on are also in another text of its group.

    ``texts`` has a row per text, ``known`` says which of its symbols exist
    (others match nothing), and ``groups`` is ascending.
    """
    count, columns = texts.shape
    order, common = np.arange(count), np.zeros(count, dtype=np.int64)
    border = np.append(np.diff(groups, prepend=groups[:1] - 1) != 0, True)
    base = np.cumsum(border[:-1]) * 512
    found = np.zeros((count, columns), dtype=bool)
    for column in reversed(range(columns)):
        symbols = np.where(known[order, column], texts[order, column].astype(np.int64), 256)
        by_symbol = np.argsort(base + symbols, kind="stable")
        ranked = symbols[by_symbol]
        same = np.flatnonzero((ranked[1:] == ranked[:-1]) & (ranked[1:] < 256) & ~border[1:-1]) + 1
        new = np.zeros(count, dtype=np.int64)
        if len(same):
            between = np.stack([by_symbol[same - 1] + 1, by_symbol[same] + 1], axis=1).ravel()
            new[same] = np.minimum.reduceat(np.append(common, 0), between)[::2] + 1
        order, common = order[by_symbol], new
        found[order, column] = np.maximum(common, np.append(common[1:], 0)) >= length
    return found
