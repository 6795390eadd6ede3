"""Sets of word shingles, as sorted arrays of 64-bit hashes.

ASCII capitals count as small letters; words are separated by spaces and the
control characters from tab to carriage return. A text with fewer words than a
shingle is one shingle; a null text or one without words has none.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.rolling import Stretches, mix

_LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """The distinct shingles of ``words`` words of each text, in ascending order."""
    data = np.frombuffer((b" ".join(text or b"" for text in texts) + b" ").translate(_LOWER), dtype=np.uint8)
    blank = data == 32
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = Stretches(data).hash(starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(text or b"") + 1 for text in texts]))
    count = max(len(hashes) - words + 1, 0)
    joined = np.zeros(count, dtype=np.uint64)
    for i in range(words):
        joined = mix(joined + hashes[i:i + count])
    sets = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= words:
            sets.append(np.unique(joined[first:last - words + 1]))
        else:
            whole = np.zeros(min(last - first, 1), dtype=np.uint64)
            for word in hashes[first:last]:
                whole = mix(whole + word)
            sets.append(whole)
    return sets
