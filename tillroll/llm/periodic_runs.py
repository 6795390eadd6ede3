"""Finding stretches of text that repeat themselves, and cutting them to one round.

A run is a stretch of consecutive words in which words ``period`` apart are
equal. It holds its smallest period at least twice, has at least
``least_length`` words and can't be extended on either side. Looping model
output, stuck scrapers and copied table rows look like this.

The suffixes of a text that share their first words form a class. Going from
long to short common prefixes, classes unite, smaller into larger, each as an
ordered set of positions. Two positions that become neighbours at a distance
within their common prefix are the start of a run: a neighbour further left
would mean a smaller period. Only words covered by a repeated stretch of
half the least length can be part of a run, so only these are sorted.

Words are separated by spaces and the control characters from tab to carriage
return. Null and empty texts have no words and no runs. Rows are judged one by
one, so repeated rows have equal results. Of overlapping runs, each drops its
words after its own first round.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_texts, sha256_hex
from tillroll.llm.rolling import Stretches, mix

_BLANKS_TO_SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))


def repeated_stretches(codes: np.ndarray, size: int) -> np.ndarray:
    """Places of the words that lie in a stretch of ``size`` words found twice or more."""
    count = len(codes) - size + 1
    if count < 2:
        return np.zeros(0, dtype=np.int64)
    stretch = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        stretch = mix(stretch + codes[i:i + count])
    order = np.argsort(stretch)
    same = stretch[order[1:]] == stretch[order[:-1]]
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    change[starts] += 1
    change[starts + size] -= 1
    return np.flatnonzero(np.cumsum(change[:-1]) > 0)


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many symbols each shares with the one before. The last symbol is unique."""
    ranks, width = [np.unique(symbols, return_inverse=True)[1]], 1
    while ranks[-1].max() < len(symbols) - 1:
        behind = np.zeros_like(ranks[-1])
        behind[:-width] = ranks[-1][width:]
        ranks.append(np.unique(ranks[-1] * len(symbols) + behind, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1])
    common = np.zeros(len(order), dtype=np.int64)
    for rank in reversed(ranks):
        equal = rank[order[1:] + common[1:]] == rank[order[:-1] + common[1:]]
        common[1:] += equal * width
        width //= 2
    return order, common


def new_neighbours(order: np.ndarray, common: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Positions that become neighbours while classes unite, at a distance within their common prefix.

    Each comes with the next position and the length of the prefix, ``least`` or more.
    """
    edges = np.flatnonzero(common >= least)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    left, right = order[edges - 1].tolist(), order[edges].tolist()
    class_of = {position: [position] for position in {*left, *right}}
    found = []
    for level, united in groupby(zip(common[edges].tolist(), left, right), key=lambda edge: edge[0]):
        moved: dict[int, int] = {}  # position: which class of this level it came from
        for number, (_, a, b) in enumerate(united):
            small, large = class_of[a], class_of[b]
            if len(small) > len(large):
                small, large = large, small
            for position in small:
                moved.setdefault(position, number)
                class_of[position] = large
                insort(large, position)
        for position, source in moved.items():
            members = class_of[position]
            at = bisect_left(members, position)
            if at and position - members[at - 1] <= level and moved.get(members[at - 1]) != source:
                found.append((members[at - 1], position, level))
            if at + 1 < len(members) and members[at + 1] - position <= level and members[at + 1] not in moved:
                found.append((position, members[at + 1], level))
    return found


def find_runs(codes: np.ndarray, least_length: int) -> np.ndarray:
    """Start, length and period of each run in a sequence of word codes, by start and period."""
    least = -(-least_length // 2)
    places = repeated_stretches(codes, least)
    if not len(places):
        return np.zeros((0, 3), dtype=np.int64)
    # A symbol that occurs nowhere else stands behind each stretch of neighbouring places.
    ends = np.append(np.diff(places) > 1, True)
    at = np.arange(len(places)) + np.cumsum(ends) - ends
    words = np.unique(codes[places], return_inverse=True)[1]
    symbols = np.arange(len(places) + int(ends.sum())) + len(places)
    symbols[at] = words
    place_of = np.zeros(len(symbols), dtype=np.int64)
    place_of[at] = places
    found = np.array(new_neighbours(*sorted_suffixes(symbols), least), dtype=np.int64).reshape(-1, 3)
    first, second, shared = found.T
    whole = (first == 0) | (symbols[first - 1] != symbols[second - 1])  # else the run begins further left
    runs = np.stack([place_of[first], second - first + shared, second - first], axis=1)[whole]
    runs = runs[runs[:, 1] >= least_length]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(texts: list[bytes | None], least_length: int) -> tuple[list[list[dict]], list[bytes]]:
    """Each text's runs, and its words without the repeats, joined by single spaces."""
    joined = (b" ".join(text or b"" for text in texts) + b" ").translate(_BLANKS_TO_SPACES)
    data = np.frombuffer(joined, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(data == 32, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(text or b"") + 1 for text in texts]))
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    codes = mix(Stretches(data).hash(starts, ends) + text_of.astype(np.uint64))  # a text's words are equal to its own only
    runs = find_runs(codes, least_length)

    change = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) <= 0
    byte_change = np.zeros(len(data) + 1, dtype=np.int8)
    byte_change[starts[kept]] = 1
    byte_change[ends[kept] + 1] -= 1  # with the space behind the word
    shown = np.cumsum(byte_change[:-1], dtype=np.int8) > 0
    rest = data[shown].tobytes()
    sizes = np.concatenate([[0], np.cumsum((ends - starts + 1) * kept)])[bounds].tolist()
    collapsed = [rest[first:max(first, last - 1)] for first, last in zip(sizes, sizes[1:])]

    found: list[list[dict]] = [[] for _ in texts]
    for start, length, period in runs.tolist():
        text = text_of[start]
        found[text].append({"start": start - int(bounds[text]), "length": length, "period": period})
    return found, collapsed


def find_periodic_runs(docs: DataFrame, least_length: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its ``runs`` (start, length and period in words) and ``collapsed``, its text with one round of each."""
    found = map_texts(docs, lambda texts: collapse_runs(texts, least_length),
                      "runs array<struct<start: long, length: long, period: long>>, collapsed binary", id_column, text_column)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, the first one counts, then the one with the smallest
    period. ``exponent_milli`` says how often the run holds its period, in
    thousandths, rounded down.
    """
    longest = F.array_min(F.transform("runs", lambda run: F.struct(-run.length, run.start, run.period, run.length)))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    summary = found.withColumn("longest", longest)
    start, period, length = (F.col("longest").getField(name) for name in ("start", "period", "length"))
    return summary.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha256_hex(F.array_join(lines, "")).alias("runs_sha256"), sha256_hex("collapsed").alias("collapsed_sha256"))
