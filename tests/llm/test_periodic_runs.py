"""Runs of repeated words against a search for every start and period."""
import hashlib
import random

import pytest

from tillroll.llm import periodic_runs


def search(words, least_length):
    """All maximal runs with their smallest period, from trying each period at each place."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= 2 * period:
                runs.setdefault((start, end - start), period)  # a larger period is a multiple of the first
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in runs.items() if length >= least_length)


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def looping(draw, size, letters):
    """Made-up words with loops of all kinds, some of them nested or cut off."""
    words = draw.choices(letters, k=size)
    for _ in range(draw.randrange(4)):
        at, period = draw.randrange(size), draw.randrange(1, 9)
        unit = (words[at:at + period] or ["z"]) * draw.randrange(2, 6)
        words[at:at + draw.randrange(len(unit))] = unit[:draw.randrange(len(unit)) + 1]
    return words


@pytest.mark.parametrize("least_length", [4, 5, 12])
def test_runs_match_a_search_for_every_period(least_length):
    draw = random.Random(least_length)
    texts = [looping(draw, draw.randrange(1, 70), "ab" if i % 3 else "abcdefgh") for i in range(400)]
    texts += [[], ["x"] * 300, ["x", "y"] * 40 + ["x"], list("aabaabaab" * 7)]
    found, rest = periodic_runs.collapse_runs([" ".join(words).encode() for words in texts], least_length)
    for words, runs, text in zip(texts, found, rest):
        expected = search(words, least_length)
        assert [tuple(run.values()) for run in runs] == expected, words
        assert text.decode() == collapsed(words, expected)


def test_summaries_of_odd_rows(spark):
    loop = "one two  three\n" * 5 + "end"
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, loop), (4, loop), (None, loop), (5, "a  b\tc"), (6, "word " * 30000), (7, "ä ö " * 6 + "b b b " * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS collapsed")
    result = periodic_runs.summarize_runs(periodic_runs.find_periodic_runs(docs)).collect()

    def expected(doc_id, text):
        words = (text or "").split()
        runs = [(0, 30000, 1)] if doc_id == 6 else search(words, 12)
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        digests = ("".join(f"{a},{b},{c}\n" for a, b, c in runs), collapsed(words, runs))
        return (doc_id, len(runs), start, length, period, length and 1000 * length // period,
                *(hashlib.sha256(text.encode()).hexdigest() for text in digests))

    assert sorted(map(tuple, result), key=str) == sorted((expected(*row) for row in rows), key=str)
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0
