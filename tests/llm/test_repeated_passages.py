"""Removed passages against a search for every string of the length."""
import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import repeated_passages
from tillroll.llm.suffix_columns import repeated_windows

LENGTH = repeated_passages.LENGTH


def test_shared_windows_of_aligned_texts():
    draw = np.random.default_rng(4)
    texts, groups = draw.integers(0, 2, (60, 12)).astype(np.uint8), np.sort(draw.integers(0, 7, 60))
    known = np.ones(texts.shape, dtype=bool)
    known[:20, :3] = known[40:, 10:] = False
    found = repeated_windows(texts, known, groups, 4)
    for i in range(60):
        for c in range(9):
            others = [j for j in range(60) if j != i and groups[j] == groups[i] and known[j, c:c + 4].all()]
            assert found[i, c] == (known[i, c:c + 4].all() and any((texts[i, c:c + 4] == texts[j, c:c + 4]).all() for j in others))


def search(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 1, dtype=np.int8)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = 1
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield len(text), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("contexts, length", [(1, LENGTH), (3, LENGTH), (4096, LENGTH), (4096, 200), (3, 60)])
def test_report_matches_a_search_for_every_string(spark, monkeypatch, contexts, length):
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", 1500)
    monkeypatch.setattr(repeated_passages, "CONTEXTS", contexts)
    draw = random.Random(8)

    def prose(size):
        return "".join(draw.choice("abcdé \n") for _ in range(size))

    shared = [prose(size) for size in (50, 60, 199, 200, 300, 380, 399, 400, 405, 700, 1500)]
    texts = [None, "", "x", prose(399), "ab" * 700, "q" * 400, "q" * 401, prose(5000)]
    for passage in shared:
        for _ in range(4):
            edited = list(passage)
            if draw.random() < 0.4:
                edited[draw.randrange(len(edited))] = "#"
            texts.append(prose(draw.choice([0, 3, 700])) + "".join(edited) + prose(draw.choice([0, 5, 900])))
    texts += [texts[7][:2500] + texts[7][2400:], texts[-1], texts[-1]]
    docs = spark.createDataFrame([(i, text, "a") for i, text in enumerate(texts)], "doc_id long, text string, found string").repartition(3)
    report = {row.doc_id: tuple(row)[1:] for row in repeated_passages.repeat_report(docs, length).collect()}
    expected = list(search([(text or "").encode() for text in texts], length))
    assert [report[i] for i in range(len(texts))] == expected
    cleaned = {row.doc_id: row for row in repeated_passages.remove_repeats(docs, length).collect()}
    assert set(cleaned) == {i for i, (size, removed, *_) in enumerate(expected) if removed < size or not size}
    assert all(cleaned[i].text == texts[i] for i in cleaned if not expected[i][1])
    assert cleaned[2].found == "a"


def test_odd_rows(spark):
    long = "word " * 100
    docs = spark.createDataFrame([(1, long), (1, long), (None, long), (None, None)], "doc_id long, text string")
    assert sorted(row.n_removed for row in repeated_passages.repeat_report(docs).collect()) == [0, 500, 500, 500]
    assert repeated_passages.repeat_report(docs.limit(0)).count() == 0
