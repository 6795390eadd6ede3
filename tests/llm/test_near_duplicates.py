"""Near-duplicate groups against all pairs of small tables."""
import random
import re

import numpy as np
import pytest

from tillroll.llm import near_duplicates, set_sketch


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def all_pairs(rows, size):
    sets = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    group = {doc_id: doc_id for doc_id, _ in rows}
    for _ in rows:
        for i, (a, left) in enumerate(sets):
            for b, right in sets[i + 1:]:
                if left and right and 100 * len(left & right) >= 80 * len(left | right):
                    group[a] = group[b] = min(group[a], group[b])
    return {doc_id: (len(elements), group[doc_id]) for doc_id, elements in sets}


def test_likelihood_finds_the_true_similarity():
    draw = np.random.default_rng(2)
    pool = draw.integers(0, 1 << 64, 3000, dtype=np.uint64)
    for common, own in ((800, 100), (500, 500)):
        left, right = pool[:common + own], np.concatenate([pool[:common], pool[2000:2000 + own]])
        true = common / (common + 2 * own)
        sketches = [set_sketch.registers(elements)[None] for elements in (left, right)]
        sizes = np.array([common + own]), np.array([common + own])
        assert set_sketch.likely(*sketches, *sizes, true - 0.16)[0]
        assert not set_sketch.likely(*sketches, *sizes, true + 0.16)[0]
        union = set_sketch.registers(np.union1d(left, right))
        assert (union == np.maximum(*sketches)[0]).all()


@pytest.mark.parametrize("size, block", [(2, 2048), (5, 3)])
def test_groups_match_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw = random.Random(size)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(9000, None), (9001, ""), (9002, " \n"), (9003, "one"), (9004, "One"), (9005, "one two"), (9006, "one\ttwo ")]
    for group in range(12):
        base = draw.choices(vocabulary, k=draw.choice([30, 60, 120]))
        for copy in range(draw.choice([1, 2, 12])):
            text = list(base)
            for _ in range(draw.randrange(6)):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
            rows.append((100 * group + copy, " ".join(text)))
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS kept", "'x' AS component")
    found = {row.doc_id: row for row in near_duplicates.near_duplicates(docs, words=size).collect()}
    assert {k: (row.n_shingles, row.component_id) for k, row in found.items()} == all_pairs(rows, size)
    assert all(row.kept == (row.doc_id == row.component_id) for row in found.values())


def test_odd_rows(spark):
    text = "the same few words again and again in every copy"
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (3, text + "\n"), (None, None)], "doc_id int, text string")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0, row.kept) for row in rows) == [
        (0, 0, False), (0, 3, False), (3, 3, True), (4, 3, False), (4, 3, False)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
