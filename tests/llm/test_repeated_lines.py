"""Dropped lines against a count over whole small tables."""
import random

import numpy as np
import pytest

from tillroll.llm import repeated_lines


def expected(rows):
    """Per row: lines, dropped lines and the rest, from one dictionary of all keys."""
    def key(line):
        stripped = line.strip(" \t\n\r\x0b\x0c")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in stripped)

    holders = {}
    for i, (doc_id, text) in enumerate(rows):
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            ids = holders[key(line)]
            last = max((i for i in ids if i is not None), default=None)
            if len(key(line)) < 20 or len(ids) < 3 or doc_id == last:
                kept.append(line)
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_filters_miss_no_repeat_and_suspect_few_others():
    draw = np.random.default_rng(3)
    hashes = draw.integers(-1 << 63, (1 << 63) - 1, repeated_lines.SLICE_KEYS)
    filters = repeated_lines.SeenTwice()
    filters.add(hashes)
    filters.add(hashes[:1000])
    filters.add(np.repeat(hashes[1000:1100], 2))
    assert filters.suspects(hashes[:1100]).all()
    assert filters.suspects(hashes[1100:]).mean() < 0.01


@pytest.mark.parametrize("keys, partitions, frequent", [(repeated_lines.SLICE_KEYS, 3, 10_000), (7, 5, 20)])
def test_lines_match_a_full_count(spark, monkeypatch, keys, partitions, frequent):
    monkeypatch.setattr(repeated_lines, "SLICE_KEYS", keys)
    monkeypatch.setattr(repeated_lines, "FREQUENT_KEYS", frequent)
    draw = random.Random(keys)
    pool = ["Read our Terms of Use before you go", "  read our terms of use before you go\t", "exactly 20 characters",
            "exactly 20 character", "only nineteen chars", "ÄÖÜ are letters of their own", "äöü are letters of their own",
            "日本語の行は二十文字以上あるので数えられます。", "日本語の短い行", "", " ", "x"]
    pool += [f"line number {i} of a larger pool" for i in range(40)]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randrange(1, 9)))) for i in range(60)]
    rows += [(100, None), (101, ""), (None, pool[0]), (None, pool[0] + "\n" + pool[5]), (5, rows[5][1]), (5, "other\n" + pool[0]),
             (102, "\n".join(pool) * 300)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS hash", "'x' AS kept").repartition(partitions)
    found = repeated_lines.drop_repeated_lines(docs)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows), key=str)


def test_rows_without_ids_and_without_rows(spark):
    line = "the same line in three rows without an id"
    docs = spark.createDataFrame([(None, line)] * 3, "doc_id long, text string")
    assert [row.n_dropped for row in repeated_lines.drop_repeated_lines(docs).collect()] == [0, 0, 0]
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0
