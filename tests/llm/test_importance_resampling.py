"""Weights, scores and ranks against plain Python over whole small tables."""
import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tillroll.llm import importance_resampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(f.encode()) % 10000 for f in words + [" ".join(pair) for pair in zip(words, words[1:])]]


def expected(rows, target, percent, least_words):
    source, wanted = Counter(), Counter()
    for _, text in rows:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    S, T = source.total() + 10000, wanted.total() + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * S / ((source[b] + 1) * T))) for b in range(10000)]
    scored = []
    for doc_id, text in rows:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(found), weight, score, n_words))
    order = sorted((-row[3], row[0]) for row in scored if row[4] >= least_words and row[3] is not None)
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(order[:percent * len(order) // 100])}
    return sorted(((*row[:4], rank.get(row[0])) for row in scored), key=str)


def test_ranks_match_plain_python(spark):
    draw = random.Random(5)
    letters = ["alpha", "Beta", "gamma2", "δέλτα", "ÉTÉ", "the", "of", "日本", "x"]
    rows = [(i, "".join(draw.choice(letters) + draw.choice([" ", "-", ", ", "\n", "\x00"]) for _ in range(draw.randrange(60)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "..."), (403, "one"), (None, "alpha " * 30), (404, "the of " * 40000), (405, "  lead"), (406, "trail  ")]
    target = ["alpha beta " * 20, None, "gamma2 of the beta"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS rank", "2 AS score").repartition(5)
    wanted = spark.createDataFrame([(text, 3) for text in target], "text string, doc_id int")
    for percent, least_words in ((25, 20), (100, 0), (0, 20)):
        result = importance_resampling.resample(docs, wanted, percent, least_words)
        assert sorted(map(tuple, result.collect()), key=str) == expected(rows, target, percent, least_words)


def test_equal_scores_rank_by_id_and_empty_tables_pass(spark, monkeypatch):
    flat = lambda weighed, seed: weighed.selectExpr("*", "weight AS score")
    monkeypatch.setattr(importance_resampling, "with_noise", flat)
    docs = spark.createDataFrame([(i, "same words here") for i in range(40)], "doc_id long, text string")
    ranks = {row.doc_id: row.rank for row in importance_resampling.resample(docs, docs, 30, 3).collect()}
    assert ranks == {i: i + 1 if i < 12 else None for i in range(40)}
    assert importance_resampling.resample(docs.limit(0), docs).count() == 0
    assert importance_resampling.resample(docs, docs.limit(0)).count() == 40
