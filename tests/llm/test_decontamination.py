"""Benchmark passages against a plain search, with phrases placed by the test."""
import random
import re

import numpy as np

from tillroll.llm import decontamination
from tillroll.llm.fm_index import FMIndex, suffix_array


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        parts = words(item)
        for i in range(max(1, len(parts) - 12) if parts else 0):
            phrase = parts[i:i + 13]
            for at in range(len(own) - len(phrase) + 1):
                if own[at:at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.update([str(item_id)] if item_id is not None else [])
    return len(own), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(3)
    for size in (1, 2, 50, 700):
        text = draw.integers(1, 4, size)
        assert [text[i:].tolist() for i in suffix_array(text)] == sorted(text[i:].tolist() for i in range(size))
        index = FMIndex(text)
        for length in (1, 3):
            phrases = draw.integers(1, 6, (40, length))
            for phrase, low, high in zip(phrases, *index.search(phrases)):
                expected = [i for i in range(size - length + 1) if (text[i:i + length] == phrase).all()]
                assert sorted(index.locate(np.arange(low, max(low, high)))) == expected


def test_documents_match_a_plain_search(spark, monkeypatch):
    draw = random.Random(11)
    vocabulary = ["Alpha", "beta", "gámma", "7", "d", "e"]

    def prose(count):
        return "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "-", "\n"]) for _ in range(count))

    items = [(i, prose(draw.choice([2, 6, 13, 14, 30]))) for i in range(12)] + [(12, None), (13, "..."), (None, prose(20)), (3, "Beta")]
    texts = [None, "", "...", *(prose(draw.randrange(60)) for _ in range(60))]
    texts += [prose(10) + item.upper() + prose(draw.choice([0, 5, 600])) for _, item in items if item] + ["unseen words " * 20]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)] + [(5, texts[5], 1)], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (decontamination.BLOCK_BYTES, 150):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
        result = decontamination.find_passages(docs, benchmark).collect()
        assert len(result) == len(texts) + 1
        for row in result:
            text = texts[row.doc_id]
            assert (row.n_words, row.n_hit, row["items"]) == plain_search(text, items), row.doc_id
            inside = b" ".join((text or "").encode()[s.start:s.end] for s in row.spans).decode()
            assert len(words(inside)) == row.n_hit
    assert decontamination.find_passages(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_copies_of_an_item_are_read_once(spark, monkeypatch):
    read, phrases_of = [], decontamination.phrases_of
    monkeypatch.setattr(decontamination, "phrases_of", lambda items: read.extend(items) or phrases_of(items))
    benchmark = spark.createDataFrame([(1, "one two three")] * 100 + [(None, "four")] * 100, "item_id long, text string")
    docs = spark.createDataFrame([(1, "zero one two three four")], "doc_id long, text string")
    assert decontamination.find_passages(docs, benchmark).first().n_hit == 4
    assert sorted(text for _, text in read) == [b"four", b"one two three"]
