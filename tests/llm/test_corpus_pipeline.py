"""Stages of the corpus pipeline on rows made up for the tests."""
import random

import pytest

import corpus_pipeline


def test_near_duplicates_keep_texts_with_missing_and_shared_ids(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choice(["ka", "lo", "mi", "tu"]) + draw.choice(["", " "]) for _ in range(200)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]),
            (9, texts[4]), (8, texts[4] + " end"), (None, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[:4], rows[6]], key=str)


def prose(draw, words):
    """Made-up sentences of made-up words, so that no two texts share a passage by chance."""
    text = []
    for i in range(words):
        word = "".join(draw.choice(["ba", "ke", "li", "mo", "nu", "ra", "so", "ti"]) for _ in range(draw.randrange(2, 5)))
        text.append(word + (". " if i % 9 == 8 else " "))
    return "".join(text).strip() + "."


@pytest.fixture
def corpus(spark, scratch):
    draw = random.Random(12)
    clean = {i: prose(draw, 150) for i in range(12)}
    shared = prose(draw, 55)
    item = prose(draw, 40)
    rows = {**clean, 20: clean[3], 21: clean[4] + " end", 30: clean[5] + "\n" + shared, 31: prose(draw, 150) + "\n" + shared,
            40: item + "\n" + prose(draw, 100), 50: None, 51: "", 52: "too short", 53: "buy now " * 200}
    spark.createDataFrame([(i, text, "en", None, len(text or "")) for i, text in rows.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("item", item), ("none", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, rows, shared


def test_stages_take_effect_one_after_another(spark, corpus):
    folder, rows, shared = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        kept.append({row.doc_id: row.text for row in docs.collect()})
    lines, near, cut, decontaminated = kept
    assert set(rows) - set(lines) == {50, 51, 52, 53}
    assert set(lines) - set(near) == {20, 21}
    assert all(shared not in text for text in cut.values()) and all(cut[i] == rows[i] for i in range(12) if i != 5)
    assert set(cut) - set(decontaminated) == {40}
    ids = {row.doc_id: row.n_tokens for row in corpus_pipeline.run(spark, folder).collect()}
    assert set(ids) == set(decontaminated) and min(ids.values()) > 100


def test_an_empty_corpus_passes(spark, corpus):
    folder = f"{corpus[0]}/empty"
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
