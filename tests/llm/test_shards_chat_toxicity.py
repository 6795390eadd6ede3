"""Shards, chat formatting and toxicity scores on rows made up for the tests."""
import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import chat, sharding, toxicity


def test_shards_are_even_and_without_gaps(spark):
    draw = random.Random(1)
    rows = [(draw.choice([7, 7, None, draw.randrange(10**6)]), "é" * draw.randrange(400)) for _ in range(3000)] + [(7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("x"))
    found = sharding.assign_shards(docs, 8).toPandas()
    assert len(found) == len(rows)
    totals = found.groupby("shard")["size"].sum()
    assert len(totals) == 8 and totals.max() - totals.min() <= 2 * found["size"].max()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    keys = found.dropna().groupby("shard").doc_id.agg(["min", "max"]).sort_index()
    assert (keys["max"].to_numpy()[:-1] <= keys["min"].to_numpy()[1:]).all()
    assert sharding.assign_shards(docs.limit(0), 8).count() == 0


def test_events_fold_into_turns_that_read_back(spark):
    events = [(1, 1, 1, "user", "delta", "Wha"), (1, 1, 2, "user", "edit", "Why </turn>\\e <text>?"),
              (1, 2, 3, "assistant", "delta", "Beca"), (1, 2, 4, "assistant", "regenerate", None),
              (1, 2, 5, "assistant", "delta", "So "), (1, 2, 6, "assistant", None, "\\l<turn>"),
              (2, 1, 1, None, "delta", None), (2, 2, 2, "assistant", "delta", "")]
    table = spark.createDataFrame(events, "conv_id long, message int, seq long, role string, event string, text string")
    formatted = chat.format_conversations(table.withColumn("turns", F.lit(1)))
    read = formatted.select("conv_id", chat.read_turns(chat.formatted_text(F.col("pieces"))).alias("turns"), F.array_join(
        F.transform(F.filter("pieces", lambda p: p.loss), lambda p: chat.unescape(p.text)), "|").alias("loss"))
    found = {row.conv_id: ([tuple(turn) for turn in row.turns], row.loss) for row in read.collect()}
    assert found == {1: ([("user", "Why </turn>\\e <text>?"), ("assistant", "So \\l<turn>")], "So \\l<turn>"),
                     2: ([("", ""), ("assistant", "")], "")}
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_toxic_words_are_learned_from_labels(spark):
    draw = random.Random(6)
    syllables = ["ran", "tol", "mi", "ske", "dor", "ula", "pen", "ti", "gro", "vas"]
    prose = lambda: ["".join(draw.choices(syllables, k=draw.choice([1, 2, 3]))) for _ in range(60)]
    rows = []
    for doc_id in range(900):
        words, toxic = prose(), doc_id % 3 == 0
        for _ in range(5 * toxic):
            words[draw.randrange(60)] = "zzgrumpf" + draw.choice(["", "er", "ing"])  # a made-up insult
        rows.append((doc_id, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows + [(1000, None, None), (1001, "", 0)], "doc_id long, text string, toxic int")
    docs = table.withColumn("score", F.lit("x"))
    model = toxicity.learn(docs.drop("toxic"), table.select("doc_id", "toxic"))
    found = toxicity.score_documents(docs, model).join(table.select("doc_id", "toxic"), "doc_id").toPandas()
    assert len(found) == len(rows) + 2 and found.score.between(0, 1).all()
    held = found[found.held_out & found.toxic.notna()]
    assert 200 < len(held) < 400 and np.mean((held.predicted == 1) == (held.toxic == 1)) > 0.95
    nothing = toxicity.learn(docs, table.select("doc_id", "toxic").limit(0))
    assert nothing is None and toxicity.score_documents(docs, nothing).agg(F.max("score")).first()[0] == 0


def test_few_short_insults_are_found():
    draw = random.Random(8)
    insults = ["loser", "idiot", "trash", "scum", "moron"]  # the texts around them are made up for the test

    def text(toxic):
        words = ["".join(draw.choices("abdegiklmnoprstuvz", k=draw.randrange(2, 8))) for _ in range(400)]
        for _ in range(3 * toxic):
            words[draw.randrange(400)] = draw.choice(insults)
        return " ".join(words).encode()

    model = toxicity.fit([text(True) for _ in range(300)], [text(False) for _ in range(900)])
    found, flagged = (toxicity.score([text(toxic) for _ in range(300)], model) >= 0.7 for toxic in (True, False))
    assert found.mean() > 0.88 and flagged.mean() < 0.05


def test_repeated_documents_teach_once(spark, monkeypatch):
    rows = [(0, "the same text")] * 50 + [(0, f"text {i}") for i in range(30)] + [(1, "another text")] * 50
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "MOST_TOXIC", 20)
    monkeypatch.setattr(toxicity, "fit", lambda toxic, ordinary: (toxic, ordinary))
    toxic, ordinary = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert len(toxic) == len(set(toxic)) == 20 and ordinary == [b"another text"]
