"""Digests read back from formatted conversations, against event logs folded in plain Python."""
import hashlib
import random

from tillroll.llm import chat


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_match_logs_folded_by_hand(spark):
    """All turns are made up, among them texts that look like the format's own marks."""
    draw = random.Random(9)
    words = ["</turn>", "<text>", "\\l", "\\e", "\\", "<", "hello", "ünï", "日本", "\n", " ", "### Assistant:", ""]
    events, final = [], {}
    for conv_id in range(40):
        turns, seq = [], 0
        for message in range(draw.randrange(1, 6)):
            role, text = draw.choice(["user", "assistant", "system"]), ""
            for _ in range(draw.randrange(1, 6)):
                kind, own = draw.choice(["delta", "delta", "edit", "regenerate"]), "".join(draw.choices(words, k=3))
                own = "" if kind == "regenerate" else own
                text = text + own if kind == "delta" else own
                events.append((conv_id, message, seq, role, kind, own or None))
                seq += 1
            turns.append((role, text))
        final[conv_id] = turns
    draw.shuffle(events)
    log = spark.createDataFrame(events, "conv_id long, message int, seq long, role string, event string, text string").repartition(5)
    rows = {row.conv_id: row for row in chat.conversation_digests(chat.format_conversations(log)).collect()}
    assert set(rows) == set(final)
    for conv_id, turns in final.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        row = rows[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
        assert row.formatted_chars > sum(len(role) + len(text) for role, text in turns)
