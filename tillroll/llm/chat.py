"""Rebuilding conversations from an event log and formatting them for training.

A log holds one row per event: ``conv_id``, ``message`` (which message of the
conversation), ``seq`` (the order of events), ``role``, ``event`` and ``text``.
A ``delta`` adds text to the message as it streams in. An ``edit`` replaces the
message's text by its own; a ``regenerate`` drops the text so far and starts
again. Events fold into final messages, and these into one formatted
conversation, in the order of their first events.

A turn is written ``<turn>role<text>text</turn>`` and a line feed. Inside roles and
texts a backslash becomes ``\\e`` and ``<`` becomes ``\\l``, so no text can look
like a mark, and the original can be read back.

Null texts and roles count as empty, a null event as a delta. Events with the
same ``seq`` apply in the order of their kinds and texts; an edit then comes
after a delta but doesn't remove it. Repeated events apply repeatedly. All
steps are Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\e")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\e"), F.lit("\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: ``conv_id``, ``seq`` of the first event, ``role`` and ``text``."""
    empty = F.lit("")
    event = F.struct(F.col("seq"), F.coalesce("event", F.lit("delta")).alias("event"),
                     F.coalesce("text", empty).alias("text"), F.coalesce("role", empty).alias("role"))
    logs = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    restarts = F.transform(F.filter("log", lambda e: e.event != "delta"), lambda e: e.seq)
    logs = logs.withColumn("since", F.coalesce(F.array_max(restarts), F.col("log")[0].seq))
    standing = F.filter("log", lambda e: e.seq.isNull() | (e.seq >= F.col("since")))
    return logs.select("conv_id", F.col("log")[0].seq.alias("seq"), F.element_at("log", -1).role.alias("role"),
                       F.array_join(F.transform(standing, lambda e: e.text), "").alias("text"), "message")


def format_conversations(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``pieces``, which make up its formatted text.

    Each piece has its ``text`` and whether a model is trained on it (``loss``):
    true for the texts of ``trained_role``, without the marks around them.
    """
    turn = F.struct("seq", "message", "role", "text")
    turns = fold_events(events).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit("<turn>"), escape(t.role), F.lit("<text>")), F.lit(False)),
        piece(escape(t.text), t.role == trained_role),
        piece(F.lit("</turn>\n"), F.lit(False)))))
    return turns.select("conv_id", pieces.alias("pieces"))


def formatted_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p.text), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    written = F.filter(F.split(formatted, "</turn>\n"), lambda turn: turn != "")

    def read(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len("<turn>") + 1)), "<text>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(written, read)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from ``pieces``: turns and the text under the loss mask.

    ``turns_sha256`` covers role and text of each turn, each followed by a line
    feed; ``loss_sha256`` and ``loss_chars`` the unescaped trained text.
    """
    text = formatted_text(F.col("pieces"))
    loss = F.array_join(F.transform(F.filter("pieces", lambda p: p.loss), lambda p: unescape(p.text)), "")
    read = formatted.select("conv_id", F.length(text).cast("long").alias("formatted_chars"),
                            read_turns(text).alias("turns"), loss.alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
