"""Quality rules that clean a document line by line before judging it as a whole.

Each line is held against three rules. A failing line is removed, and a
document that loses too much of its text that way is rejected:

* punctuation: symbols make up a large part of the line, or a long line has
  no punctuation at all (word lists, one word repeated);
* navigation: the line is mostly menu items between separators;
* boilerplate: the line is a licence, copyright, cookie or login notice, or
  mostly made of them; a long line that only mentions one is kept. Notices of
  any language and subject are learned from the corpus: they are the short
  lines that recur in many texts which have little else in common. Good texts
  carry those as often as poor ones, so they go without counting as lost text;
  a text of nothing else is rejected.

Before that, a base rule rejects documents that are very short or repeat
themselves. Everything is counted over whole texts.

Null and empty texts have no words and are rejected as too short; blank lines
are neither judged nor counted as text. Repeated rows are judged separately,
each with the same result.
"""

from __future__ import annotations

import heapq
import re
import unicodedata
import zlib
from collections.abc import Iterator, Set
from functools import partial
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_texts, steps

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
ANY_DIGIT = bytes.maketrans(b"123456789", b"000000000")
PUNCTUATION = re.compile(rb"[.,;:!?]")
#: Menus and lists put these between their items.
BULLETS = "•·"
SEPARATORS = re.compile("(?:^|\\s)(?:[|>]|»|›|•|·)(?=\\s|$)".encode())
BOILERPLATE = (
    b"licensed under", b"all rights reserved", b"copyright (c)", "©".encode(), b"cookie policy", b"privacy policy",
    b"terms of use", b"terms of service", b"we use cookies", b"enable javascript", b"log in to", b"sign up for",
    b"subscribe to our")

#: Words in the windows whose repetition within a text counts.
WINDOW = 8
#: A document needs so many words, and at most so many percent of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Symbols may make up this part of a line's characters.
MOST_SYMBOLS = 0.1
#: A line of so many words needs some punctuation.
UNPUNCTUATED_WORDS = 30
#: Each notice phrase accounts for so many bytes of its line.
NOTICE_BYTES = 200
#: Lines of so many bytes can be learned as notices. Shorter ones are often headings.
LEARNED_BYTES = range(20, 201)
#: A learned notice stands beside so many different sentences at least, however large the corpus.
LEAST_TEXTS = 20
#: Separators may make up this part of a line's words.
MOST_SEPARATORS = 0.25
#: A document keeps at least this part of its non-blank characters, or is rejected.
LEAST_KEPT = 0.5


def is_notice(line: bytes) -> bool:
    """Whether notices make up the line, as far as their phrases tell."""
    lowered = line.lower()
    return any(phrase in lowered for phrase in BOILERPLATE) and (
        len(line) <= NOTICE_BYTES * sum(lowered.count(phrase) for phrase in BOILERPLATE))


def digest_of(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def notice_keys(lines: list[bytes]) -> list[bytes | None]:
    """Each line without outer blanks, in small letters, any digit as 0; None where it can't be learned."""
    stripped = [line.strip() for line in lines]
    return [line.lower().translate(ANY_DIGIT) if len(line) in LEARNED_BYTES else None for line in stripped]


def lines_in_context(texts: list[bytes | None]) -> list:
    """Per text, the digests of its distinct short lines, of a sentence from elsewhere in it, and of the text.

    The sentence is the one with the smallest checksum. So edited copies of a
    text mostly show the same one, and unrelated texts different ones.
    """
    lines, contexts, digests = [], [], []
    for text in texts:
        keys = set(notice_keys((text or b"").split(b"\n"))) - {None}
        lines.append([digest_of(key) for key in keys])
        digests.append(digest_of(text) if keys else 0)
        sentences = set((text or b"").lower().translate(ANY_DIGIT).replace(b". ", b"\n").split(b"\n")) if keys else ()
        first, second, *_ = *heapq.nsmallest(2, sentences, key=lambda s: (zlib.crc32(s), s)), b"", b""
        contexts.append([digest_of(second if first in key else first) for key in keys])
    return [lines, contexts, digests]


def learn_notices(docs: DataFrame, text_column: str = "text") -> frozenset[int]:
    """Digests of the lines that recur in many texts with little else in common.

    Equal texts count once. Of the texts that hold a notice, at least half as
    many different sentences must have been seen beside it, so the lines of a
    text with thousands of edited copies are no notices. Whether a line is one
    depends on the texts that hold it, not on how many others there are.
    """
    rows = docs.select(F.lit(0).alias("doc_id"), F.col(text_column).alias("text"))
    found = map_texts(rows, lines_in_context, "lines array<long>, contexts array<long>, text long")
    lines = found.select("text", F.inline(F.arrays_zip("lines", "contexts"))).toDF("text", "line", "context")
    beside = lines.distinct().groupBy("line", "context").agg(F.count("*").alias("texts"))
    notices = beside.groupBy("line").agg(F.count("*").alias("contexts"), F.sum("texts").alias("texts")).where(
        (F.col("contexts") >= LEAST_TEXTS) & (2 * F.col("contexts") >= F.col("texts")))
    return frozenset(row.line for row in notices.collect())


def is_punctuated(line: bytes) -> bool:
    """Whether the line has a mark that ends or divides sentences, in any script."""
    return bool(PUNCTUATION.search(line)) or any(
        mark > "\x7f" and mark not in BULLETS and unicodedata.category(mark) == "Po"
        for mark in set(line.decode(errors="replace")))


def line_fails(line: bytes) -> bool:
    """Whether a line with at least one word breaks a rule."""
    if len(line) - len(line.translate(None, SYMBOLS)) > MOST_SYMBOLS * len(line) or is_notice(line):
        return True
    separators = len(SEPARATORS.findall(line))
    return (separators > 0 and separators > MOST_SEPARATORS * len(line.split())
            or len(line.split()) >= UNPUNCTUATED_WORDS and not is_punctuated(line))


def clean(text: bytes, notices: Set[int] = frozenset()) -> tuple[bytes, int, int]:
    """The text without failing lines; its non-blank bytes before and after, learned notices counted in neither."""
    lines = own = text.split(b"\n")
    if notices:
        own = [line for line, key in zip(lines, notice_keys(lines)) if key is None or digest_of(key) not in notices]
    kept = [line for line in own if not line.strip() or not line_fails(line)]
    before = len((text if len(own) == len(lines) else b"\n".join(own)).translate(None, WHITE_SPACE))
    if len(kept) == len(lines):
        return text, before, before
    cleaned = b"\n".join(kept)
    return cleaned, before, len(cleaned.translate(None, WHITE_SPACE))


def repeated_words(words: list[list[bytes]], window: int = WINDOW) -> np.ndarray:
    """Per text, its words lying in a window of words that the text holds twice or more."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    total = int(lengths.sum())
    if total < window:
        return np.zeros(len(words), dtype=np.int64)
    codes = np.fromiter(map(hash, chain.from_iterable(words)), dtype=np.int64, count=total).view(np.uint64)
    text_of = np.repeat(np.arange(len(words)), lengths)
    starts = np.flatnonzero(text_of[: total - window + 1] == text_of[window - 1:])
    value = (text_of[starts].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for offset in range(window):  # wraps at 2**64
        value = value * np.uint64(0xD6E8FEB86659FD93) + codes[starts + offset]
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    repeated = np.zeros(len(value) + 1, dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    change = np.zeros(total + 1, dtype=np.int64)
    first = starts[repeated[:-1]]
    np.add.at(change, first, 1)
    np.add.at(change, first + window, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.bincount(text_of[covered], minlength=len(words)).astype(np.int64)


FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, kept_part double, cleaned binary")


def judge(texts: list[bytes | None], notices: Set[int] = frozenset()) -> list:
    """The columns of ``FIELDS`` for some texts, given the digests of learned notices."""
    texts = [text or b"" for text in texts]
    words = [text.split() for text in texts]
    n_words = np.array([len(w) for w in words], dtype=np.int64)
    n_repeat = repeated_words(words)
    del words
    chars = [len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)) for text in texts]
    symbols = [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
    repeats = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line.strip()]
        repeats.append(len(lines) - len(set(lines)))
    failed = (n_words < LEAST_WORDS) | (100 * n_repeat > MOST_REPEATED * n_words)
    cleaned, part = [], np.zeros(len(texts))
    for i, text in enumerate(texts):
        result, before, after = clean(text, notices)
        cleaned.append(result)
        part[i] = after / before if before else 0.0
    return [n_words, chars, symbols, repeats, n_repeat, failed, ~failed & (part >= LEAST_KEPT), part, cleaned]


def quality_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   notices: Set[int] = frozenset()) -> DataFrame:
    """Per document: its counts, the verdict and the text without failing lines.

    ``word_chars`` counts code points in words, ``n_dup_lines`` lines equal to
    an earlier one, ``n_repeat_words`` words in repeated eight-word windows and
    ``kept_part`` the part of the text, learned notices aside, that its good
    lines make up. ``notices`` come from ``learn_notices``; without them only
    known phrases count.
    """
    report = map_texts(docs, partial(judge, notices=notices), FIELDS, id_column, text_column)
    return report.withColumn("cleaned", F.col("cleaned").cast("string"))


def clean_documents(docs: DataFrame, text_column: str = "text", notices: Set[int] = frozenset()) -> DataFrame:
    """The documents that pass, with all their columns, their failing lines removed.

    A column ``n_chars`` follows the text. ``notices`` come from ``learn_notices``.
    """
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            for part in steps(batch, text_column):
                *_, kept, _, cleaned = judge(part.column(at).cast(pa.binary()).to_pylist(), notices)
                texts = pa.array(cleaned, pa.binary()).cast(part.schema.field(at).type)
                columns = [texts if i == at else part.column(i) for i in range(part.num_columns)]
                if (size := part.schema.get_field_index("n_chars")) >= 0:
                    columns[size] = pc.utf8_length(texts).cast(part.schema.field(size).type)
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema).filter(pa.array(kept))

    return docs.mapInArrow(run, schema)
