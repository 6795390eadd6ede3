"""Finding passages of a benchmark in training documents.

Words are runs of digits, lower-cased Latin letters and characters beyond
ASCII. Any 13 consecutive words of a benchmark item form a phrase; an item of
fewer words is one phrase. Every task indexes its documents, some megabytes at
a time, in an FM-index, searches it for all phrases, and merges the places
found into spans to remove. Only stretches of words that the benchmark uses can
hold a phrase, so only those enter the index.

The benchmark is read in blocks of bounded size, which pass over the documents
one after another. What a block finds is written before the next one is read,
so neither the tasks nor the Spark driver hold more than one block. Null and empty texts have no words; a null item id adds hits
but no item. Repeated rows, of either table, change nothing for other rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from tillroll.llm.arrow import id_and_text, steps
from tillroll.llm.fm_index import FMIndex
from tillroll.llm.storage import saved

PHRASE_WORDS = 13
#: Bytes of benchmark text that tasks hold at a time.
BLOCK_BYTES = 16 << 20
#: A document is contaminated if at least one word in so many is part of a passage.
CONTAMINATED_ONE_IN = 20

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
_SPAN = "array<struct<start: long, end: long>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


@dataclass
class Phrases:
    """Distinct phrases as rows of word numbers, by length, with the items each comes from."""

    numbers: dict[bytes, int]
    by_length: dict[int, tuple[np.ndarray, list[frozenset[str]]]]


def phrases_of(items: list[tuple[str | None, bytes | None]]) -> Phrases:
    numbers: dict[bytes, int] = {}
    found = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = [numbers.setdefault(word, len(numbers) + 2) for word in words_of(text)]
        for i in range(max(1, len(words) - PHRASE_WORDS + 1) if words else 0):
            phrase = tuple(words[i:i + PHRASE_WORDS])
            found[len(phrase)][phrase].update([item_id] if item_id is not None else [])
    return Phrases(numbers, {length: (np.array(list(phrases), dtype=np.int64), list(map(frozenset, phrases.values())))
                             for length, phrases in found.items()})


def find(texts: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Which words are hit (texts one after another), where texts begin, and each text's items."""
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts], dtype=np.int64)])
    items: list[set[str]] = [set() for _ in texts]
    change = np.zeros(int(bounds[-1]) + 1, dtype=np.int64)
    known = phrases.numbers.get
    numbers = np.fromiter((known(word, 1) for text in texts for word in text), dtype=np.int64, count=int(bounds[-1]))
    # Stretches of known words within one text, long enough for the shortest phrase; 1 stands between them.
    breaks = np.zeros(len(numbers) + 1, dtype=bool)
    breaks[bounds] = True
    edge = breaks[:-1] | np.diff(numbers == 1, prepend=True)
    starts = np.flatnonzero(edge)
    lengths = np.diff(np.append(starts, len(numbers)))
    shortest = min(phrases.by_length, default=PHRASE_WORDS)
    kept = (lengths >= shortest) & (numbers[starts] != 1) if len(starts) else np.zeros(0, dtype=bool)
    starts, lengths = starts[kept], lengths[kept]
    if len(starts):
        offsets = np.cumsum(lengths + 1) - (lengths + 1)
        indexed = np.ones(int((lengths + 1).sum()), dtype=np.int64)
        origin = np.repeat(starts - offsets, lengths + 1) + np.arange(len(indexed))
        inside = np.ones(len(indexed), dtype=bool)
        inside[offsets + lengths] = False
        indexed[inside] = numbers[origin[inside]]
        index = FMIndex(indexed)
        for length, (rows, sources) in phrases.by_length.items():
            low, high = index.search(rows)
            counts = np.maximum(high - low, 0)
            phrase = np.repeat(np.arange(len(rows)), counts)
            within = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = origin[index.locate(low[phrase] + within)]
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            text = np.searchsorted(bounds, at, side="right") - 1
            for pair in np.unique(text * len(rows) + phrase).tolist():
                items[pair // len(rows)] |= sources[pair % len(rows)]
    return np.cumsum(change[:-1]) > 0, bounds, items


def spans_of(text: bytes, hit: np.ndarray) -> list[dict]:
    """Bytes of ``text`` from the first to the last word of each run of hit words."""
    places = [match.span() for match in _WORD.finditer(text.translate(_LETTERS))]
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()
    return [{"start": places[first][0], "end": places[last - 1][1]} for first, last in zip(edges[::2], edges[1::2])]


def _merge(text: bytes, hit: np.ndarray, earlier: list[dict]) -> np.ndarray:
    """Add the words in spans that another block of the benchmark has found."""
    if earlier:
        starts = np.array([match.start() for match in _WORD.finditer(text.translate(_LETTERS))])
        for span in earlier:
            hit = hit | (starts >= span["start"]) & (starts < span["end"])
    return hit


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` of them in benchmark passages, ``items`` and byte ``spans`` to remove.

    ``benchmark`` has ``item_id`` and ``text``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    items = items.distinct()  # copies would all fall into one block
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = id_and_text(docs, id_column, text_column).withColumns(
        {"items": F.array().cast("array<string>"), "spans": F.array().cast(_SPAN)})
    for block in range(blocks):
        rows = saved(rows, "searched-documents") if block else rows
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = _search(rows, phrases_of([(row.item_id, row.text) for row in part.collect()]), keep_text=block < blocks - 1)
    return rows


def _search(rows: DataFrame, phrases: Phrases, keep_text: bool) -> DataFrame:
    fields = "text binary, " * keep_text + f"items array<string>, spans {_SPAN}, n_words long, n_hit long"
    schema = rows.select("doc_id").schema
    for field in _parse_datatype_string(fields):
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for part in steps(batch, "text"):
                texts = part.column("text").to_pylist()
                hit, bounds, items = find([words_of(text) for text in texts], phrases)
                spans, hits = [], []
                for i, (text, before) in enumerate(zip(texts, part.column("spans").to_pylist())):
                    own = _merge(text or b"", hit[bounds[i]:bounds[i + 1]], before)
                    hits.append(int(own.sum()))
                    spans.append(spans_of(text, own) if hits[-1] else [])
                found = [sorted(own.union(before)) for own, before in zip(items, part.column("items").to_pylist())]
                columns = [*([texts] if keep_text else []), found, spans, np.diff(bounds), hits]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:]))], schema=arrow)

    return rows.mapInArrow(run, schema)


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """Whether enough of a document's words lie in benchmark passages."""
    return (F.col(n_hit) > 0) & (CONTAMINATED_ONE_IN * F.col(n_hit) >= F.col(n_words))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all columns, without the contaminated ones (by ``text``)."""
    names = [field.name for field in docs.schema]
    whole = docs.select(F.struct(*(docs[f"`{name}`"] for name in names)).alias("doc_id"), "text")
    kept = find_passages(whole, benchmark).where(~contaminated())
    return kept.select(*(F.col("doc_id").getField(name).alias(name) for name in names))
