"""Removing every long passage that occurs more than once in a corpus.

Each byte covered by a string of ``length`` bytes that also starts anywhere
else, in another document or the same one, is removed. Two equal strings share
an anchor, a shorter stretch of bytes in them with the smallest hash, so the
search runs anchor by anchor:

1. Each text is cut into the runs of strings that have the same anchor. Only a
   checksum of each run is shuffled, once per task for equal runs.
2. Equal runs of one anchor repeat as a whole. Where an anchor has different
   runs (at the ends of a shared passage, or around an edit), these may still
   share some of their strings.
3. The bytes around such anchors are fetched, and their suffixes sorted column
   by column with their common prefixes, which shows each shared string. Where
   an anchor has more than ``CONTEXTS`` different runs, as in a common notice
   between texts of all kinds, its strings are counted by checksum instead, so
   that the work spreads over all tasks.

Rows with equal texts are separate documents, so all of a text of ``length``
bytes or more goes if it occurs twice. Null and empty texts stay as they are
(null counts as empty).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.arrow import id_and_text, result_schema, steps
from tillroll.llm.near_duplicates import in_blocks, runs
from tillroll.llm.rolling import Stretches
from tillroll.llm.storage import saved
from tillroll.llm.suffix_columns import repeated_windows

LENGTH = 400
#: Bytes hashed at a time, and contexts of an anchor sorted together at most.
PIECE_BYTES, CONTEXTS = 1 << 20, 4096

#: Columns that name a text: two independent checksums.
KEY = ["key1", "key2"]
_CONTEXT = ("anchor long, key1 long, key2 long, at long, first long, last long, open boolean, many boolean, "
            "n_left long, n_right long, context binary")
_SHARED = "key1 long, key2 long, first long, last long"
_RUN = "anchor long, run long, key1 long, key2 long, at long, first long, last long, copies long"


def anchor_and_side(length: int) -> tuple[int, int]:
    """Bytes of an anchor, and of the rest of a string, which is the reach of a context on either side."""
    anchor = min(128, length // 3)
    return anchor, length - anchor


def _arrow(fields: str) -> pa.Schema:
    """The Arrow schema of simple fields, also where there is no session."""
    types = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in fields.split(", "))])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:count], from_left[width - 1:width - 1 + count])


def anchored_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor: text, anchor hash, run hash, places of anchor, first and last string."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    begins = ends - [len(text) for text in texts]
    if len(data) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    anchor, side = anchor_and_side(length)
    stretches = Stretches(data)
    places = np.arange(len(data) - anchor + 1)
    hashes = stretches.hash(places, places + anchor)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)  # equal hashes: the first counts
    anchors = (sliding_least(ranked, side + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    counts = np.maximum(ends - begins - length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - begins, counts)
    own = anchors[starts]
    edges = np.flatnonzero(np.diff(own, prepend=-1) | np.diff(owner, prepend=-1))
    first, last = starts[edges], starts[np.append(edges[1:], len(starts)) - 1] if len(starts) else starts
    at, text = own[edges], owner[edges]
    run = stretches.hash(first, last + length) + (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    begin = begins[text]
    return text, hashes[at].view(np.int64), run.view(np.int64), at - begin, first - begin, last - begin


def _pieces(texts: list[bytes | None], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts, or overlapping pieces of long ones, some megabytes at a time: row, offset and bytes."""
    rows, offsets, held, size = [], [], [], 0
    for row, text in enumerate(texts):
        for offset in range(0, max(len(text or b"") - length + 1, 0), PIECE_BYTES):
            piece = text[offset:offset + PIECE_BYTES + length - 1]
            if held and size + len(piece) > PIECE_BYTES:
                yield rows, offsets, held
                rows, offsets, held, size = [], [], [], 0
            rows.append(row)
            offsets.append(offset)
            held.append(piece)
            size += len(piece)
    if held:
        yield rows, offsets, held


def find_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of all texts. The first of equal runs stays with its anchor and counts its copies. The others
    are known to repeat; neighbours in a text are joined, spread over the tasks, and have 0 ``copies``."""
    schema = _arrow(_RUN)
    for batch in batches:
        for part in steps(batch, "text", PIECE_BYTES):
            keys = [part.column(name).to_numpy() for name in KEY]
            for rows, offsets, pieces in _pieces(part.column("text").to_pylist(), length):
                text, anchor, run, at, first, last = anchored_runs(pieces, length)
                order = np.lexsort((run, anchor))
                new = (np.diff(anchor[order]) != 0) | (np.diff(run[order]) != 0)
                heads = np.flatnonzero(np.append(True, new)) if len(order) else order
                copies = np.zeros(len(order), dtype=np.int64)
                copies[order[heads]] = np.diff(np.append(heads, len(order)))
                known = copies == 0
                joined = np.append(False, known[1:] & known[:-1] & (np.diff(text) == 0)) if len(order) else known
                kept = np.flatnonzero(~joined)
                last = last[np.append(kept[1:], len(order)) - 1] if len(order) else last
                row, offset = np.array(rows)[text[kept]], np.array(offsets)[text[kept]]
                columns = [np.where(known[kept], keys[0][row] ^ first[kept], anchor[kept]), run[kept], keys[0][row], keys[1][row],
                           at[kept] + offset, first[kept] + offset, last + offset, copies[kept]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)


def cut_contexts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes on both sides of the anchors listed with each text, as far as a string with the anchor reaches."""
    schema = _arrow(_CONTEXT)
    anchor, side = anchor_and_side(length)
    for batch in batches:
        for part in steps(batch, "text"):
            columns = [[] for _ in schema]
            for key1, key2, text, listed in zip(*(part.column(name).to_pylist() for name in (*KEY, "text", "anchors"))):
                for place in listed:
                    at, behind = place["at"], place["at"] + anchor
                    left, right = text[max(at - side, 0):at], text[behind:behind + side]
                    context = bytes(side - len(left)) + left + right + bytes(side - len(right))
                    for column, value in zip(columns, (place["anchor"], key1, key2, at, place["first"], place["last"],
                                                       place["open"], place["many"], len(left), len(right), context)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def compare_contexts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of strings that contexts of the same anchor share."""
    schema = _arrow(_SHARED)
    _, side = anchor_and_side(length)
    for table in _groups(runs(batches, ["anchor"])):
        anchor, at, first, last, is_open, n_left, n_right = (
            table.column(name).to_numpy() for name in ("anchor", "at", "first", "last", "open", "n_left", "n_right"))
        texts = np.frombuffer(b"".join(table.column("context").to_pylist()), dtype=np.uint8).reshape(len(at), 2 * side)
        columns = np.arange(2 * side)
        known = (columns >= side - n_left[:, None]) & (columns < side + n_right[:, None])
        found = repeated_windows(texts, known, anchor, side)[:, :side + 1]
        start = at[:, None] - side + np.arange(side + 1)
        found &= is_open[:, None] & (start >= first[:, None]) & (start <= last[:, None])
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        keys = [table.column(name).to_numpy()[row] for name in KEY]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*keys, start[row, begin], at[row] - side + end - 1)], schema=schema)


def _groups(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Several anchors' contexts at a time; an anchor with one context has nothing to compare."""
    held, size = [], 0
    for table in tables:
        if table.num_rows > 1:
            held.append(table)
            size += table.num_rows
            if size >= CONTEXTS:
                yield pa.concat_tables(held)
                held, size = [], 0
    if held:
        yield pa.concat_tables(held)


def _spans(found: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Merged byte spans of the strings that start in the given runs."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((run["first"], run["last"]) for run in found or ()):
        if spans and first <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], last + length)
        else:
            spans.append((first, last + length))
    return spans


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"key1": F.xxhash64("doc_id", "text"), "key2": F.xxhash64("text", F.lit(1), "doc_id")})


def compare_strings(contexts: DataFrame, side: int) -> DataFrame:
    """What ``compare_contexts`` finds, string by string: no group of contexts has to fit into one task."""
    offset = F.col("start") - F.col("at") + side  # of a string's first byte in the context
    strings = contexts.select("*", F.explode(F.sequence("first", "last")).alias("start")).select(
        *KEY, "anchor", "at", "start", "open", offset.alias("offset"),
        F.xxhash64(F.substring("context", offset + 1, F.lit(side))).alias("string"))
    same = ["anchor", "offset", "string"]
    shared = strings.where("open").join(strings.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1"), same, "left_semi")
    place = Window.partitionBy(*KEY, "at").orderBy("start")
    return shared.withColumn("run", F.col("start") - F.row_number().over(place)).groupBy(*KEY, "at", "run").agg(
        F.min("start").alias("first"), F.max("start").alias("last")).select(*KEY, "first", "last")


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings of ``docs`` (with ``KEY`` and ``text`` as bytes), gathered by text."""
    places = saved(docs.select(*KEY, "text").mapInArrow(partial(find_runs, length=length), _RUN), "runs")
    heads = places.where("copies > 0")
    met_again = heads.groupBy("anchor").agg(F.count("*").alias("n"), F.max("copies").alias("copies")).where("n > 1 OR copies > 1")
    heads = saved(heads.join(met_again, "anchor", "left_semi"), "runs-of-repeated-anchors")

    distinct = saved(heads.groupBy("anchor", "run").agg(
        ((F.count("*") > 1) | (F.max("copies") > 1)).alias("repeated"),
        F.min(F.struct(*KEY, "at", "first", "last")).alias("head")), "distinct-runs")
    several = distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    listed = distinct.join(several, "anchor").groupBy("head.key1", "head.key2").agg(F.collect_list(F.struct(
        "anchor", "head.at", "head.first", "head.last", (~F.col("repeated")).alias("open"),
        (F.col("n") > CONTEXTS).alias("many"))).alias("anchors"))
    contexts = saved(docs.select(*KEY, "text").join(listed, KEY).mapInArrow(partial(cut_contexts, length=length), _CONTEXT), "contexts")
    shared = in_blocks(contexts.where("NOT many"), ["anchor"]).mapInArrow(
        partial(compare_contexts, length=length), _SHARED)

    equal = heads.join(distinct.where("repeated"), ["anchor", "run"], "left_semi")
    found = places.where("copies = 0").select(*KEY, "first", "last").union(equal.select(*KEY, "first", "last")).union(
        shared).union(compare_strings(contexts.where("many"), anchor_and_side(length)[1]))
    return found.groupBy(*KEY).agg(F.collect_set(F.struct("first", "last")).alias("found"))


def repeat_report(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its bytes, how many are removed in how many spans, and the SHA-256 of the rest in hex."""
    rows = _keyed(id_and_text(docs, id_column, text_column))
    schema = result_schema(rows, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for part in steps(batch, "text"):
                columns = [[], [], [], []]
                for text, found in zip(part.column("text").to_pylist(), part.column("found").to_pylist()):
                    text, spans = text or b"", _spans(found, length)
                    removed = sum(end - first for first, end in spans)
                    for column, value in zip(columns, (len(text), removed, len(spans), hashlib.sha256(without(text, spans)).hexdigest())):
                        column.append(value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], schema=arrow)

    return rows.join(find_repeats(rows, length), KEY, "left").select("doc_id", "text", "found").mapInArrow(run, schema)


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[first:end] for first, end in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, length: int = LENGTH, text_column: str = "text") -> DataFrame:
    """``docs`` with all columns, repeated passages cut out of the texts.

    A character that a cut would split goes as a whole; a column ``n_chars`` follows the text. Documents left without
    any text are dropped, unless they had none before.
    """
    keyed = docs.select(F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row"), docs["doc_id"],
                        docs[text_column].cast("binary").alias("text"))
    rows = _keyed(keyed)

    def cut(text: bytes | None, found: list[dict] | None) -> str | None:
        if text is None:
            return None
        return without(text, _spans(found, length)).decode("utf-8", "ignore") if found else text.decode("utf-8", "replace")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                before = part.column("text").to_pylist()
                after = list(map(cut, before, part.column("found").to_pylist()))
                whole = [not old or bool(new) for old, new in zip(before, after)]
                row = part.column("row")
                names = [field.name for field in row.type]
                columns = row.flatten()
                columns[names.index(text_column)] = pa.array(after, row.type.field(text_column).type)
                if "n_chars" in names:
                    columns[names.index("n_chars")] = pc.utf8_length(pa.array(after, pa.string())).cast(row.type.field("n_chars").type)
                yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(whole))

    return rows.join(find_repeats(rows, length), KEY, "left").select("row", "text", "found").mapInArrow(run, docs.schema)
