"""Removing lines that many documents share, such as menus, notices and slogans.

A line's key is the line without blanks at its ends and in small letters (A to
Z only). Keys of at least ``least_length`` characters found in at least
``least_documents`` documents lose their lines everywhere but in the document
with the largest id among those that hold them.

Most lines occur once, and these should not travel. Short hashes of the keys
are dealt out in slices of the hash space. Per slice, two Bloom filters take
note of hashes seen once and seen twice. Then every line asks the second filter
about its own hash. Only lines that it suspects go on to be counted exactly, by
128-bit digests. A filter covers one slice only, so its size doesn't grow with
the corpus. A line found more than once among a few megabytes of text is a
known repeat: it enters the filters twice at most and needs no test, so a line
that a third of all documents share crowds no slice.

A null or empty text is one empty line. Every row counts as a document of its
own. Rows that share the largest id all keep the line; a null id ranks below
all others. Texts without repeated lines come back as they were.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.arrow import id_and_text, result_schema, steps
from tillroll.llm.rolling import mix
from tillroll.llm.storage import saved

BLANKS = b" \t\n\r\x0b\x0c"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

#: Keys in a slice of the hash space, on average, and the places of each of its filters.
SLICE_KEYS, FILTER_PLACES = 1 << 17, 1 << 21
#: Places that a hash takes in a filter. With 16 places a key, one hash in 400 is suspected wrongly.
PROBES = 4
#: So many of the most frequent keys are looked up without moving their lines.
FREQUENT_KEYS = 10_000

#: Columns that name a document: two checksums of its id and text.
OWNER = ["owner1", "owner2"]
_LINES = "owner1 long, owner2 long, hash long, digest long, nth long, copies long"


class SeenTwice:
    """Two Bloom filters over 64-bit hashes: those seen once, and those seen again."""

    def __init__(self):
        self.once = np.zeros(FILTER_PLACES, dtype=bool)
        self.twice = np.zeros(FILTER_PLACES, dtype=bool)

    @staticmethod
    def _places(hashes: np.ndarray) -> np.ndarray:
        spread = mix(hashes.view(np.uint64))
        first, step = spread >> np.uint64(32), spread & np.uint64(0xFFFFFFFF) | np.uint64(1)
        return (first + np.arange(PROBES, dtype=np.uint64)[:, None] * step) % np.uint64(FILTER_PLACES)

    def add(self, hashes: np.ndarray) -> None:
        distinct, counts = np.unique(hashes, return_counts=True)
        places = self._places(distinct)
        again = self.once[places].all(axis=0) | (counts > 1)
        self.twice[places[:, again]] = True
        self.once[places] = True

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may have been seen twice; true for all that were."""
        return self.twice[self._places(hashes)].all(axis=0)


def keys_of(text: bytes, least_length: int) -> list[bytes | None]:
    """The key of each line; None for those too short to count."""
    keys = [line.strip(BLANKS) for line in text.lower().split(b"\n")]
    return [key if len(key) >= 4 * least_length or len(key.translate(None, CONTINUATION_BYTES)) >= least_length else None
            for key in keys]


def digest_of(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def _find_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """Each document's distinct keys; ``nth`` of ``copies`` documents within a few megabytes that hold it."""
    schema = result_schema(docs, _LINES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for part in steps(batch, "text"):
                row, found, nth = [], [], []
                seen: Counter[bytes] = Counter()
                for i, text in enumerate(part.column("text").to_pylist()):
                    for key in set(keys_of(text or b"", least_length)) - {None}:
                        row.append(i)
                        found.append(digest_of(key))
                        nth.append(seen[found[-1]])
                        seen[found[-1]] += 1
                digests = np.frombuffer(b"".join(found), dtype="<i8").reshape(-1, 2)
                owner = part.select(["doc_id", *OWNER]).take(pa.array(row, pa.int64()))
                columns = [digests[:, 0], digests[:, 1], nth, [seen[digest] for digest in found]]
                yield pa.RecordBatch.from_arrays([*owner.columns, *(pa.array(c, pa.int64()) for c in columns)], schema=arrow)

    return docs.mapInArrow(run, schema)


def _ask_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each slice, first fill the filters, then pass on the lines that they suspect."""
    current, filters = None, SeenTwice()
    for batch in batches:
        if not batch.num_rows:
            continue
        slices, asks, hashes = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("slice", "asks", "hash"))
        edges = np.flatnonzero((slices[1:] != slices[:-1]) | (asks[1:] != asks[:-1])) + 1
        for first, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            if slices[first] != current:
                current, filters = slices[first], SeenTwice()
            if asks[first]:
                part = batch.slice(first, end - first)
                yield part.filter(pa.array(filters.suspects(hashes[first:end])))
            else:
                filters.add(hashes[first:end])


def _suspected(lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose key may occur again, all true repeats among them."""
    slices = lines.count() // SLICE_KEYS + 1
    placed = lines.withColumn("slice", F.pmod("hash", F.lit(slices)))
    notes = placed.where("nth < 2").select(
        *(F.col(name) if name in ("hash", "slice") else F.lit(None).cast(kind).alias(name) for name, kind in placed.dtypes),
        F.lit(False).alias("asks"))
    both = notes.union(placed.where("copies = 1").withColumn("asks", F.lit(True)))
    dealt = both.repartition("slice").sortWithinPartitions("slice", "asks")
    return dealt.mapInArrow(_ask_filters, dealt.schema).select(lines.columns).union(lines.where("copies > 1"))


def drop_repeated_lines(docs: DataFrame, least_documents: int = 3, least_length: int = 20, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Per document: ``n_lines`` before dropping, ``n_dropped`` of them, and ``kept``, the text of the others."""
    rows = id_and_text(docs, id_column, text_column)
    rows = rows.withColumns({"owner1": F.xxhash64("doc_id", "text"), "owner2": F.xxhash64("text", F.lit(1), "doc_id")})
    suspects = saved(_suspected(saved(_find_lines(rows, least_length), "line-keys")), "suspected-lines")

    key = ["hash", "digest"]
    repeated = saved(suspects.groupBy(*key).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last")).where(
        F.col("documents") >= least_documents), "repeated-lines")
    # There can be no more than FREQUENT_KEYS keys with so large a part of all rows.
    frequent = F.broadcast(repeated.where(F.col("documents") * FREQUENT_KEYS >= suspects.count()))
    found = suspects.join(frequent, key).union(suspects.join(frequent, key, "left_anti").join(repeated, key))
    dropped = found.where(~F.col("doc_id").eqNullSafe(F.col("last"))).groupBy(*OWNER).agg(F.collect_set("hash").alias("dropped"))
    schema = result_schema(rows, "n_lines long, n_dropped long, kept string")

    def cut(text: bytes, dropped: list[int] | None) -> tuple[int, int, bytes]:
        if not dropped:
            return text.count(b"\n") + 1, 0, text
        gone, lines = set(dropped), text.split(b"\n")
        kept = [line for line, key in zip(lines, keys_of(text, least_length))
                if key is None or int.from_bytes(digest_of(key)[:8], "little", signed=True) not in gone]
        return len(lines), len(lines) - len(kept), b"\n".join(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for part in steps(batch, "text"):
                results = [cut(text or b"", gone) for text, gone in zip(
                    part.column("text").to_pylist(), part.column("dropped").to_pylist())]
                n_lines, n_dropped, kept = zip(*results)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_lines), pa.array(n_dropped), pa.array(kept, pa.binary()).cast(pa.string())],
                    schema=arrow)

    return rows.join(dropped, OWNER, "left").select("doc_id", "text", "dropped").mapInArrow(run, schema)
