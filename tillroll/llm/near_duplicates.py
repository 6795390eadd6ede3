"""Groups of documents whose word shingles are nearly the same.

Documents with equal shingle sets form a class, represented by its smallest
id; the rest of the work is on classes. Each class gets a SetSketch. Classes
that agree in a band of registers share a bucket. Links are then confirmed on
full shingle sets in two rounds:

1. every class of a bucket is compared with the bucket's smallest, which joins
   most of a group of copies without looking at its pairs;
2. where a bucket still holds several components, their classes are compared
   with each other if their sketches are likely to be near. Of the links found,
   only those that join components are passed on, fewer than there are classes.

A group may be of any size: comparisons are dealt out in blocks of bounded
size. With 32 bands of 4 registers, a pair at a similarity of 0.8 misses all
buckets once in ten million times; any other linked pair is joined.

Texts without words are linked with nothing. Rows with the same id count as one
document. A row without an id belongs to the component of its text and is never
the kept one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import set_sketch
from tillroll.llm.arrow import id_and_text, map_texts
from tillroll.llm.components import components
from tillroll.llm.rolling import mix
from tillroll.llm.shingles import shingle_sets
from tillroll.llm.storage import saved

BAND_REGISTERS = 4
#: Text bytes hashed at a time.
HASHED_BYTES = 1 << 20
#: Classes compared with each other at a time, and the bytes of their shingle sets (or one set, if that has more).
BLOCK, BLOCK_BYTES = 2048, 16 << 20
#: A sketch comparison may fall this far below the similarity asked for: more than four standard errors.
MARGIN = 0.16


def describe(docs: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: size of its shingle set, two checksums of the set and its sketch."""

    def kernel(texts: list[bytes | None]) -> list:
        sets = shingle_sets(texts, words)
        sums = [[int(mix(elements ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for elements in sets] for salt in (1, 2)]
        return [[len(elements) for elements in sets], *sums, [set_sketch.registers(elements).tobytes() for elements in sets]]

    return map_texts(docs, kernel, "n_shingles long, sum1 long, sum2 long, sketch binary", id_column, text_column,
                     HASHED_BYTES)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in ``keys`` (integers)."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(key).to_numpy(zero_copy_only=False) for key in keys])
        cuts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for first, end in zip(cuts, cuts[1:]):
            key = columns[:, first].tolist()
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, end - first))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def in_blocks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Bring rows of equal ``keys`` together, in runs."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def near(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets, in ascending order, have ``percent`` in 100 of all their shingles in common."""
    if len(left) > len(right):
        left, right = right, left
    if 100 * len(left) < percent * len(right):
        return False
    places = np.minimum(np.searchsorted(right, left), len(right) - 1)
    common = int(np.count_nonzero(right[places] == left))
    return 100 * common >= percent * (len(left) + len(right) - common)


def _set(elements: bytes) -> np.ndarray:
    return np.frombuffer(elements, dtype=np.uint64)


def links_to_hosts(tests: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between each test's ``id`` and its ``host``.

    ``tests`` also has ``part``: the tests of one host may be in many parts,
    each with a copy of the host's set.
    """
    keys = ["host", "part"]
    hosts = tests.select(*keys, F.col("host").alias("id"), F.lit(0).alias("is_test")).distinct()
    rows = hosts.union(tests.select(*keys, "id", F.lit(1).alias("is_test"))).join(sets, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, elements = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            found = []
            for current, id_, is_test, own in zip(*(batch.column(name) for name in ("host", "id", "is_test", "elements"))):
                if not is_test.as_py():
                    host, elements = current.as_py(), _set(own.as_py())
                elif near(elements, _set(own.as_py()), percent):
                    found.append((id_.as_py(), host))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], names=["a", "b"])

    return rows.repartition(*keys).sortWithinPartitions(*keys, "is_test").mapInArrow(run, "a long, b long")


def in_pairs_of_blocks(rows: DataFrame) -> DataFrame:
    """Deal the classes of each bucket into blocks, and bring every two blocks together.

    Each pair of blocks is a ``bucket``, ``first`` and ``second``; ``own`` is a row's own block.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")).drop("other")


PAIR = ["bucket", "first", "second"]


def with_likely_partners(placed: DataFrame, least: float) -> DataFrame:
    """The rows that have another component's class in their pair of blocks whose sketch is likely to be near."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, PAIR):
            component, count, own, first, second = (table.column(name).to_numpy() for name in (
                "component", "n_shingles", "own", "first", "second"))
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint16).reshape(len(own), -1)
            others = np.flatnonzero(own == second)
            partnered = np.zeros(len(own), dtype=bool)
            for i in np.flatnonzero(own == first):
                asked = others[component[others] != component[i]]
                likely = asked[set_sketch.likely(sketches[i], sketches[asked], count[i], count[asked], least)]
                partnered[likely] = True
                partnered[i] |= len(likely) > 0
            if partnered.any():
                yield from table.filter(pa.array(partnered)).combine_chunks().to_batches()

    return in_blocks(placed, PAIR).mapInArrow(run, placed.schema)


def joining_links(partnered: DataFrame, sets: DataFrame, percent: int, least: float) -> DataFrame:
    """Links (``a``, ``b``) that join components within each pair of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, PAIR):
            ids, component, count, own, first, second = (table.column(name).to_numpy() for name in (
                "id", "component", "n_shingles", "own", "first", "second"))
            component = component.copy()
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint16).reshape(len(ids), -1)
            elements = [_set(own_set) for own_set in table.column("elements").to_pylist()]
            others = np.flatnonzero(own == second)
            links = []
            for i in np.flatnonzero(own == first):
                asked = others[component[others] != component[i]]
                for j in asked[set_sketch.likely(sketches[i], sketches[asked], count[i], count[asked], least)]:
                    if component[i] != component[j] and near(elements[i], elements[j], percent):
                        component[component == component[j]] = component[i]
                        links.append((int(ids[i]), int(ids[j])))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], names=["a", "b"])

    return in_blocks(partnered.join(sets, "id"), PAIR).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``.

    Two documents are linked if at least ``percent`` in 100 of all their
    shingles of ``words`` words are in both. Ids are integers.
    """
    described = saved(describe(docs, words, id_column, text_column).withColumn("doc_id", F.col("doc_id").cast("long")), "sketches")
    classes = saved(described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("sum1", "sum2").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "classes")

    width = 2 * BAND_REGISTERS
    bands = F.transform(F.sequence(F.lit(0), F.lit(set_sketch.REGISTERS // BAND_REGISTERS - 1)),
                        lambda band: F.xxhash64(band, F.substring("sketch", band * width + 1, F.lit(width))))
    banded = classes.select("id", F.explode(bands).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("id").alias("host"), F.max("id").alias("last"), F.count("*").alias("n")).where("host < last")
    buckets = saved(banded.join(shared.select("bucket", "host", "n"), "bucket"), "buckets")

    wanted = buckets.select("id").distinct()
    texts = id_and_text(docs, id_column, text_column).withColumn("doc_id", F.col("doc_id").cast("long"))
    sets = saved(map_texts(texts.join(wanted, texts["doc_id"] == wanted["id"], "left_semi"),
                           lambda rows: [[elements.tobytes() for elements in shingle_sets(rows, words)]],
                           "elements binary", step_bytes=HASHED_BYTES).withColumnRenamed("doc_id", "id"), "shingle-sets")

    tests = buckets.where("id != host").groupBy("host", "id").agg(F.max("n").alias("n")).select(
        "host", "id", F.pmod(F.xxhash64("id"), F.floor(F.col("n") / BLOCK) + 1).alias("part"))
    links = saved(links_to_hosts(tests, sets, percent), "links")
    found = components(links).withColumnRenamed("node", "id")

    placed = saved(buckets.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")).join(
        classes.select("id", "n_shingles", "sketch"), "id"), "placed")
    blocks = F.floor(F.count("*") / BLOCK + 8 * F.sum("n_shingles") / BLOCK_BYTES) + 1
    several = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), blocks.alias("blocks"),
        F.count("*").alias("classes"), F.bit_xor(F.xxhash64("id")).alias("sum")).where("low < high")
    once = several.groupBy("classes", "sum").agg(F.min_by(F.struct("bucket", "blocks"), "bucket").alias("one")).select("one.*")
    least = percent / 100 - MARGIN
    pairs = in_pairs_of_blocks(placed.join(once, "bucket").select("bucket", "id", "component", "n_shingles", "sketch", "blocks"))
    partnered = saved(with_likely_partners(pairs, least), "partnered")
    found = components(links.union(joining_links(partnered, sets, percent, least)))

    of_class = classes.join(found, classes["id"] == found["node"], "left").select(
        "sum1", "sum2", F.coalesce("component", "id").alias("component"))
    return described.join(of_class, ["sum1", "sum2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(False)).alias("kept"))
