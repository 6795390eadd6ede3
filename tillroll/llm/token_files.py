"""Compressed files of token ids in document order.

Documents are sorted by id over the whole table, tokenized, and closed with an
end id. Each task gathers its documents' ids into segments. A segment is one
row of the files (Parquet, so that Spark commits whole files only and any
executor can read any of them): the ids it starts and ends with, a frequency
table taken from all of its ids, and range-coded blocks that share the table
and decode independently of each other.

Null and empty texts consist of the end id alone. Documents with the same id
follow each other in the order of their texts. An empty table gives no
segments.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string
from tokenizers import Tokenizer

from tillroll.llm import range_coding
from tillroll.llm.arrow import id_and_text, steps
from tillroll.llm.pretokens import cut, symbol_bytes

#: Ids in a segment and in a block; a long document may exceed the first.
SEGMENT_IDS, BLOCK_IDS = 1 << 22, 1 << 20
#: Distinct pieces a worker remembers before it starts anew.
REMEMBERED = 1_000_000

SEGMENT = """part int, start_in_part long, n_ids long, doc_ids array<long>, lengths array<long>, frequencies binary,
blocks array<struct<n_ids: long, lanes: int, words: binary, places: array<long>, states: binary, checksum: long>>"""


class PieceIds:
    """Ids of a tokenizer's pieces, each distinct piece tokenized once.

    Pieces have numbers, and the ids of all pieces lie one after another, so the
    ids of many texts are gathered at once. The key of a piece is its text
    without the space before it, or a tuple of its text if it has none.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.specials = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        space = next(symbol for symbol, byte in symbol_bytes().items() if byte == 0x20)
        self.after_space = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.after_space[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(space)]] = True
        self.forget()

    def forget(self) -> None:
        self.number: dict[str | tuple[str], int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.bounds = np.zeros(1, dtype=np.int64)
        self.remember([(content,) for content in self.specials], np.array(list(self.specials.values()), dtype=np.uint32),
                      np.arange(len(self.specials)))

    def remember(self, keys: list, ids: np.ndarray, starts: np.ndarray) -> None:
        """Give numbers to new pieces, whose ids begin at ``starts``."""
        self.number.update(zip(keys, range(len(self.number), len(self.number) + len(keys))))
        self.bounds = np.concatenate([self.bounds[:-1], len(self.ids) + starts, [len(self.ids) + len(ids)]])
        self.ids = np.concatenate([self.ids, ids])

    def tokenize(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def learn(self, new: set[str | tuple[str]]) -> None:
        """Tokenize most new pieces in one text, and cut its ids where a space begins one."""
        plain = [key for key in new if isinstance(key, str) and key and not key[-1].isspace() and " " not in key]
        ids = self.tokenize(" " + " ".join(plain)) if plain else np.zeros(0, dtype=np.uint32)
        starts = np.flatnonzero(self.after_space[ids])
        if len(starts) == len(plain):  # else a piece holds an unusual blank
            self.remember(plain, ids, starts)
            new = new.difference(plain)
        if new:
            keys = list(new)
            found = [self.tokenize(key[0] if isinstance(key, tuple) else " " + key) for key in keys]
            lengths = np.array([len(ids) for ids in found])
            self.remember(keys, np.concatenate(found), np.cumsum(lengths) - lengths)

    def keys(self, text: str, specials: tuple[str, ...]) -> list[str | tuple[str]]:
        """The pieces of a text, the special tokens in it included."""
        for i, content in enumerate(specials):
            if content in text:
                first, *others = (self.keys(part, specials[i + 1:]) for part in text.split(content))
                return first + [key for part in others for key in ((content,), *part)]
        first, pieces = cut(text)
        return [(first,), *pieces] if first else pieces

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        if len(self.number) > REMEMBERED:
            self.forget()
        pieces = [self.keys(text, tuple(self.specials)) for text in texts]
        count = sum(map(len, pieces))
        keys = list(chain.from_iterable(pieces))
        numbers = np.fromiter(map(self.number.get, keys, repeat(-1)), dtype=np.int64, count=count)
        unknown = np.flatnonzero(numbers < 0).tolist()
        if unknown:
            new = [keys[i] for i in unknown]
            self.learn(set(new))
            numbers[unknown] = [self.number[key] for key in new]
        first, lengths = self.bounds[numbers], self.bounds[numbers + 1] - self.bounds[numbers]
        ends = np.cumsum(lengths)
        packed = self.ids[np.repeat(first - ends + lengths, lengths) + np.arange(int(lengths.sum()))].tobytes()
        cuts = (4 * np.append(0, ends)[np.cumsum([0, *map(len, pieces)])]).tolist()
        return [packed[first:last] for first, last in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def _pieces(definition: str) -> PieceIds:
    return PieceIds(definition)


def _segment(part: int, start: int, doc_ids: list, packed: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(packed), dtype=np.uint32)
    frequency = range_coding.frequencies(np.bincount(ids))
    table = range_coding.Table(frequency)
    blocks = [range_coding.encode(ids[i:i + BLOCK_IDS], table) for i in range(0, len(ids), BLOCK_IDS)]
    return {"part": part, "start_in_part": start, "n_ids": len(ids), "doc_ids": doc_ids,
            "lengths": [len(p) // 4 for p in packed], "frequencies": zlib.compress(frequency.tobytes(), 1), "blocks": blocks}


def token_segments(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, partitions: int | None = None,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The segments of ``docs`` in ascending order of id, one per row.

    ``tokenizer`` is the JSON file of a byte-level byte-pair tokenizer, by
    default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = _parse_datatype_string(SEGMENT)
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, part = to_arrow_schema(schema), TaskContext.get().partitionId()
        doc_ids, packed, held, start = [], [], 0, 0
        for batch in batches:
            for step in steps(batch, "text"):
                pieces = _pieces(definition)
                texts = [(text or b"").decode("utf-8", "replace") for text in step.column("text").to_pylist()]
                for doc_id, ids in zip(step.column("doc_id").to_pylist(), pieces.encode(texts)):
                    doc_ids.append(doc_id)
                    packed.append(ids + end)
                    held += len(packed[-1]) // 4
                    if held >= SEGMENT_IDS:
                        yield pa.RecordBatch.from_pylist([_segment(part, start, doc_ids, packed)], schema=arrow)
                        doc_ids, packed, held, start = [], [], 0, start + held
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_segment(part, start, doc_ids, packed)], schema=arrow)

    rows = id_and_text(docs, id_column, text_column)
    return rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, schema)


def write_token_files(docs: DataFrame, path: str, **options) -> None:
    """Write the segments of ``docs`` to a new folder."""
    token_segments(docs, **options).write.option("compression", "none").parquet(path)


def segment_ids(segment: dict) -> np.ndarray:
    """All ids of a segment."""
    table = range_coding.Table(np.frombuffer(zlib.decompress(segment["frequencies"]), dtype=np.uint32))
    return np.concatenate([range_coding.decode(block, table) for block in segment["blocks"]])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Per document in the files: where its ids start among all ids, how many it has, and their checksum.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    ``with_ids`` adds the ids themselves.
    """
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_in_part"))  # a row per task that wrote
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n_in_part").over(before), F.lit(0)).alias("part_start"))
    schema = _parse_datatype_string("doc_id long, start long, n_tokens long, ids_crc32 long"
                                    + ", ids array<long>" * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for i in range(batch.num_rows):
                (segment,) = batch.slice(i, 1).to_pylist()
                ids = segment_ids(segment)
                lengths = np.array(segment["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                spans = list(zip((ends - lengths).tolist(), ends.tolist()))
                packed = memoryview(ids.astype("<u4").tobytes())
                columns = [segment["doc_ids"], segment["part_start"] + segment["start_in_part"] + ends - lengths, lengths,
                           [zlib.crc32(packed[4 * first:4 * last]) for first, last in spans],
                           *([[ids[first:last] for first, last in spans]] if with_ids else [])]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return segments.join(starts, "part").mapInArrow(run, schema)
