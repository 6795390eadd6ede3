"""Running a function over the texts of a table, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Text bytes handled at a time within a task; a longer text is handled alone.
STEP_BYTES = 2 << 20


def steps(batch: pa.RecordBatch, column: str, step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` holding about ``step_bytes`` of ``column`` each, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    step = np.cumsum(sizes) // step_bytes
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield batch.slice(first, last - first)


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns the operators read, the text as its UTF-8 bytes; null stays null."""
    return docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("binary").alias("text"))


def result_schema(docs: DataFrame, fields: str) -> StructType:
    """``doc_id`` as in ``docs``, then ``fields`` (DDL)."""
    return StructType([StructField("doc_id", docs.schema["doc_id"].dataType),
                       *_parse_datatype_string(fields).fields])


def map_texts(docs: DataFrame, kernel: Callable[[list[bytes | None]], Sequence], fields: str,
              id_column: str = "doc_id", text_column: str = "text", step_bytes: int = STEP_BYTES) -> DataFrame:
    """One row per row of ``docs``: its id and the columns ``kernel`` returns for the texts.

    ``kernel`` gets the texts of a slice of rows as bytes (None for null) and
    returns one sequence per field, in the order of ``fields``.
    """
    rows = id_and_text(docs, id_column, text_column)
    schema = result_schema(rows, fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for part in steps(batch, "text", step_bytes):
                columns = kernel(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(values, field.type) for values, field
                                              in zip(columns, list(arrow)[1:], strict=True))],
                    schema=arrow)

    return rows.mapInArrow(run, schema)


def sha256_hex(column) -> F.Column:
    """Lower-case hex digest of a string or binary column."""
    return F.sha2(column, 256)
