"""Loading the store: six tables read from Parquet with checked schemas.

A :class:`Store` bundles the six DataFrames the analyses read. Loading is
lazy apart from reading each file's schema, which Spark does from Parquet
footers on the driver; the rows are only read when a result is computed, and
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.schemas import STORE_KEYS, STORE_SCHEMAS, STORE_TABLES


class SchemaMismatch(ValueError):
    """A table's files do not hold the declared columns and types."""


@dataclass(frozen=True)
class Store:
    """The six store tables as DataFrames."""

    genre: DataFrame
    employee: DataFrame
    buyer: DataFrame
    track: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame
    clean_lines: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STORE_TABLES}

    def unique_lines(self) -> DataFrame:
        """Invoice lines taken once per invoice_line_id; see :func:`unique_lines`.

        When the store carries ``clean_lines`` (lines already de-duplicated
        and written, for example by a report run), those are used as they are.
        """
        if self.clean_lines is not None:
            return self.clean_lines
        return unique_lines(self.invoice_line)

    def with_clean_lines(self, lines: DataFrame) -> "Store":
        """The same store, reading already de-duplicated ``lines``."""
        return Store(**self.tables(), clean_lines=lines)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def check_schema(name: str, df: DataFrame, declared: T.StructType) -> DataFrame:
    """Return ``df`` with the declared columns in order, or raise SchemaMismatch.

    Every declared column must exist with exactly the declared type; extra
    columns in the files are ignored.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {_type_name(found[field.name])}, "
                            f"declared {_type_name(field.dataType)}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


# Footer schemas already read and checked in this process, keyed by the
# file's path, size, file count and modification time, so reloading an
# unchanged table does not read its footers again; any change to the files
# changes the key and the table is inferred and checked afresh.
_CHECKED: dict[tuple, T.StructType] = {}


def _signature(spark: SparkSession, path: str) -> tuple | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not fs.exists(hpath):
        return None
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (str(fs.makeQualified(hpath).toString()), summary.getLength(),
            summary.getFileCount(), status.getModificationTime())


def store_state(spark: SparkSession, root: str) -> str:
    """Paths, sizes and modification times of the six tables' files: another value once any table changes."""
    return repr([_signature(spark, table_path(root, name)) for name in STORE_TABLES])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one store table from ``<root>/<name>.parquet`` and check its schema.

    A missing file fails here, on the driver, before any job is planned.
    """
    path = table_path(root, name)
    key = _signature(spark, path)
    known = _CHECKED.get((name, key)) if key is not None else None
    if known is not None:
        return check_schema(name, spark.read.schema(known).parquet(path), STORE_SCHEMAS[name])
    df = spark.read.parquet(path)
    checked = check_schema(name, df, STORE_SCHEMAS[name])
    if key is not None:
        _CHECKED[(name, key)] = df.schema
    return checked


def load_store(spark: SparkSession, root: str) -> Store:
    """Read the six store tables under ``root``."""
    return Store(**{name: read_table(spark, root, name) for name in STORE_TABLES})


def unique_lines(invoice_line: DataFrame) -> DataFrame:
    """Invoice lines taken once per invoice_line_id.

    Repeated deliveries are identical copies of one row, so any copy may be
    kept. Copies are first removed within each task, then the survivors are
    shuffled on (invoice_id, invoice_line_id): a line delivered many times
    shrinks to one row per task before it moves, and a large invoice spreads
    over many tasks instead of landing in one.
    """
    return invoice_line.dropDuplicates(["invoice_id", "invoice_line_id"])


# SQL stating rows read and distinct keys of each table.
LOAD_STORE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
    f"CAST(count(DISTINCT {key}) AS BIGINT) AS distinct_keys FROM {name}"
    for name, key in STORE_KEYS.items())

# SQL stating the listing of a namespace holding only the six store views.
LIST_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS name, 'view' AS type" for name in STORE_TABLES)


def register_store(store: Store) -> None:
    """Register each store table as a temporary view under its own name."""
    for name, df in store.tables().items():
        df.createOrReplaceTempView(name)


def load_store_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load, check and register the store tables; report what was read.

    Returns one row per table: table_name, rows_read (rows in the files,
    repeated deliveries included) and distinct_keys (distinct non-NULL values
    of the table's key column). The counts are computed by Spark; each is a
    single aggregate over one scan of the key column.
    """
    store = load_store(spark, root)
    for name in STORE_TABLES:  # merging reads the schema of every file, and fails where types differ
        check_schema(name, spark.read.option("mergeSchema", "true").parquet(table_path(root, name)), STORE_SCHEMAS[name])
    register_store(store)
    parts = []
    for name, df in store.tables().items():
        key = STORE_KEYS[name]
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
