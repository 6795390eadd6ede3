"""Streaming jobs over the invoice and invoice line feeds.

Each feed is a folder of Parquet files read as a file stream with the
table's declared schema. Results leave each micro-batch through
``foreachBatch`` into a :class:`~tillroll.sources.storage.CommitLog`: the
batch's rows go to a new attempt folder, then the batch id is logged. A
batch found in the log is not written again, so replays after a stop never
double count, and readers see only committed batches.

Lines may be delivered again at any time. No stream keeps state for that: the
rows that a batch adds are stored, and later batches look their keys up there
(see :func:`commit_new_rows`).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import money
from tillroll.operators.baskets import track_albums, with_albums
from tillroll.session import stable_location
from tillroll.sources.schemas import STORE_SCHEMAS
from tillroll.sources.storage import CommitLog, is_folder
from tillroll.sources.store import read_table

# SQL stating the merged line table: each line id once, as delivered.
MERGE_INVOICE_LINES_SQL = """
SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM invoice_line
"""

# SQL stating lines per genre name with repeated deliveries ignored.
STREAMING_GENRE_COUNTS_SQL = """
WITH lines AS (SELECT DISTINCT invoice_line_id, track_id FROM invoice_line)
SELECT g.name AS genre, CAST(count(*) AS BIGINT) AS lines
FROM lines l LEFT JOIN track t ON t.track_id = l.track_id LEFT JOIN genre g ON g.genre_id = t.genre_id
GROUP BY g.name
"""

# SQL stating header sales per billing market and hour.
STREAMING_HOURLY_COUNTRY_REVENUE_SQL = """
SELECT date_trunc('hour', invoice_date) AS window_start, billing_country,
       CAST(count(*) AS BIGINT) AS invoices, CAST(sum(total) AS DOUBLE) AS sales
FROM invoice GROUP BY 1, 2
"""

# SQL stating each order with what has arrived of it.
STREAMING_ORDER_ASSEMBLY_SQL = """
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, unit_price * quantity AS amount FROM invoice_line),
per_invoice AS (SELECT invoice_id, count(*) AS lines, coalesce(sum(amount), 0) AS line_total FROM lines GROUP BY 1)
SELECT invoice_id, i.customer_id, i.invoice_date, CAST(i.total AS DOUBLE) AS header_total,
       CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(line_total, 0) AS DOUBLE) AS line_total,
       CASE WHEN i.customer_id IS NULL THEN 'no_header' WHEN lines IS NULL THEN 'no_lines' ELSE 'complete' END AS state
FROM invoice i FULL JOIN per_invoice USING (invoice_id)
"""

# SQL stating daily header sales per representative.
STREAMING_DAILY_REP_SALES_SQL = """
SELECT CAST(i.invoice_date AS DATE) AS day, b.support_rep_id,
       CAST(count(*) AS BIGINT) AS invoices, CAST(sum(i.total) AS DOUBLE) AS sales
FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
WHERE b.support_rep_id IS NOT NULL
GROUP BY 1, 2
"""

def _epoch():
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def feed(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of ``table`` under ``folder``.

    A table stored as a folder (``<table>.parquet/`` or ``<table>/``) is
    streamed file by file from that folder. Otherwise the table's files lie
    in ``folder`` itself, named ``<table>.parquet`` or ``<table>-<part>.parquet``
    as deliveries arrive, and are picked out by name. A batch takes all files
    that have arrived, or ``files_per_batch`` at most.
    """
    schema = STORE_SCHEMAS[table]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    for candidate in (f"{folder}/{table}.parquet", f"{folder}/{table}"):
        if is_folder(spark, candidate):
            return reader.parquet(candidate)
    return reader.option("pathGlobFilter", f"{table}{{,-*}}.parquet").parquet(folder)


def committed_sink(log: CommitLog):
    """A foreachBatch function writing each batch once, tagged with its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:012d}"
        if log.location_of(name) is None:
            log.write(name, batch.withColumn("_batch", F.lit(batch_id).cast("bigint")))
    return write


def committed_rows(spark: SparkSession, log: CommitLog, schema) -> DataFrame:
    """All committed batch rows (with ``_batch``), or an empty frame."""
    locations = [log.location_of(name) for name in sorted(log.names())
                 if name.startswith("batch-")]
    if not locations:
        tagged = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
        return spark.createDataFrame([], tagged)
    return spark.read.parquet(*locations)


def commit_parts(stream: DataFrame, per_batch: Callable[[DataFrame], DataFrame], log: CommitLog, checkpoint: str) -> None:
    """Commit ``per_batch`` of each batch available now; a batch repeated after a stop is found in the log and left out."""
    write = committed_sink(log)
    handle = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write(per_batch(batch), batch_id))
              .trigger(availableNow=True).start())
    handle.awaitTermination()


def new_rows(batch: DataFrame, keys: list[str], stored: list[str]) -> DataFrame:
    """The rows of a batch, one per ``keys``, that aren't in the folders ``stored`` yet.

    Of the stored rows only those between the batch's lowest and highest first
    key are read. Ids mostly rise from delivery to delivery, so these are few.
    """
    rows = batch.dropDuplicates(keys)
    if not stored:
        return rows
    low, high = batch.agg(F.min(keys[0]), F.max(keys[0])).first()
    known = batch.sparkSession.read.parquet(*stored).where(F.col(keys[0]).between(low, high)).select(
        *(F.col(key).alias(f"_{key}") for key in keys))
    return rows.join(known, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], "left_anti")


def commit_new_rows(stream: DataFrame, keys: list[str], log: CommitLog, checkpoint: str,
                    per_batch: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Commit the rows that each batch available now adds; rows with equal ``keys`` are copies.

    With ``per_batch``, the new rows are stored under a name of their own, and
    what it makes of them is committed as the batch. It reads them in the
    caller's session, where adaptive execution splits skewed joins.
    """
    write, kind = committed_sink(log), "rows" if per_batch else "batch"

    def commit(batch: DataFrame, batch_id: int) -> None:
        name = f"{kind}-{batch_id:012d}"
        if log.location_of(name) is None:
            stored = [log.location_of(other) for other in sorted(log.names()) if other.startswith(f"{kind}-")]
            rows = new_rows(batch, keys, stored)
            log.write(name, rows if per_batch else rows.withColumn("_batch", F.lit(batch_id).cast("bigint")))
        if per_batch:
            write(per_batch(log.spark.read.parquet(log.location_of(name))), batch_id)

    handle = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(commit).trigger(availableNow=True).start())
    handle.awaitTermination()


def merge_lines(spark: SparkSession, feed_folder: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge the line feed into a table keyed by invoice_line_id; return the table.

    Copies of a line are identical, so the first one stays, and a batch writes its new lines only.
    """
    log, schema = CommitLog(spark, out), STORE_SCHEMAS["invoice_line"]
    commit_new_rows(feed(spark, feed_folder, "invoice_line", files_per_batch), ["invoice_line_id"], log, f"{out}/_checkpoint")
    return committed_rows(spark, log, schema).select(*schema.names)


def genre_counts(spark: SparkSession, feed_folder: str, catalog_root: str, out: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Running distinct lines per genre name; returns the current counts.

    Each batch counts its new lines per track before they meet the catalogue,
    so a hit track is one row there. The batches' counts add up on reading.
    """
    track = read_table(spark, catalog_root, "track")
    genre = read_table(spark, catalog_root, "genre")
    names = (track.select("track_id", "genre_id")
             .join(genre.select("genre_id", F.col("name").alias("genre")), "genre_id")
             .select("track_id", "genre"))
    lines = feed(spark, feed_folder, "invoice_line", files_per_batch).select("invoice_line_id", "track_id")

    def counts(new: DataFrame) -> DataFrame:
        per_track = new.groupBy("track_id").agg(F.count(F.lit(1)).alias("lines"))
        return per_track.join(names, "track_id", "left").groupBy("genre").agg(F.sum("lines").alias("lines"))

    log = CommitLog(spark, out)
    commit_new_rows(lines, ["invoice_line_id"], log, f"{out}/_checkpoint", counts)
    parts = committed_rows(spark, log, T.StructType.fromDDL("genre string, lines long"))
    return parts.groupBy("genre").agg(F.sum("lines").alias("lines"))


def bundle_classification(spark: SparkSession, feed_folder: str, catalog_root: str, out: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Each invoice's whole-album flag, updated as its lines arrive; returns current flags.

    Every (invoice, track) pair counts once. A batch commits what the count
    test of classify_baskets needs of its new pairs: how many there are, the
    lowest track, how many have an album, the lowest and highest album and its
    size. These add up on reading.
    """
    albums = track_albums(read_table(spark, catalog_root, "track"))
    pairs = feed(spark, feed_folder, "invoice_line", files_per_batch).select("invoice_id", "track_id")

    def describe(new: DataFrame) -> DataFrame:
        return with_albums(new, albums).groupBy("invoice_id").agg(
            F.count(F.lit(1)).alias("pairs"), F.min("track_id").alias("first_track_id"), F.count("album_id").alias("with_album"),
            F.min("album_id").alias("lo"), F.max("album_id").alias("hi"), F.max("album_tracks").alias("size"))

    log = CommitLog(spark, out)
    commit_new_rows(pairs, ["invoice_id", "track_id"], log, f"{out}/_checkpoint", describe)
    parts = committed_rows(spark, log, T.StructType.fromDDL(
        "invoice_id long, pairs long, first_track_id long, with_album long, lo long, hi long, size long"))
    found = parts.groupBy("invoice_id").agg(
        F.min("first_track_id").alias("first_track_id"), F.sum("pairs").alias("pairs"), F.sum("with_album").alias("with_album"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("size").alias("size"))
    whole = (F.col("with_album") == F.col("pairs")) & (F.col("lo") == F.col("hi")) & (F.col("size") == F.col("pairs"))
    return found.select("invoice_id", "first_track_id", F.coalesce(whole, F.lit(False)).alias("album_purchase"))


def running_totals(stream: DataFrame, keys: list[str], log: CommitLog, checkpoint: str) -> DataFrame:
    """Invoices and header sales per ``keys`` over all of a feed; returns the current totals.

    ``stream`` has the keys and ``total``. Each batch commits its own counts
    and sums, and reading adds them up. So a row counts however late it comes,
    no state grows with the feed, and a batch repeated after a stop is found in
    the log and counts once.
    """
    def totals(rows: DataFrame, invoices, total) -> DataFrame:
        return rows.groupBy(*keys).agg(invoices.cast("bigint").alias("invoices"), F.sum(total).cast("decimal(28,2)").alias("total"))

    commit_parts(stream, lambda batch: totals(batch, F.count(F.lit(1)), money("total")), log, checkpoint)
    schema = stream.select(*keys, F.lit(0).cast("bigint").alias("invoices"), F.lit(0).cast("decimal(28,2)").alias("total")).schema
    return totals(committed_rows(stream.sparkSession, log, schema), F.sum("invoices"), F.col("total")).select(
        *keys, "invoices", F.col("total").cast("double").alias("sales"))


def hourly_country_revenue(spark: SparkSession, feed_folder: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Header sales per (hour, billing market); current table, late rows included."""
    hour = 3_600_000_000
    micros = F.timestamp_diff("MICROSECOND", _epoch(), F.col("invoice_date"))
    invoices = feed(spark, feed_folder, "invoice", files_per_batch).select(
        F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(hour)), _epoch()).alias("window_start"), "billing_country", "total")
    return running_totals(invoices, ["window_start", "billing_country"], CommitLog(spark, out), f"{out}/_checkpoint")


def daily_rep_sales(spark: SparkSession, feed_folder: str, catalog_root: str, out: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Header sales per (day, representative) of existing customers; current table, late rows included."""
    reps = (read_table(spark, catalog_root, "buyer").select("customer_id", "support_rep_id")
            .filter(F.col("support_rep_id").isNotNull()))
    invoices = (feed(spark, feed_folder, "invoice", files_per_batch).join(reps, "customer_id")
                .select(F.to_date("invoice_date").alias("day"), "support_rep_id", "total"))
    return running_totals(invoices, ["day", "support_rep_id"], CommitLog(spark, out), f"{out}/_checkpoint")


def order_assembly(spark: SparkSession, invoice_folder: str, line_folder: str, out: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Headers and lines of each order joined as they arrive, in any order; returns the current orders.

    Both feeds form one stream of parts; a header is its order's part without
    a line id. Each batch commits what its new parts add to their orders, and
    reading adds that up. So nothing depends on which part comes first or how
    late another follows.
    """
    headers = feed(spark, invoice_folder, "invoice", files_per_batch).select(
        "invoice_id", F.lit(None).cast("bigint").alias("invoice_line_id"), "customer_id", "invoice_date", "total",
        F.lit(None).cast("decimal(28,2)").alias("amount"))
    lines = feed(spark, line_folder, "invoice_line", files_per_batch).select(
        "invoice_id", "invoice_line_id", F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("timestamp_ntz").alias("invoice_date"), F.lit(None).cast("decimal(10,2)").alias("total"),
        (money("unit_price") * F.col("quantity")).cast("decimal(28,2)").alias("amount"))

    def added(parts: DataFrame, n_lines, n_headers) -> DataFrame:
        return parts.groupBy("invoice_id").agg(
            *(F.max(column).alias(column) for column in ("customer_id", "invoice_date", "total")),
            n_lines.alias("lines"), F.sum("amount").alias("amount"), n_headers.alias("headers"))

    log = CommitLog(spark, out)
    commit_new_rows(headers.union(lines), ["invoice_id", "invoice_line_id"], log, f"{out}/_checkpoint", lambda new: added(
        new, F.count("invoice_line_id"), F.count_if(F.col("invoice_line_id").isNull())))
    orders = added(committed_rows(spark, log, T.StructType.fromDDL(
        "invoice_id long, customer_id long, invoice_date timestamp_ntz, total decimal(10,2), lines long, amount decimal(38,2), headers long")),
        F.sum("lines"), F.sum("headers"))
    state = F.when(F.col("headers") == 0, "no_header").when(F.col("lines") == 0, "no_lines").otherwise("complete")
    return orders.select(
        "invoice_id", "customer_id", "invoice_date", F.col("total").cast("double").alias("header_total"), "lines",
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("line_total"), state.alias("state"))


# Jobs: the store folder is both the feed and the catalog; progress is kept
# under the checkpoint root so a rerun resumes instead of starting over.

#: Sets the folders of line streams apart from older ones, whose checkpoints hold state and can't be resumed.
STORED_KEYS = "stored-keys"


def merge_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """The line feed merged into one row per invoice_line_id."""
    return merge_lines(spark, root, stable_location(spark, "merge_invoice_lines", root, STORED_KEYS))


def streaming_genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running lines per genre name from the line feed."""
    return genre_counts(spark, root, root, stable_location(spark, "streaming_genre_counts", root, STORED_KEYS))


def streaming_bundle_classification(spark: SparkSession, root: str) -> DataFrame:
    """Whole-album flags kept current from the line feed."""
    return bundle_classification(spark, root, root,
                                 stable_location(spark, "streaming_bundle_classification", root, STORED_KEYS))


def streaming_hourly_country_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Hourly header sales per billing market from the invoice feed."""
    return hourly_country_revenue(spark, root,
                                  stable_location(spark, "streaming_hourly_country_revenue", root))


def streaming_daily_rep_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily header sales per representative from the invoice feed."""
    return daily_rep_sales(spark, root, root,
                           stable_location(spark, "streaming_daily_rep_sales", root))


def streaming_order_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Current orders from the invoice feed and the line feed."""
    return order_assembly(spark, root, root, stable_location(spark, "streaming_order_assembly", root, STORED_KEYS))
