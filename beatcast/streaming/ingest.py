"""Structured Streaming ingest of landed downloads into merge tables.

Landed tables are read as file streams. Every micro-batch is merged into a
``MergeTable`` inside ``foreachBatch``, so:

* late, out-of-order and repeated rows are harmless: the newest download of a key wins
  whenever it arrives, and a repeat is just another copy of the same version;
* a micro-batch replayed after a failure adds the same versions again, which changes
  nothing;
* a restarted query continues from its checkpoint without lost or doubled rows;
* the merge tables compact themselves once 20 deliveries are not covered by a snapshot,
  so reading the current table stays bounded as micro-batches accumulate.

Queries run with ``availableNow`` triggers: each run processes everything that has
landed, in bounded micro-batches, and stops; scheduling runs continuously keeps the
tables current. The same functions accept a ``processingTime`` trigger for a
long-running query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.operators.merge_tables import BATCH, MergeTable
from beatcast.operators.prices import classify_price_rows
from beatcast.plans.upsert_jobs import STORED_BAR_SCHEMA, merge_price_rows, merge_release_files, price_versions
from beatcast.sources.tables import SCHEMAS, table_path


# Files that one micro-batch takes at most, so that a backlog costs few merges.
MAX_FILES = 1000


def landed_stream(spark: SparkSession, data_dir: str, name: str, max_files: int = MAX_FILES) -> DataFrame:
    """A file stream over one landed table (a folder of files or a single file)."""
    path = table_path(data_dir, name)
    listing = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    single_file = len(listing) == 1 and listing[0][0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
) -> None:
    """Process everything that has landed with ``handler`` per micro-batch, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def with_batch_id(df: DataFrame, epoch_id: int) -> DataFrame:
    return df.withColumn(BATCH, F.lit(f"epoch-{epoch_id:08d}"))


def stream_prices(spark: SparkSession, data_dir: str, table_path_: str, checkpoint: str,
                  on_batch: Callable[[DataFrame], None] | None = None) -> None:
    """Merge every landed price row into the bar table at ``table_path_``.

    ``on_batch`` receives each merged micro-batch (raw rows), for follow-up work such
    as refreshing the features of the tickers it touched.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()  # read once for the table and the quarantine
        merge_price_rows(spark, table_path_, batch).compact_if_needed()
        if on_batch is not None:
            on_batch(batch)
        batch.unpersist()

    run_available(landed_stream(spark, data_dir, "price_rows"), handle, checkpoint, "price_rows_ingest")


def stream_releases(spark: SparkSession, data_dir: str, table_path_: str, checkpoint: str,
                    on_batch: Callable[[DataFrame], None] | None = None) -> None:
    """Merge every landed release payload into the release table at ``table_path_``."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()  # read once for the table and the quarantine
        merge_release_files(spark, table_path_, batch).compact_if_needed()
        if on_batch is not None:
            on_batch(batch)
        batch.unpersist()

    run_available(landed_stream(spark, data_dir, "release_files"), handle, checkpoint, "release_files_ingest")


def stream_raw_prices(spark: SparkSession, data_dir: str, store_path: str, checkpoint: str) -> None:
    """Keep every landed raw price row (each micro-batch in its own folder)."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        (
            with_batch_id(batch, epoch_id).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(store_path)
        )

    run_available(landed_stream(spark, data_dir, "price_rows"), handle, checkpoint, "raw_price_rows")


def stored_raw_prices(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMAS['price_rows']}, {BATCH} string").parquet(store_path).drop(BATCH)


def quarantine_counts(raw_rows: DataFrame) -> DataFrame:
    """Rows per reason over every raw row received so far."""
    return classify_price_rows(raw_rows).groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))


def latest_bar_table(spark: SparkSession, path: str) -> MergeTable:
    """One bar per ticker: that of the newest day, as its newest download has it."""
    newest_first = [F.col("date").desc(), F.col("fetched_at").desc(), F.col("fetch_id").desc()]
    return MergeTable(spark, path, ["ticker"], newest_first, STORED_BAR_SCHEMA)


def stream_latest_bars(spark: SparkSession, data_dir: str, path: str, checkpoint: str) -> MergeTable:
    """Keep the latest bar of every ticker; each micro-batch adds one row per ticker it names."""
    table = latest_bar_table(spark, path)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        versions = price_versions(batch)
        newest = versions.groupBy("ticker").agg(F.max_by(F.struct(*versions.columns), "date").alias("bar"))
        table.merge(newest.select("bar.*"))
        table.compact_if_needed()

    run_available(landed_stream(spark, data_dir, "price_rows"), handle, checkpoint, "latest_bars")
    return table
