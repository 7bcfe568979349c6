"""Readers of landed files in their download formats, producing the landed tables.

Downloads can also arrive as files rather than tables. These readers turn them into the
tables the jobs read (same columns as ``sources.tables.SCHEMAS``), taking what the files
do not carry from the file itself:

* daily prices: one CSV file per download, header ``Date,Open,High,Low,Close,Volume,Adj
  Close``, the ticker in the file name (``<TICKER>.csv``); ``fetch_id`` is a hash of the
  file path and ``fetched_at`` the file's modification time;
* release payloads: one JSON body per download (``<TICKER>.json``), kept as text;
* older labelled release CSV files and archived training-set files: kept as whole text
  or as numbered lines;
* a symbol list: one symbol per line (first field), the screen being the file name.

Each file is read by Spark's own file sources with ``_metadata`` for names and times, so
folders of any size are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.functions.columns import file_stem

PRICE_CSV_SCHEMA = (
    "Date string, Open double, High double, Low double, Close double, Volume bigint, "
    "`Adj Close` double"
)


def _whole_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    return (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .text(folder, wholetext=True)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )


def read_price_csv_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Price rows from per-download CSV files named after the ticker."""
    rows = (
        spark.read.schema(PRICE_CSV_SCHEMA)
        .option("header", True)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .csv(folder)
    )
    return rows.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("fetch_id"),
        file_stem(F.col("_metadata.file_name")).alias("ticker"),
        F.col("Date").alias("trade_date"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.col("Volume").alias("volume"),
        F.col("`Adj Close`").alias("adj_close"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )


def read_release_json_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Release payloads, one row per JSON file (a stored body was a successful call)."""
    files = _whole_files(spark, folder, glob)
    return files.select(
        "file_path",
        F.col("modified_at").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("payload"),
    )


def read_legacy_release_files(spark: SparkSession, folder: str, glob: str = "*_estimize*.csv") -> DataFrame:
    """Older labelled release CSV files as whole text."""
    files = _whole_files(spark, folder, glob)
    return files.select(F.concat(F.lit("estimize/"), F.col("file_name")).alias("file_name"), F.col("value").alias("content"))


def read_training_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Archived training-set files as numbered lines (line ends removed)."""
    files = _whole_files(spark, folder, glob)
    lines = files.select(
        "file_name",
        F.posexplode(F.split(F.regexp_replace("value", r"(\r\n|\r|\n)$", ""), r"\r\n|\n")).alias("pos", "line"),
    )
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_symbol_lists(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Watch-list lines from symbol files; the screen is the file name without extension."""
    files = _whole_files(spark, folder, glob)
    lines = files.select(
        file_stem(F.col("file_name")).alias("screen"),
        F.col("modified_at").alias("added_at"),
        F.explode(F.split("value", r"\r\n|\r|\n")).alias("line"),
    )
    return lines.select(
        F.element_at(F.split("line", ","), 1).alias("symbol"), "screen", "added_at"
    ).where(F.length(F.trim("symbol")) > 0)


def write_landed_tables(
    spark: SparkSession,
    out_dir: str,
    prices: str | None = None,
    releases: str | None = None,
    legacy: str | None = None,
    training: str | None = None,
    symbols: str | None = None,
) -> None:
    """Convert landed file folders into the tables of a new data folder at ``out_dir``.

    Existing tables are never replaced: writing to a table that already exists fails.
    """
    readers = {
        "price_rows": (prices, read_price_csv_files),
        "release_files": (releases, read_release_json_files),
        "legacy_release_files": (legacy, read_legacy_release_files),
        "training_lines": (training, read_training_files),
        "watchlist": (symbols, read_symbol_lists),
    }
    for table, (folder, reader) in readers.items():
        if folder:
            reader(spark, folder).write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{table}.parquet")
