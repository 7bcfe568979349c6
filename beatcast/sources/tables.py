"""Readers of the landed tables.

A data folder holds one Parquet table per landed input, ``<folder>/<name>.parquet``:

* ``watchlist``            -- screen lists of symbols to track.
* ``price_rows``           -- daily price rows as delivered by the price downloader.
* ``release_files``        -- one JSON payload per earnings-release download.
* ``legacy_release_files`` -- whole text of older labelled release CSV files.
* ``training_lines``       -- archived training-set text lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WATCHLIST = "watchlist"
PRICE_ROWS = "price_rows"
RELEASE_FILES = "release_files"
LEGACY_RELEASE_FILES = "legacy_release_files"
TRAINING_LINES = "training_lines"

# Declared column types of the landed tables, in file order.
SCHEMAS = {
    WATCHLIST: "symbol string, screen string, added_at timestamp",
    PRICE_ROWS: (
        "fetch_id bigint, ticker string, trade_date string, open double, high double, "
        "low double, close double, volume bigint, adj_close double, fetched_at timestamp"
    ),
    RELEASE_FILES: "file_path string, fetched_at timestamp, http_status int, payload string",
    LEGACY_RELEASE_FILES: "file_name string, content string",
    TRAINING_LINES: "file_name string, line_no int, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
