"""Incremental loads: merge newly landed downloads into the bar and release tables.

Downloads arrive in deliveries (the runnable jobs merge one landing year after another).
Each is normalized exactly as in the full ingest and merged into a ``MergeTable``: a
stored version of a key is replaced only by a newer download, merging a delivery twice
changes nothing, and any order of deliveries ends in the same table as one full ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.operators.merge_tables import MergeTable
from beatcast.operators.prices import BAR_COLUMNS, date_rejects, ingest_prices
from beatcast.operators.releases import RELEASE_COLUMNS, newest_download_order, rejected_release_files, release_elements
from beatcast.plans.workspace import table_location
from beatcast.sources.tables import PRICE_ROWS, RELEASE_FILES, SCHEMAS, read_table

STORED_BAR_SCHEMA = (
    "ticker string, date date, open decimal(18,2), high decimal(18,2), low decimal(18,2), "
    "close decimal(18,2), volume bigint, fetched_at timestamp, fetch_id bigint"
)
STORED_RELEASE_SCHEMA = (
    "ticker string, date date, eps double, wallstreet_estimates double, estimize_estimates double, "
    "fiscal_year int, fiscal_quarter int, file_path string, fetched_at timestamp, pos int"
)


STORED_REJECT_SCHEMA = f"{SCHEMAS[PRICE_ROWS]}, reason string"
REJECTED_FILE_SCHEMA = "file_path string, ticker string, fetched_at timestamp, http_status int, reason string"


def bar_table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(
        spark, path, ["ticker", "date"],
        [F.col("fetched_at").desc(), F.col("fetch_id").desc()], STORED_BAR_SCHEMA,
    )


def release_table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(
        spark, path, ["ticker", "fiscal_year", "fiscal_quarter"], newest_download_order(),
        STORED_RELEASE_SCHEMA,
    )


def price_rejects(spark: SparkSession, path: str) -> MergeTable:
    """Price rows set aside for their date, one per download and trading day."""
    return MergeTable(spark, path, ["fetch_id", "trade_date"], [F.col("fetched_at").desc()], STORED_REJECT_SCHEMA)


def file_rejects(spark: SparkSession, path: str) -> MergeTable:
    """Release files that hold no array of releases."""
    return MergeTable(spark, path, ["file_path"], [F.col("fetched_at").desc()], REJECTED_FILE_SCHEMA)


def price_versions(price_rows: DataFrame) -> DataFrame:
    """Raw price rows normalized into bars that keep their download keys."""
    return ingest_prices(price_rows, keep_download=True)


def release_versions(release_files: DataFrame) -> DataFrame:
    """Release payloads parsed into release elements that keep their download keys."""
    return release_elements(release_files).select(*RELEASE_COLUMNS, "file_path", "fetched_at", F.col("pos").cast("int"))


def merge_price_rows(spark: SparkSession, table_path: str, price_rows: DataFrame) -> MergeTable:
    """Merge a delivery of price rows into the bar table at ``table_path``.

    Rows whose date does not parse or lies outside the span go to ``<table_path>/quarantine``.
    """
    table = bar_table(spark, table_path)
    table.merge(price_versions(price_rows))
    price_rejects(spark, f"{table_path}/quarantine").merge(date_rejects(price_rows))
    return table


def merge_release_files(spark: SparkSession, table_path: str, release_files: DataFrame) -> MergeTable:
    """Merge a delivery of release files; rejected files go to ``<table_path>/quarantine``."""
    table = release_table(spark, table_path)
    table.merge(release_versions(release_files))
    file_rejects(spark, f"{table_path}/quarantine").merge(rejected_release_files(release_files))
    return table


def _landing_years(rows: DataFrame) -> list[DataFrame]:
    """The rows of each landing year, a few at most, in order."""
    year = F.year("fetched_at")
    return [rows.where(year.eqNullSafe(r[0])) for r in rows.select(year.alias("y")).distinct().sort("y").collect()]


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars after merging one landing year of price downloads after another into the bar table."""
    table = bar_table(spark, table_location(spark, data_dir, "price_upsert", "bars"))
    for delivery in _landing_years(read_table(spark, data_dir, PRICE_ROWS)):
        merge_price_rows(spark, table.path, delivery).compact_if_needed()
    return table.current().select(*BAR_COLUMNS)


def release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases after merging one landing year of release payloads after another."""
    table = release_table(spark, table_location(spark, data_dir, "release_upsert", "releases"))
    for delivery in _landing_years(read_table(spark, data_dir, RELEASE_FILES)):
        merge_release_files(spark, table.path, delivery).compact_if_needed()
    return table.current().select(*RELEASE_COLUMNS)
