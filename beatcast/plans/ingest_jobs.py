"""Runnable jobs from the landed tables to the feature table.

Every job takes a Spark session and a data folder, writes the tables it produces under
the session's work folder (see ``plans.workspace``) and returns the main one, read back
from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatcast.operators.features import quarterly_features as build_features
from beatcast.operators.indicators import daily_indicators as build_indicators
from beatcast.operators.prices import date_rejects
from beatcast.operators.releases import rejected_release_files
from beatcast.plans import stages
from beatcast.plans.workspace import save_job_table
from beatcast.sources.legacy import import_legacy_releases
from beatcast.sources.tables import (
    LEGACY_RELEASE_FILES,
    PRICE_ROWS,
    RELEASE_FILES,
    TRAINING_LINES,
    WATCHLIST,
    read_table,
)
from beatcast.sources.training import parse_training_lines
from beatcast.sources.watchlist import watchlist_symbols


def price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, adjusted bars, one per ticker and trading day, partitioned by ticker.

    Raw rows whose date does not parse or lies outside the span are written to a
    quarantine table with their reason.
    """
    raw = read_table(spark, data_dir, PRICE_ROWS)
    save_job_table(date_rejects(raw), data_dir, "price_ingest", "quarantine")
    # One writer task per ticker keeps one file per ticker folder; a ticker's bars are
    # bounded by the trading days in the span, so this exchange cannot skew.
    bars = stages.bars(spark, data_dir).repartition("ticker")
    return save_job_table(bars, data_dir, "price_ingest", "bars", ["ticker"])


def release_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed release per ticker and fiscal quarter, from the latest download.

    Error responses and bodies that are not a JSON array are quarantined with a reason.
    """
    files = read_table(spark, data_dir, RELEASE_FILES)
    save_job_table(rejected_release_files(files), data_dir, "release_ingest", "quarantine")
    return save_job_table(stages.releases(spark, data_dir), data_dir, "release_ingest", "releases")


def release_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases with estimates filled, excluded fiscal years dropped and the beat label."""
    return save_job_table(
        stages.labelled_releases(spark, data_dir), data_dir, "release_labelling", "labelled_releases"
    )


def legacy_release_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled releases from the older CSV files, both layouts; bad lines are rejected."""
    releases, rejected = import_legacy_releases(read_table(spark, data_dir, LEGACY_RELEASE_FILES))
    save_job_table(rejected, data_dir, "legacy_release_import", "rejected_lines")
    return save_job_table(releases, data_dir, "legacy_release_import", "labelled_releases")


def bar_release_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable bar with the fiscal period and beat of its ticker's next release."""
    return save_job_table(
        stages.labelled_bars(spark, data_dir), data_dir, "bar_release_asof", "labelled_bars"
    )


def quarterly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five majority-of-days flags and the beat target per ticker and fiscal quarter."""
    return save_job_table(
        build_features(stages.labelled_bars(spark, data_dir)), data_dir, "quarterly_features", "features"
    )


def features_strict_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly features where a release-day bar belongs to the next release."""
    return save_job_table(
        build_features(stages.labelled_bars(spark, data_dir, strict=True)),
        data_dir, "features_strict_before_release", "features",
    )


def daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMA(20), EMA(10), price and volume momentum per labelled bar."""
    return build_indicators(stages.labelled_bars(spark, data_dir))


def universe_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized watch-list symbols with their screens."""
    return watchlist_symbols(read_table(spark, data_dir, WATCHLIST))


def training_set_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed examples from archived training lines; other lines are set aside."""
    examples, aside = parse_training_lines(read_table(spark, data_dir, TRAINING_LINES))
    save_job_table(aside, data_dir, "training_set_parse", "set_aside")
    return save_job_table(examples, data_dir, "training_set_parse", "examples")
