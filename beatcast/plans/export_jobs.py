"""Runnable export jobs: per-ticker CSV files and the headerless training set.

Each job writes its files under the session's work folder and returns the lines it
wrote, read back from the written files, so the result shows exactly what is on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from beatcast.functions.partitions import spread
from beatcast.operators.features import quarterly_features
from beatcast.plans import stages
from beatcast.plans.workspace import save_table, table_location
from beatcast.sources import csv_files
from beatcast.sources.tables import PRICE_ROWS, read_table


def _export(spark: SparkSession, data_dir: str, job: str, lines: DataFrame, header: str) -> DataFrame:
    path = table_location(spark, data_dir, job, "files")
    csv_files.write_ticker_files(lines, header, path)
    return csv_files.read_ticker_files(spark, path)


def quote_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars as one quote CSV file per ticker: header, then bars by date, prices at cents."""
    lines = csv_files.quote_lines(stages.bars(spark, data_dir))
    return _export(spark, data_dir, "quote_export", lines, csv_files.QUOTE_HEADER)


def quote_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quote files of the bar table, then read every file back into typed bars."""
    path = table_location(spark, data_dir, "quote_roundtrip", "files")
    csv_files.write_ticker_files(csv_files.quote_lines(stages.bars(spark, data_dir)), csv_files.QUOTE_HEADER, path)
    return csv_files.read_quote_files(spark, path)


def release_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases as one CSV file per ticker, newest fiscal period first, nulls as None."""
    lines = csv_files.release_lines(stages.releases(spark, data_dir))
    return _export(spark, data_dir, "release_csv_export", lines, csv_files.RELEASE_HEADER)


def release_csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the release files, then read every file back into typed releases."""
    path = table_location(spark, data_dir, "release_csv_export_roundtrip", "files")
    lines = csv_files.release_lines(stages.releases(spark, data_dir))
    csv_files.write_ticker_files(lines, csv_files.RELEASE_HEADER, path)
    return csv_files.read_release_files(spark, path)


def features_from_labelled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled bar files, then build the feature table from the files alone."""
    path = table_location(spark, data_dir, "features_from_labelled_files", "files")
    lines = csv_files.labelled_bar_lines(stages.labelled_bars(spark, data_dir))
    csv_files.write_ticker_files(lines, csv_files.LABELLED_BAR_HEADER, path)
    labelled_bars = csv_files.read_labelled_bar_files(spark, path)
    return quarterly_features(spread(labelled_bars, "ticker", source=read_table(spark, data_dir, PRICE_ROWS)))


def feature_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows as one header-first CSV file per ticker."""
    lines = csv_files.feature_lines(stages.features(spark, data_dir))
    out = _export(spark, data_dir, "feature_csv_export", lines, csv_files.FEATURE_HEADER)
    return out.select("ticker", "line")


def labelled_bar_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled bars as one header-first CSV file per ticker, in date order."""
    lines = csv_files.labelled_bar_lines(stages.labelled_bars(spark, data_dir))
    return _export(spark, data_dir, "labelled_bar_export", lines, csv_files.LABELLED_BAR_HEADER)


def training_set_location(spark: SparkSession, data_dir: str, name: str = "training_set") -> str:
    """Folder of the named training set under the session's work folder."""
    return table_location(spark, data_dir, "training_set_export", name)


def export_training_set(spark: SparkSession, data_dir: str, name: str = "training_set",
                        mode: str = "overwrite") -> DataFrame:
    """Write the feature table as one headerless CSV training set without tickers.

    The set is kept under the session's work folder (``training_set_location``).
    ``mode='overwrite'`` (the default) replaces it; ``mode='append'`` adds this run's
    lines after those already there. Returns the lines written by this run.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    target = training_set_location(spark, data_dir, name)
    run_lines = table_location(spark, data_dir, "training_set_export", f"runs/{uuid.uuid4().hex}")
    lines = save_table(csv_files.training_set_lines(stages.features(spark, data_dir)), run_lines)
    lines.write.mode(mode).text(target)
    return lines


def training_set_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headerless training set of the feature table, replacing any previous one."""
    return export_training_set(spark, data_dir)

