"""Lazy stage builders shared by the jobs.

Each builder reads the landed tables of a data folder and returns the DataFrame of one
stage of the workload, without running anything:

    price_rows --ingest--> bars ----------------------+
                                                      +--as-of--> labelled bars --> features
    release_files --ingest--> releases --label--> labelled releases

Jobs compose these builders, so every job plans its whole path from the landed tables
and Catalyst sees (and prunes) the complete plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from beatcast import settings
from beatcast.operators.asof import attach_next_release
from beatcast.operators.features import quarterly_features
from beatcast.operators.prices import ingest_prices
from beatcast.operators.releases import ingest_releases, label_releases
from beatcast.sources.tables import PRICE_ROWS, RELEASE_FILES, TRAINING_LINES, read_table
from beatcast.sources.training import parse_training_lines


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_prices(read_table(spark, data_dir, PRICE_ROWS))


def releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_releases(read_table(spark, data_dir, RELEASE_FILES))


def labelled_releases(
    spark: SparkSession,
    data_dir: str,
    excluded_years: Iterable[int] = settings.EXCLUDED_FISCAL_YEARS,
) -> DataFrame:
    return label_releases(releases(spark, data_dir), excluded_years)


def labelled_bars(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return attach_next_release(
        bars(spark, data_dir), labelled_releases(spark, data_dir), strict=strict
    )


def features(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return quarterly_features(labelled_bars(spark, data_dir, strict=strict))


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_training_lines(read_table(spark, data_dir, TRAINING_LINES))[0]
