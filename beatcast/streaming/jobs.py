"""Runnable streaming jobs: each processes everything landed so far and returns its table.

Checkpoints and tables live under the session's work folder, so running a job again
resumes from its checkpoint and only processes newly landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatcast.operators import models
from beatcast.operators.prices import BAR_COLUMNS
from beatcast.operators.releases import RELEASE_COLUMNS
from beatcast.plans import stages
from beatcast.plans.upsert_jobs import bar_table, release_table
from beatcast.plans.workspace import table_location
from beatcast.streaming.features import quarter_rows, run_feature_stream
from beatcast.streaming.ingest import (
    quarantine_counts,
    stored_raw_prices,
    stream_latest_bars,
    stream_prices,
    stream_raw_prices,
    stream_releases,
)


def _paths(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    return table_location(spark, data_dir, job, "tables"), table_location(spark, data_dir, job, "checkpoint")


def streaming_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar table kept current from the price-row stream."""
    tables, checkpoint = _paths(spark, data_dir, "streaming_price_ingest")
    stream_prices(spark, data_dir, f"{tables}/bars", checkpoint)
    return bar_table(spark, f"{tables}/bars").current().select(*BAR_COLUMNS)


def streaming_release_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release table kept current from the release-payload stream."""
    tables, checkpoint = _paths(spark, data_dir, "streaming_release_ingest")
    stream_releases(spark, data_dir, f"{tables}/releases", checkpoint)
    return release_table(spark, f"{tables}/releases").current().select(*RELEASE_COLUMNS)


def latest_bar_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's most recent trading-day bar, from the price-row stream."""
    tables, checkpoint = _paths(spark, data_dir, "latest_bar_per_ticker")
    latest = stream_latest_bars(spark, data_dir, f"{tables}/latest", checkpoint)
    return latest.current().select("ticker", "date", "close", "volume")


def streaming_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price rows by what became of them, over every row received so far."""
    tables, checkpoint = _paths(spark, data_dir, "streaming_quarantine_counts")
    stream_raw_prices(spark, data_dir, f"{tables}/raw_rows", checkpoint)
    return quarantine_counts(stored_raw_prices(spark, f"{tables}/raw_rows"))


def streaming_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly features kept current from the price and release streams."""
    tables, checkpoint = _paths(spark, data_dir, "streaming_feature_refresh")
    state = run_feature_stream(spark, data_dir, tables, checkpoint)
    return quarter_rows(state.features)


def streaming_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beat predictions for every feature row, rescored whenever the row changes.

    The forest is trained on the archived examples and saved by the first run; every run
    loads that model and scores each refreshed feature row with it.
    """
    tables, checkpoint = _paths(spark, data_dir, "streaming_scoring")
    model_path = f"{tables}/model_rf"
    model = models.saved_or_fitted("rf", model_path, stages.examples(spark, data_dir))
    state = run_feature_stream(spark, data_dir, tables, checkpoint, model=model)
    return quarter_rows(state.predictions)
