"""Shuffle partitions keep their size when the tables grow."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from beatcast.functions import partitions
from beatcast.operators.asof import attach_next_release
from beatcast.operators.features import with_daily_signals
from beatcast.operators.prices import ingest_prices
from beatcast.operators.reports import download_overlap
from beatcast.plans.forecast_jobs import price_reaction
from beatcast.sources.tables import SCHEMAS

TICKERS, DAYS = 64, 30


@pytest.fixture
def price_rows(spark, tmp_path, monkeypatch):
    """Made-up price rows, two downloads of each ticker-day, in a folder with an odd name."""
    folder = str(tmp_path / "a b%20c")
    rows = spark.range(TICKERS * DAYS * 2).select(
        (F.col("id") % 2).alias("fetch_id"),
        F.concat(F.lit("T"), (F.col("id") / 2 % TICKERS).cast("int")).alias("ticker"),
        F.date_add(F.lit("2014-01-01"), (F.col("id") / 2 / TICKERS).cast("int")).cast("string").alias("trade_date"),
        *[F.lit(1.0).alias(c) for c in ("open", "high", "low", "close")],
        F.lit(1).cast("bigint").alias("volume"), (F.col("id") % 2 + 1.0).alias("adj_close"),
        F.timestamp_seconds("id").alias("fetched_at"),
    )
    rows.write.parquet(folder)
    written = spark.read.schema(SCHEMAS["price_rows"]).parquet(folder)
    monkeypatch.setattr(partitions, "PARTITION_BYTES", partitions.input_bytes(written) // 32)
    return written


def most_rows_in_a_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_tasks_hold_a_small_part_of_a_table(spark, price_rows):
    released = [(f"T{t}", datetime.date(2014, 1, 20), 2014, 1, 1) for t in range(TICKERS)]
    releases = spark.createDataFrame(released, "ticker string, date date, fiscal_year int, fiscal_quarter int, beat int")
    bars = ingest_prices(price_rows)
    assert bars.count() == TICKERS * DAYS
    assert most_rows_in_a_task(bars) < TICKERS * DAYS / 8
    signals = with_daily_signals(attach_next_release(bars, releases))
    assert signals.count() == TICKERS * 20
    assert most_rows_in_a_task(signals) < TICKERS * 20 / 4
    assert most_rows_in_a_task(price_reaction(releases, bars)) < TICKERS / 4


def test_overlapping_downloads_are_counted_in_small_tasks(price_rows):
    found = download_overlap(price_rows)
    assert most_rows_in_a_task(found) < TICKERS * DAYS / 8
    counts = found.select("downloads", "close_values", "adj_close_values", "latest_fetch_id").distinct().collect()
    assert [tuple(r) for r in counts] == [(2, 1, 2, 1)]
    assert found.count() == TICKERS * DAYS
