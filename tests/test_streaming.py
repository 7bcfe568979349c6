"""Streaming jobs reach the batch results when files land in several steps."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from beatcast.operators.prices import BAR_COLUMNS
from beatcast.plans import stages
from beatcast.plans.upsert_jobs import bar_table
from beatcast.sources.tables import read_table
from beatcast.streaming.features import quarter_rows, run_feature_stream
from beatcast.streaming.ingest import stream_latest_bars, stream_prices
from compare import mismatches

CUTOFF = "2016-03-01"


def land(spark, src, dst, late: bool):
    """Write the early (or late) downloads of price rows and release files as new files."""
    cond = F.col("fetched_at") >= F.lit(CUTOFF).cast("timestamp")
    for name in ("price_rows", "release_files"):
        df = read_table(spark, src, name).where(cond if late else ~cond)
        df.coalesce(1).write.mode("append").parquet(os.path.join(dst, f"{name}.parquet"))
    if not late:
        for name in ("watchlist", "legacy_release_files", "training_lines"):
            read_table(spark, src, name).write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_feature_stream_resumes_and_reaches_batch_result(spark, mid_dir, scratch):
    data = os.path.join(scratch, "landing")
    root, checkpoint = os.path.join(scratch, "tables"), os.path.join(scratch, "checkpoint")
    land(spark, mid_dir, data, late=False)
    run_feature_stream(spark, data, root, checkpoint)
    land(spark, mid_dir, data, late=True)
    state = run_feature_stream(spark, data, root, checkpoint)
    got = quarter_rows(state.features)
    assert mismatches(got, stages.features(spark, mid_dir).toPandas(), ["ticker", "yr", "qtr"]) == []


def test_price_stream_tolerates_repeated_files(spark, mid_dir, scratch):
    data = os.path.join(scratch, "landing")
    prices = read_table(spark, mid_dir, "price_rows")
    prices.coalesce(1).write.parquet(os.path.join(data, "price_rows.parquet"))
    table, checkpoint = os.path.join(scratch, "bars"), os.path.join(scratch, "checkpoint")
    stream_prices(spark, data, table, checkpoint)
    # The same rows land again as another file (a re-delivered download).
    prices.coalesce(1).write.mode("append").parquet(os.path.join(data, "price_rows.parquet"))
    stream_prices(spark, data, table, checkpoint)
    got = bar_table(spark, table).current().select(*BAR_COLUMNS)
    assert mismatches(got, stages.bars(spark, mid_dir).toPandas(), ["ticker", "date"]) == []


def test_latest_bars_follow_later_files(spark, mid_dir, scratch):
    data = os.path.join(scratch, "landing")
    table, checkpoint = os.path.join(scratch, "latest"), os.path.join(scratch, "checkpoint")
    for late in (True, False):  # the older downloads arrive last
        cond = F.col("fetched_at") >= F.lit(CUTOFF).cast("timestamp")
        rows = read_table(spark, mid_dir, "price_rows").where(cond if late else ~cond)
        rows.coalesce(1).write.mode("append").parquet(os.path.join(data, "price_rows.parquet"))
        latest = stream_latest_bars(spark, data, table, checkpoint)
    newest = stages.bars(spark, mid_dir).groupBy("ticker").agg(F.max_by(F.struct("date", "close", "volume"), "date").alias("bar"))
    got = latest.current().select("ticker", "date", "close", "volume")
    assert mismatches(got, newest.select("ticker", "bar.*").toPandas(), ["ticker"]) == []
