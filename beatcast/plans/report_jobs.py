"""Runnable report and extra-feature jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast import settings
from beatcast.operators import extra_features, reports
from beatcast.operators.features import quarterly_features
from beatcast.operators.prices import classify_price_rows, with_bar_keys
from beatcast.operators.releases import rejected_release_files, release_versions
from beatcast.plans import stages
from beatcast.plans.workspace import save_job_table
from beatcast.sources.legacy import import_legacy_releases
from beatcast.sources.tables import LEGACY_RELEASE_FILES, PRICE_ROWS, RELEASE_FILES, WATCHLIST, read_table
from beatcast.sources.watchlist import watchlist_symbols


def beat_rate_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beats, ties, misses and zero estimates per ticker over the labelled releases."""
    return reports.beat_rate_by_ticker(stages.labelled_releases(spark, data_dir))


def beat_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled releases that beat, per fiscal year and quarter."""
    return reports.beat_rate_by_period(stages.labelled_releases(spark, data_dir))


def release_recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's releases ranked newest fiscal period first."""
    return reports.release_recency(stages.releases(spark, data_dir))


def release_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal quarters missing between each ticker's first and last release.

    Releases that belong to no fiscal quarter are written aside with the reason.
    """
    releases = stages.releases(spark, data_dir)
    save_job_table(reports.periodless_releases(releases), data_dir, "release_gap_report", "set_aside")
    return reports.release_gaps(releases)


def release_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each release with the time it was valid; rejected files are written aside."""
    files = read_table(spark, data_dir, RELEASE_FILES)
    save_job_table(rejected_release_files(files), data_dir, "release_revision_history", "quarantine")
    return save_job_table(release_versions(files), data_dir, "release_revision_history", "versions")


def estimate_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal year, whether Wall Street or the crowd came closer to the reported earnings."""
    return reports.estimate_comparison(stages.releases(spark, data_dir))


def release_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder-looking release dates and release dates without trading, per ticker."""
    return reports.release_date_quality(stages.releases(spark, data_dir), stages.bars(spark, data_dir))


def asof_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars attached to each labelled release by the as-of join, and their date span."""
    return reports.asof_coverage(
        stages.labelled_releases(spark, data_dir), stages.labelled_bars(spark, data_dir)
    )


def excluded_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases and bars that the fiscal-year exclusion removes, per ticker."""
    return reports.excluded_release_impact(
        stages.releases(spark, data_dir), stages.bars(spark, data_dir),
        stages.labelled_bars(spark, data_dir),
    )


def ingest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per ticker at every stage from raw price rows to feature rows."""
    raw = with_bar_keys(read_table(spark, data_dir, PRICE_ROWS)).select(F.col("bar_ticker").alias("ticker"))
    return reports.stage_counts({
        "raw_rows": raw,
        "bars": stages.bars(spark, data_dir),
        "releases": stages.releases(spark, data_dir),
        "labelled_releases": stages.labelled_releases(spark, data_dir),
    }, stages.labelled_bars(spark, data_dir), {"bars": "labelled_bars", "features": "feature_rows"})


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watch-listed symbol, its bar, release and feature row counts."""
    symbols = watchlist_symbols(read_table(spark, data_dir, WATCHLIST)).select("symbol")
    counts = reports.stage_counts({
        "bars": stages.bars(spark, data_dir),
        "releases": stages.releases(spark, data_dir),
    }, stages.labelled_bars(spark, data_dir), {"features": "feature_rows"})
    joined = symbols.join(counts, symbols["symbol"] == counts["ticker"], "left")
    return joined.select(
        "symbol", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("bars", "releases", "feature_rows")]
    )


def download_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days delivered by several downloads and whether their prices disagree."""
    return reports.download_overlap(read_table(spark, data_dir, PRICE_ROWS))


def bar_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw price row accounted for: kept, or set aside with its reason.

    The set-aside rows are written with their reason and counted from there; the rest of
    all rows was kept.
    """
    rows = read_table(spark, data_dir, PRICE_ROWS)
    set_aside = classify_price_rows(rows).where(F.col("reason") != "kept")
    written = save_job_table(set_aside, data_dir, "bar_quarantine_report", "set_aside", ["reason"])
    reasons = written.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    kept = reasons.select(F.lit("kept").alias("reason"), (-F.col("n")).alias("n")).unionByName(
        rows.agg(F.lit("kept").alias("reason"), F.count(F.lit(1)).alias("n"))
    )
    counts = reasons.unionByName(kept).groupBy("reason").agg(F.sum("n").alias("row_count"))
    return counts.where(F.col("row_count") > 0)


def flag_rates_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of feature rows with each flag and the target set, per fiscal year."""
    return reports.flag_rates_by_year(stages.features(spark, data_dir))


def approx_daily_ticker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct tickers with a bar on each trading day."""
    return reports.approx_daily_tickers(read_table(spark, data_dir, PRICE_ROWS))


def volume_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile daily volume per ticker."""
    return reports.volume_quantiles(stages.bars(spark, data_dir))


def surprise_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the earnings surprise per fiscal year."""
    return reports.surprise_quantiles(stages.labelled_releases(spark, data_dir))


def release_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases of the JSON downloads compared with the older labelled CSV files."""
    legacy, _ = import_legacy_releases(read_table(spark, data_dir, LEGACY_RELEASE_FILES))
    filled = legacy.na.fill(0.0, ["eps", "wallstreet_estimates", "estimize_estimates"]).where(
        ~F.col("fiscal_year").isin(list(settings.EXCLUDED_FISCAL_YEARS))
    )
    return reports.reconcile_releases(stages.labelled_releases(spark, data_dir), filled)


def three_day_rise_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and fiscal quarter, whether most bars ended three straight rises."""
    return extra_features.three_day_rise(stages.labelled_bars(spark, data_dir))


def price_volume_rise_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and fiscal quarter, bars on which both price and volume rose."""
    return extra_features.price_volume_rise_days(stages.labelled_bars(spark, data_dir))


def obv_up_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and fiscal quarter, bars on which on-balance volume rose."""
    return extra_features.obv_up_days(stages.labelled_bars(spark, data_dir))


def generated_feature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority flags over a grid of indicators (SMA, EMA, momentum) and periods."""
    return save_job_table(
        extra_features.feature_grid(stages.labelled_bars(spark, data_dir)),
        data_dir, "generated_feature_grid", "features",
    )


def custom_quarterly_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built-in features plus a caller-defined signal, here ``close_upper_half``.

    The example signal is 1 on bars that close in the upper half of the day's range
    (``close - low > high - close``); any 0/1 column over the bar and built-in signal
    columns can be passed the same way.
    """
    signal = F.col("close") - F.col("low") > F.col("high") - F.col("close")
    return quarterly_features(
        stages.labelled_bars(spark, data_dir), extra_signals={"close_upper_half": signal}
    )
