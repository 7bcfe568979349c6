"""Every job with an exactly stated result agrees with its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from beatcast.plans import export_jobs, ingest_jobs, model_jobs, refresh, report_jobs, upsert_jobs
from beatcast.plans import reference_sql as sql
from beatcast.streaming import jobs as streaming_jobs
from compare import mismatches, run_sql

CASES = [
    (ingest_jobs.price_ingest, sql.BARS_SQL, ["ticker", "date"]),
    (ingest_jobs.release_ingest, sql.RELEASES_SQL, ["ticker", "fiscal_year", "fiscal_quarter"]),
    (ingest_jobs.legacy_release_import, sql.LEGACY_RELEASES_SQL, ["ticker", "fiscal_year", "fiscal_quarter"]),
    (ingest_jobs.release_labelling, sql.LABELLED_RELEASES_SQL, ["ticker", "fiscal_year", "fiscal_quarter"]),
    (ingest_jobs.bar_release_asof, sql.LABELLED_BARS_SQL, ["ticker", "date"]),
    (ingest_jobs.quarterly_features, sql.FEATURES_SQL, ["ticker", "yr", "qtr"]),
    (ingest_jobs.features_strict_before_release, sql.FEATURES_STRICT_SQL, ["ticker", "yr", "qtr"]),
    (ingest_jobs.daily_indicators, sql.DAILY_INDICATORS_SQL, ["ticker", "date"]),
    (ingest_jobs.universe_scan, sql.UNIVERSE_SQL, ["symbol"]),
    (ingest_jobs.training_set_parse, sql.EXAMPLES_SQL, ["file_name", "line_no"]),
    (model_jobs.accuracy_score, sql.ACCURACY_SQL, ["examples"]),
    (model_jobs.confusion_counts, sql.CONFUSION_SQL, ["label", "prediction"]),
    (model_jobs.classification_report, sql.CLASSIFICATION_REPORT_SQL, ["class_name"]),
    (model_jobs.roc_area_hard, sql.ROC_AREA_SQL, ["roc_area"]),
    (model_jobs.pr_area_hard, sql.PR_AREA_SQL, ["pr_area"]),
    (model_jobs.flag_predictive_power, sql.FLAG_POWER_SQL, ["flag"]),
    (model_jobs.majority_baseline, sql.MAJORITY_BASELINE_SQL, ["yr"]),
    (model_jobs.label_ceiling_by_vector, sql.LABEL_CEILING_SQL,
     ["qtr", "up_day", "p_over_20", "p_over_10_ema", "p_mom_1", "v_mom_1"]),
    (model_jobs.training_line_counts, sql.TRAINING_LINE_COUNTS_SQL, ["file_name"]),
    (report_jobs.beat_rate_by_ticker, sql.BEAT_RATE_BY_TICKER_SQL, ["ticker"]),
    (report_jobs.beat_rate_by_period, sql.BEAT_RATE_BY_PERIOD_SQL, ["fiscal_year", "fiscal_quarter"]),
    (report_jobs.release_recency_rank, sql.RELEASE_RECENCY_SQL, ["ticker", "fiscal_year", "fiscal_quarter"]),
    (report_jobs.release_gap_report, sql.RELEASE_GAPS_SQL, ["ticker", "fiscal_year", "fiscal_quarter"]),
    (report_jobs.estimate_source_comparison, sql.ESTIMATE_COMPARISON_SQL, ["fiscal_year"]),
    (report_jobs.release_date_quality, sql.RELEASE_DATE_QUALITY_SQL, ["ticker"]),
    (report_jobs.asof_coverage, sql.ASOF_COVERAGE_SQL, ["ticker", "fiscal_year", "fiscal_quarter"]),
    (report_jobs.excluded_release_impact, sql.EXCLUDED_IMPACT_SQL, ["ticker"]),
    (report_jobs.ingest_row_counts, sql.INGEST_ROW_COUNTS_SQL, ["ticker"]),
    (report_jobs.universe_coverage, sql.UNIVERSE_COVERAGE_SQL, ["symbol"]),
    (report_jobs.download_overlap_audit, sql.DOWNLOAD_OVERLAP_SQL, ["ticker", "date"]),
    (report_jobs.bar_quarantine_report, sql.QUARANTINE_SQL, ["reason"]),
    (report_jobs.flag_rates_by_year, sql.FLAG_RATES_SQL, ["yr"]),
    (report_jobs.release_source_reconciliation, sql.RECONCILIATION_SQL, ["ticker", "fiscal_year", "fiscal_quarter"]),
    (report_jobs.three_day_rise_feature, sql.THREE_DAY_RISE_SQL, ["ticker", "yr", "qtr"]),
    (report_jobs.price_volume_rise_days, sql.PRICE_VOLUME_RISE_SQL, ["ticker", "yr", "qtr"]),
    (report_jobs.obv_up_days, sql.OBV_UP_DAYS_SQL, ["ticker", "yr", "qtr"]),
    (report_jobs.custom_quarterly_feature, sql.FEATURES_WITH_UPPER_HALF_SQL, ["ticker", "yr", "qtr"]),
    (report_jobs.generated_feature_grid, sql.FEATURE_GRID_SQL, ["ticker", "yr", "qtr"]),
    (export_jobs.quote_export, sql.QUOTE_LINES_SQL, ["ticker", "line_no"]),
    (export_jobs.quote_roundtrip, sql.BARS_SQL, ["ticker", "date"]),
    (export_jobs.feature_csv_export, sql.FEATURE_LINES_SQL, ["ticker", "line"]),
    (export_jobs.labelled_bar_export, sql.LABELLED_BAR_LINES_SQL, ["ticker", "line_no"]),
    (upsert_jobs.price_upsert, sql.BARS_SQL, ["ticker", "date"]),
    (upsert_jobs.release_upsert, sql.RELEASES_SQL, ["ticker", "fiscal_year", "fiscal_quarter"]),
    (refresh.earnings_feature_refresh, sql.WATCHED_FEATURES_SQL, ["ticker", "yr", "qtr"]),
    (streaming_jobs.streaming_price_ingest, sql.BARS_SQL, ["ticker", "date"]),
    (streaming_jobs.streaming_release_ingest, sql.RELEASES_SQL, ["ticker", "fiscal_year", "fiscal_quarter"]),
    (streaming_jobs.streaming_quarantine_counts, sql.QUARANTINE_SQL, ["reason"]),
    (streaming_jobs.streaming_feature_refresh, sql.FEATURES_SQL, ["ticker", "yr", "qtr"]),
    (streaming_jobs.latest_bar_per_ticker, sql.LATEST_BAR_SQL, ["ticker"]),
]


@pytest.mark.parametrize("job, reference, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, job, reference, key):
    expected = run_sql(small_dir, reference)
    assert mismatches(job(spark, small_dir), expected, key) == []


ODD_CASES = [c for c in CASES if c[0] in (
    ingest_jobs.price_ingest, ingest_jobs.release_ingest, ingest_jobs.quarterly_features,
    ingest_jobs.legacy_release_import, ingest_jobs.training_set_parse, report_jobs.bar_quarantine_report,
    report_jobs.download_overlap_audit, ingest_jobs.universe_scan,
)]


@pytest.mark.parametrize("job, reference, key", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, reference, key):
    expected = run_sql(odd_dir, reference)
    assert mismatches(job(spark, odd_dir), expected, key) == []


def test_training_set_lines_as_a_multiset(spark, small_dir):
    expected = sorted(run_sql(small_dir, sql.TRAINING_SET_LINES_SQL)["line"])
    got = sorted(r.line for r in export_jobs.training_set_export(spark, small_dir).collect())
    assert got == expected
