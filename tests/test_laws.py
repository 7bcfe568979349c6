"""Queries without a single exact answer, checked against the laws their results obey."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from beatcast.plans import model_jobs, report_jobs, stages
from beatcast.streaming import jobs as streaming_jobs


def test_daily_ticker_estimates_within_tolerance(spark, mid_dir):
    est = {r.date: r.tickers for r in report_jobs.approx_daily_ticker_count(spark, mid_dir).collect()}
    exact = {r.date: r.n for r in stages.bars(spark, mid_dir).groupBy("date").agg(F.count("*").alias("n")).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        tolerance = 1 if n < 20 else 0.05 * n
        assert abs(est[day] - n) <= tolerance


def rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q * n + 0.01 * n + 1 and at_or_below >= q * n - 0.01 * n - 1


def test_volume_quantiles_rank_tolerance(spark, mid_dir):
    bars = stages.bars(spark, mid_dir).where(F.col("volume").isNotNull()).toPandas()
    for r in report_jobs.volume_quantiles_approx(spark, mid_dir).collect():
        vols = bars[bars.ticker == r.ticker].volume.tolist()
        assert r.bars == len(vols)
        assert r.p50_volume in vols and rank_ok(vols, r.p50_volume, 0.5)
        assert r.p90_volume in vols and rank_ok(vols, r.p90_volume, 0.9)


def test_surprise_quartiles_rank_tolerance(spark, mid_dir):
    labelled = stages.labelled_releases(spark, mid_dir).toPandas()
    labelled["s"] = labelled.eps - labelled.wallstreet_estimates
    for r in report_jobs.surprise_quantiles_approx(spark, mid_dir).collect():
        values = labelled[labelled.fiscal_year == r.fiscal_year].s.tolist()
        assert r.releases == len(values)
        for v, q in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)):
            assert rank_ok(values, v, q)


def test_feature_grid_agrees_with_built_in_flags(spark, mid_dir):
    grid = report_jobs.generated_feature_grid(spark, mid_dir).toPandas()
    built = stages.features(spark, mid_dir).toPandas()
    merged = grid.merge(built, on=["ticker", "yr", "qtr"], suffixes=("", "_b"))
    assert len(merged) == len(built) == len(grid)
    assert (merged.p_over_sma_20 == merged.p_over_20).all()
    assert (merged.p_over_ema_10 == merged.p_over_10_ema).all()
    assert (merged.target == merged.target_b).all()


def majority_share(labels):
    s = pd.Series(labels)
    return max((s == 1).mean(), (s == 0).mean())


@pytest.fixture(scope="module")
def big_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def test_holdout_accuracy_clears_the_majority_share(spark, big_dir):
    out = model_jobs.model_train_evaluate(spark, big_dir).toPandas()
    if len(out) >= 500:
        accuracy = (out.label == out.prediction).mean()
        assert accuracy >= majority_share(out.label) - 0.02


def test_model_comparison_laws(spark, big_dir):
    rows = {r.model: r for r in model_jobs.model_comparison(spark, big_dir).collect()}
    assert rows["logistic"].holdout_rows == rows["tree"].holdout_rows
    holdout = model_jobs.model_train_evaluate(spark, big_dir).toPandas()
    if rows["tree"].holdout_rows >= 500:
        floor = majority_share(holdout.label) - 0.02
        assert rows["logistic"].accuracy >= floor and rows["tree"].accuracy >= floor


def test_named_model_training_accuracy(spark, big_dir):
    out = model_jobs.model_train_by_name(spark, big_dir).toPandas()
    if len(out) >= 500:
        assert (out.label == out.prediction).mean() >= majority_share(out.label) - 0.02


def test_beat_prediction_rows_and_consistency(spark, mid_dir):
    pred = model_jobs.beat_prediction(spark, mid_dir).toPandas()
    feats = stages.features(spark, mid_dir).toPandas()
    merged = feats.merge(pred, on=["ticker", "yr", "qtr"], suffixes=("", "_p"))
    assert len(merged) == len(feats) == len(pred)
    assert (merged.target == merged.target_p).all()
    inputs = ["qtr", "up_day", "p_over_20", "p_over_10_ema", "p_mom_1", "v_mom_1"]
    assert (merged.groupby(inputs).prediction.nunique() == 1).all()


def test_streaming_scoring_is_consistent(spark, mid_dir):
    pred = streaming_jobs.streaming_scoring(spark, mid_dir).toPandas()
    feats = stages.features(spark, mid_dir).toPandas()
    merged = feats.merge(pred, on=["ticker", "yr", "qtr"], suffixes=("", "_p"))
    assert len(merged) == len(feats) == len(pred)
    inputs = ["qtr", "up_day", "p_over_20", "p_over_10_ema", "p_mom_1", "v_mom_1"]
    assert (merged.groupby(inputs).prediction.nunique() == 1).all()
