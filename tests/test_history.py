"""Earnings history, price gaps, drift and calibration."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatcast.operators import models
from beatcast.operators.history import earnings_history
from beatcast.plans import history_jobs, stages
from compare import mismatches, run_sql

CASES = [
    (history_jobs.earnings_history_features, history_jobs.EARNINGS_HISTORY_SQL, ["ticker", "fiscal_year", "fiscal_quarter"]),
    (history_jobs.feature_drift_report, history_jobs.FEATURE_DRIFT_SQL, ["column_name", "value"]),
    (history_jobs.price_refetch_plan, history_jobs.PRICE_REFETCH_SQL, ["symbol", "from_date"]),
]


@pytest.mark.parametrize("job, reference, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, small_dir, odd_dir, job, reference, key):
    for folder in (small_dir, odd_dir):
        expected = run_sql(folder, reference)
        assert len(expected) > 0
        assert mismatches(job(spark, folder), expected, key) == []


def test_history_of_releases_on_one_day_and_without_a_date(spark):
    # Made-up releases: (fiscal quarter, date, eps, estimate, beat).
    made_up = [(1, dt.date(2010, 1, 5), 1.5, 1.0, 1), (2, dt.date(2010, 4, 5), 1.0, 2.0, 0),
               (3, dt.date(2010, 4, 5), 3.0, 1.0, 1), (4, None, 1.0, 0.0, 1)]
    rows = spark.createDataFrame(
        [("AAA", 2010, *r) for r in made_up],
        "ticker string, fiscal_year int, fiscal_quarter int, date date, eps double, wallstreet_estimates double, beat int",
    )
    got = {r.fiscal_quarter: r[5:] for r in earnings_history(rows).collect()}
    assert got == {1: (0, None, 0, None), 2: (1, 1, 1, 0.5), 3: (1, 1, 1, 0.5), 4: (0, None, 0, None)}


def test_calibration_covers_the_holdout(spark, mid_dir):
    holdout = models.with_split(stages.examples(spark, mid_dir)).where(F.col("split") == "holdout")
    size, beats = holdout.agg(F.count(F.lit(1)), F.sum("target")).first()
    rows = history_jobs.beat_probability_calibration(spark, mid_dir).collect()
    assert {r.model for r in rows} == set(models.MODEL_NAMES)
    for name in models.MODEL_NAMES:
        own = [r for r in rows if r.model == name]
        assert sum(r.examples for r in own) == size
        assert sum(r.examples * r.beat_share for r in own) == pytest.approx(beats)
        assert all(r.tenth / 10 - 1e-9 <= r.mean_probability <= r.tenth / 10 + 0.1 + 1e-9 for r in own)


def test_history_model_predicts_every_quarter(spark, mid_dir):
    out = history_jobs.earnings_history_model(spark, mid_dir).toPandas()
    features = stages.features(spark, mid_dir).select("ticker", "yr", "qtr", "target")
    assert mismatches(features, out[["ticker", "yr", "qtr", "target"]], ["ticker", "yr", "qtr"]) == []
    train = out[out.split == "train"]
    majority = max(train.target.mean(), 1 - train.target.mean())
    for name in ("flags", "history"):
        assert set(out[f"{name}_prediction"]) <= {0.0, 1.0}
        if len(train) >= 500:
            assert (train[f"{name}_prediction"] == train.target).mean() >= majority - 0.02
