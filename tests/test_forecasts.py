"""Jobs that train on the feature table and look at price moves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatcast.plans import export_jobs, forecast_jobs, model_jobs, stages
from compare import mismatches

QUARTER = ["ticker", "yr", "qtr"]


def test_exported_files_read_back(spark, mid_dir):
    releases = stages.releases(spark, mid_dir).toPandas()
    got = export_jobs.release_csv_export_roundtrip(spark, mid_dir)
    assert mismatches(got, releases, ["ticker", "fiscal_year", "fiscal_quarter"]) == []
    features = stages.features(spark, mid_dir).toPandas()
    assert mismatches(export_jobs.features_from_labelled_files(spark, mid_dir), features, QUARTER) == []


def test_price_reaction_matches_brute_force(spark, mid_dir):
    bars = {}
    for r in stages.bars(spark, mid_dir).where("close IS NOT NULL").collect():
        bars.setdefault(r.ticker, []).append((r.date, r.close))
    got = forecast_jobs.release_price_reaction(spark, mid_dir).collect()
    assert len(got) == stages.labelled_releases(spark, mid_dir).count()
    for r in got:
        before = max((b for b in bars.get(r.ticker, []) if b[0] < r.date), default=(None, None))
        after = min((b for b in bars.get(r.ticker, []) if b[0] > r.date), default=(None, None))
        assert (r.date_before, r.close_before, r.date_after, r.close_after) == (*before, *after)
        if before[1] and after[1] is not None:
            assert r.reaction == pytest.approx(float(after[1]) / float(before[1]) - 1)
        else:
            assert r.reaction is None


def test_upcoming_releases_follow_the_newest_bar(spark, mid_dir):
    rows = forecast_jobs.upcoming_beat_forecast(spark, mid_dir).collect()
    usable = stages.bars(spark, mid_dir).dropna(subset=["open", "high", "low", "close", "volume"])
    newest = {r.ticker: r.d for r in usable.groupBy("ticker").agg(F.max("date").alias("d")).collect()}
    dates = {}
    for r in stages.releases(spark, mid_dir).collect():
        dates.setdefault(r.ticker, []).append(r.date)
    due = {t: min(d for d in dates[t] if d >= day) for t, day in newest.items() if max(dates.get(t, [dt.date.min])) >= day}
    assert {r.ticker: r.release_date for r in rows} == due
    assert all(r.prediction in (0, 1) and r.bars > 0 for r in rows)


def test_model_build_and_report(spark, mid_dir):
    built = forecast_jobs.beat_model_build(spark, mid_dir)
    expected = stages.features(spark, mid_dir).select(*QUARTER, "target").toPandas()
    assert mismatches(built.select(*QUARTER, "target"), expected, QUARTER) == []
    train = built.where("split = 'train'").agg(F.avg((F.col("tree") == F.col("target")).cast("int")), F.avg("target")).first()
    assert train[0] >= max(train[1], 1 - train[1])
    report = {r.model: r for r in forecast_jobs.model_scoring_report(spark, mid_dir).collect()}
    assert set(report) == {"logistic", "tree", "rf"}
    assert len({(r.holdout_rows, r.support_0, r.support_1) for r in report.values()}) == 1
    for r in report.values():
        cells = (r.true_negatives, r.false_positives, r.false_negatives, r.true_positives)
        assert sum(cells) == r.holdout_rows and r.accuracy == pytest.approx((cells[0] + cells[3]) / sum(cells))
        precision, recall = r.precision_1, r.recall_1
        assert r.f1_1 == pytest.approx(2 * precision * recall / (precision + recall) if precision + recall else 0)


def test_backtest_covers_all_but_the_first_release_year(spark, mid_dir):
    rows = forecast_jobs.beat_forecast_backtest(spark, mid_dir).collect()
    reaction = {(r.ticker, r.fiscal_year, r.fiscal_quarter): r for r in forecast_jobs.release_price_reaction(spark, mid_dir).collect()}
    features = stages.features(spark, mid_dir, strict=True).collect()
    years = {(r.ticker, r.yr, r.qtr): reaction[r.ticker, r.yr, r.qtr].date.year for r in features}
    assert {(r.ticker, r.yr, r.qtr) for r in rows} == {k for k, year in years.items() if year > min(years.values())}
    assert all(r.reaction == reaction[r.ticker, r.yr, r.qtr].reaction for r in rows)


def test_scoring_uses_the_saved_models(spark, small_dir, monkeypatch):
    for name in ("logistic", "tree", "rf"):
        model_jobs.train_named_model(spark, small_dir, name)
    monkeypatch.setattr(model_jobs.models, "fit", None)
    rows = model_jobs.batch_scoring(spark, small_dir)
    assert {r[0] for r in rows.select("model").distinct().collect()} == {"logistic", "tree", "rf"}
    target = stages.examples(spark, small_dir).select("file_name", "line_no", "target")
    checked = rows.join(target, ["file_name", "line_no"])
    assert checked.where((F.col("prediction") == F.col("target")).cast("int") != F.col("correct")).count() == 0
