"""Model settings, reproducible splits, save/load, planted rules and metric agreement."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from beatcast.operators import metrics, models
from beatcast.plans import model_jobs, stages


def planted(spark, n=600):
    """Examples whose target is exactly p_mom_1 (made up for the test)."""
    rows = []
    for i in range(n):
        q = i % 4 + 1
        flags = [(i >> b) & 1 for b in range(5)]
        rows.append(("planted.csv", i + 1, 2000 + i % 10, q, *flags, flags[3]))
    return spark.createDataFrame(
        rows,
        "file_name string, line_no int, yr int, qtr int, up_day int, p_over_20 int, "
        "p_over_10_ema int, p_mom_1 int, v_mom_1 int, target int",
    )


def test_settings_follow_the_workload(spark):
    lr = models.classifier("logistic")
    assert lr.getFitIntercept() is False and lr.getRegParam() == 0.0 and lr.getMaxIter() == 100
    tree = models.classifier("tree")
    assert (tree.getImpurity(), tree.getMaxDepth(), tree.getMaxBins()) == ("gini", 5, 32)
    rf = models.classifier("rf")
    assert (rf.getNumTrees(), rf.getMaxDepth(), rf.getMaxBins(), rf.getFeatureSubsetStrategy()) == (15, 5, 50, "auto")


def test_unknown_model_name_fails_before_reading(spark):
    with pytest.raises(ValueError):
        model_jobs.train_named_model(spark, "/nonexistent/folder", "svm")


def test_split_is_reproducible_disjoint_and_complete(spark, mid_dir):
    ex = stages.examples(spark, mid_dir)
    a = {(r.file_name, r.line_no): r.split for r in models.with_split(ex).collect()}
    b = {(r.file_name, r.line_no): r.split for r in models.with_split(ex.repartition(7)).collect()}
    assert a == b
    assert len(a) == ex.count()
    n = len(a)
    share = sum(1 for s in a.values() if s == "train") / n
    assert abs(share - 0.8) <= 3 * (0.16 / n) ** 0.5


@pytest.mark.parametrize("name", models.MODEL_NAMES)
def test_planted_rule_is_learned_and_survives_save_and_load(spark, scratch, name):
    data = planted(spark)
    model = models.fit(name, data)
    path = os.path.join(scratch, name)
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    first = models.predict(model, models.with_label(data)).select("line_no", "prediction")
    second = models.predict(again, models.with_label(data)).select("line_no", F.col("prediction").alias("p2"))
    joined = first.join(second, "line_no")
    assert joined.where(F.col("prediction") != F.col("p2")).count() == 0
    if name != "logistic":
        acc = metrics.accuracy_summary(models.predict(model, models.with_label(data))).collect()[0].accuracy
        assert acc == 1.0


def test_metrics_agree_with_spark_evaluators(spark, mid_dir):
    ex = stages.examples(spark, mid_dir)
    scored = ex.select(F.col("target").cast("double").alias("label"), F.col("p_mom_1").cast("double").alias("prediction"))
    ours = metrics.accuracy_summary(scored).collect()[0].accuracy
    theirs = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    assert ours == pytest.approx(theirs)
    areas = metrics.area_summary(scored).collect()[0]
    raw = scored.withColumn("raw", F.col("prediction"))
    roc = BinaryClassificationEvaluator(rawPredictionCol="raw", metricName="areaUnderROC").evaluate(raw)
    pr = BinaryClassificationEvaluator(rawPredictionCol="raw", metricName="areaUnderPR").evaluate(raw)
    assert areas.roc_area == pytest.approx(roc)
    assert areas.pr_area == pytest.approx(pr)


def test_holdout_evaluation_is_disjoint_from_training(spark, mid_dir):
    holdout = model_jobs.model_train_evaluate(spark, mid_dir)
    split = models.with_split(stages.examples(spark, mid_dir))
    train_keys = split.where(F.col("split") == "train").select("file_name", "line_no")
    assert holdout.join(train_keys, ["file_name", "line_no"]).count() == 0
    assert holdout.count() == split.where(F.col("split") == "holdout").count()


def test_batch_scoring_rows_and_consistency(spark, mid_dir):
    out = model_jobs.batch_scoring(spark, mid_dir)
    per_line = out.groupBy("file_name", "line_no").agg(F.count("model").alias("n"))
    assert per_line.where(F.col("n") != 3).count() == 0
    assert out.where(~F.col("prediction").isin(0.0, 1.0)).count() == 0


def test_saved_models_follow_their_examples(spark, small_dir, scratch, monkeypatch):
    fitted, fit = [], models.fit
    monkeypatch.setattr(models, "fit", lambda name, data: fitted.append(data.count()) or fit(name, data))
    examples = stages.examples(spark, small_dir)
    changed = examples.withColumn("target", F.when(F.col("line_no") == 2, 1 - F.col("target")).otherwise(F.col("target")))
    fewer = examples.where("line_no != 2")
    for data, fits in ((examples, 1), (examples.repartition(3), 1), (changed, 2), (fewer, 3), (examples, 3)):
        models.saved_or_fitted("tree", f"{scratch}/model", data)
        assert len(fitted) == fits


def test_walk_forward_never_trains_on_the_test_year(spark, mid_dir):
    rows = model_jobs.walk_forward_evaluation(spark, mid_dir).collect()
    ex = stages.examples(spark, mid_dir)
    for r in rows:
        assert r.train_rows == ex.where(F.col("yr") < r.yr).count()
        assert r.test_rows == ex.where(F.col("yr") == r.yr).count()
        assert 0.0 <= r.accuracy <= 1.0


def test_cross_validation_chooses_one_best_setting(spark, mid_dir):
    grid = {"maxDepth": [2, 4], "numTrees": [5]}
    rows = model_jobs.cross_validated_search(spark, mid_dir, grid=grid).collect()
    assert len(rows) == 2 and sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: r.mean_accuracy)
    assert best.chosen == 1 and all(0.0 <= r.mean_accuracy <= 1.0 for r in rows)
