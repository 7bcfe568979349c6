"""Runnable evaluation and model jobs over the archived training examples.

The metric jobs score the examples with a stand-in prediction, the ``p_mom_1`` flag
(``label = target``), so the metric code can be checked and compared on real examples
without a model. The model jobs train ``pyspark.ml`` classifiers on the examples, save
them under the session's work folder and write their predictions and reports there.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast import settings
from beatcast.operators import metrics, models
from beatcast.plans import stages
from beatcast.plans.workspace import save_job_table, table_location
from beatcast.sources.tables import TRAINING_LINES, read_table
from beatcast.sources.training import line_kind, scoring_lines, with_line_fields

STAND_IN_PREDICTION = "p_mom_1"


def _stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.examples(spark, data_dir).select(
        F.col("target").alias("label"), F.col(STAND_IN_PREDICTION).alias("prediction")
    )


def accuracy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples, correct predictions and accuracy of the stand-in prediction."""
    return metrics.accuracy_summary(_stand_in_scores(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four (label, prediction) cells of the stand-in prediction, zeros included."""
    return metrics.confusion_table(_stand_in_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus the weighted average."""
    return metrics.classification_report(_stand_in_scores(spark, data_dir))


def roc_area_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the hard stand-in prediction."""
    return metrics.area_summary(_stand_in_scores(spark, data_dir)).select("roc_area")


def pr_area_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall area of the hard stand-in prediction."""
    return metrics.area_summary(_stand_in_scores(spark, data_dir)).select("pr_area")


def flag_predictive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the five flags as a lone predictor of the beat."""
    return metrics.flag_power(stages.examples(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting a beat, per year and overall."""
    return metrics.majority_baseline(stages.examples(spark, data_dir))


def label_ceiling_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beats and misses per distinct model input vector."""
    return metrics.label_ceiling(stages.examples(spark, data_dir))


def train_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every example assigned to ``train`` or ``holdout`` (80/20, seed 99); both parts written."""
    split = models.with_split(stages.examples(spark, data_dir))
    saved = save_job_table(split, data_dir, "train_holdout_split", "examples", ["split"])
    return saved.select("file_name", "line_no", "split")


def model_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest trained on the 80% part and scored on the 20% holdout.

    Writes the holdout predictions and a report with accuracy, confusion counts and the
    per-class report; returns the holdout predictions.
    """
    split = models.with_split(stages.examples(spark, data_dir)).cache()
    model = models.fit("rf", split.where(F.col("split") == "train"))
    scored = models.predict(model, models.with_label(split.where(F.col("split") == "holdout")))
    out = save_job_table(
        scored.select("file_name", "line_no", "label", "prediction"),
        data_dir, "model_train_evaluate", "holdout_predictions",
    )
    save_job_table(metrics.accuracy_summary(out), data_dir, "model_train_evaluate", "accuracy")
    save_job_table(metrics.confusion_table(out), data_dir, "model_train_evaluate", "confusion")
    save_job_table(metrics.classification_report(out), data_dir, "model_train_evaluate", "report")
    split.unpersist()
    return out


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression and a decision tree on one split, compared on the holdout."""
    split = models.with_split(stages.examples(spark, data_dir)).cache()
    train = split.where(F.col("split") == "train")
    holdout = models.with_label(split.where(F.col("split") == "holdout"))
    rows = []
    for name in ("logistic", "tree"):
        scored = models.predict(models.fit(name, train), holdout)
        counts = scored.agg(
            F.count(F.lit(1)).alias("holdout_rows"),
            *metrics.confusion_aggs(F.col("label"), F.col("prediction")),
        )
        rows.append(counts.select(
            F.lit(name).alias("model"), "holdout_rows",
            metrics.accuracy_expr().alias("accuracy"),
            metrics.roc_area_expr().alias("roc_area"),
            metrics.pr_area_expr().alias("pr_area"),
        ))
    result = save_job_table(rows[0].unionByName(rows[1]), data_dir, "model_comparison", "comparison")
    split.unpersist()
    return result


def model_path(spark: SparkSession, data_dir: str, job: str, name: str) -> str:
    return table_location(spark, data_dir, job, f"model_{name}")


def train_named_model(spark: SparkSession, data_dir: str, name: str = "rf", path: str | None = None) -> DataFrame:
    """Train the named model on all examples, save it at ``path``, and predict with the reloaded copy.

    ``path`` defaults to a folder under the session's work folder, which is replaced on a
    re-run; a caller's ``path`` must not exist yet and is never overwritten.
    """
    models.check_model_name(name)
    examples = stages.examples(spark, data_dir)
    fitted = models.fit(name, examples)
    if path is None:
        path = models.save_for(fitted, model_path(spark, data_dir, "model_train_by_name", name), examples)
    else:
        fitted.write().save(path)
    reloaded = PipelineModel.load(path)
    scored = models.predict(reloaded, models.with_label(examples))
    return scored.select("file_name", "line_no", "label", "prediction")


def model_train_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The random forest (name ``rf``) trained on all examples, saved and reloaded."""
    return train_named_model(spark, data_dir, "rf")


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every scorable line with the three saved models and report each accuracy.

    The models are those that ``train_named_model`` saved; one that was never trained on the
    archive's present examples is trained on all of them and saved first. The loaded models are applied one after another
    to the same rows, so scoring is a single pass; the result is unpivoted to one row per
    line and model.
    """
    rows = scoring_lines(read_table(spark, data_dir, TRAINING_LINES))
    examples = stages.examples(spark, data_dir)
    for name in models.MODEL_NAMES:
        path = model_path(spark, data_dir, "model_train_by_name", name)
        model = models.saved_or_fitted(name, path, examples)
        rows = models.predict(model, rows).withColumnRenamed("prediction", f"prediction_{name}")
    long = rows.select(
        "file_name", "line_no", "target",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("model"), F.col(f"prediction_{n}").alias("prediction"))
            for n in models.MODEL_NAMES
        ])).alias("p"),
    ).select(
        "file_name", "line_no", F.col("p.model").alias("model"), F.col("p.prediction").alias("prediction"),
        F.when(F.col("target").isNull(), F.lit(None))
        .otherwise((F.col("p.prediction") == F.col("target")).cast("int")).alias("correct"),
    )
    saved = save_job_table(long, data_dir, "batch_scoring", "predictions")
    accuracy = saved.groupBy("model").agg(
        F.count("correct").alias("scored"), F.avg("correct").alias("accuracy")
    )
    save_job_table(accuracy, data_dir, "batch_scoring", "accuracy")
    return saved


DEFAULT_FOREST_GRID = {"maxDepth": [3, 5], "numTrees": [10, 15], "maxBins": [32, 50]}


def cross_validated_search(
    spark: SparkSession, data_dir: str, grid: dict | None = None, folds: int = 3,
    seed: int = settings.SPLIT_SEED,
) -> DataFrame:
    """Random forest settings chosen by k-fold cross-validated accuracy.

    Folds come from a hash of the example key, so each example is in exactly one fold
    whatever the partitioning. The chosen setting is refit on all examples and saved.
    """
    grid = grid or DEFAULT_FOREST_GRID
    data = models.with_fold(models.with_label(stages.examples(spark, data_dir)), folds, seed).cache()
    forest = models.classifier("rf", seed=seed)
    builder = ParamGridBuilder()
    for param, values in grid.items():
        builder = builder.addGrid(forest.getParam(param), values)
    param_maps = builder.build()
    cv = CrossValidator(
        estimator=Pipeline(stages=[models.assembler(), forest]),
        estimatorParamMaps=param_maps,
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=folds, foldCol="fold", seed=seed, parallelism=4,
    )
    fitted = cv.fit(data)
    fitted.bestModel.write().overwrite().save(model_path(spark, data_dir, "cross_validated_search", "best"))
    scores = list(fitted.avgMetrics)
    best = max(range(len(scores)), key=lambda i: scores[i])
    names = [
        ",".join(f"{p.name}={pm[p]}" for p in sorted(pm, key=lambda p: p.name))
        for pm in param_maps
    ]
    rows = [(names[i], float(scores[i]), int(i == best)) for i in range(len(scores))]
    data.unpersist()
    return spark.createDataFrame(rows, "setting string, mean_accuracy double, chosen int")


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, logistic regression trained on earlier years and scored on that year.

    The years (a few dozen at most) are read first; the per-year fits are independent
    and run as concurrent Spark jobs.
    """
    examples = stages.examples(spark, data_dir).cache()
    years = sorted(r[0] for r in examples.select("yr").distinct().collect())

    def one_year(year: int) -> DataFrame:
        train = examples.where(F.col("yr") < year)
        test = models.with_label(examples.where(F.col("yr") == year))
        scored = models.predict(models.fit("logistic", train), test)
        return scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg("label").alias("beat_share"),
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        ).select(
            F.lit(year).cast("int").alias("yr"),
            F.lit(train.count()).cast("bigint").alias("train_rows"),
            "test_rows", "beat_share", "accuracy",
        ).collect()[0]

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(one_year, years[1:]))
    examples.unpersist()
    return spark.createDataFrame(
        [tuple(r) for r in rows],
        "yr int, train_rows bigint, test_rows bigint, beat_share double, accuracy double",
    )


def beat_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest trained on the archived examples applied to every quarterly feature row."""
    examples = stages.examples(spark, data_dir)
    model = models.fit("rf", examples)
    models.save_for(model, model_path(spark, data_dir, "beat_prediction", "rf"), examples)
    features = stages.features(spark, data_dir)
    scored = models.predict(model, features).select("ticker", "yr", "qtr", "target", "prediction")
    return save_job_table(scored, data_dir, "beat_prediction", "predictions")


def training_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file: lines, examples, set-aside lines and distinct example lines."""
    lines = with_line_fields(read_table(spark, data_dir, TRAINING_LINES))
    kind = line_kind(F.col("__fields"), F.col("__text"))
    staged = lines.withColumn("__example", kind == "example")
    return staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("__example").cast("bigint").alias("examples"),
        F.count_distinct(F.when(F.col("__example"), F.col("__text"))).alias("distinct_examples"),
    ).select(
        "file_name", "lines", "examples", (F.col("lines") - F.col("examples")).alias("set_aside"),
        "distinct_examples",
    )
