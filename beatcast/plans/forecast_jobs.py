"""Runnable jobs that train on the feature table itself and look at price moves.

The archived examples answer how good a model can be; these jobs answer what it says about
the companies at hand: a full model build, a forecast of every next release, a replay of
past years, and how stocks moved across their release days.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatcast import settings
from beatcast.functions.columns import majority, safe_ratio
from beatcast.functions.partitions import spread
from beatcast.operators import models
from beatcast.operators.asof import attach_next_release
from beatcast.operators.features import BUILT_IN_FLAGS, with_daily_signals
from beatcast.operators.prices import usable_bars
from beatcast.plans import stages
from beatcast.plans.model_jobs import model_path
from beatcast.plans.workspace import save_job_table

QUARTER = ("ticker", "yr", "qtr")


def price_reaction(releases: DataFrame, bars: DataFrame) -> DataFrame:
    """Closes around each release day: the last one before it and the first one after it.

    Releases and bars are scanned together per ticker, forwards and backwards. On the
    release day itself the release comes first, so that day's bar is on neither side.
    """
    bar = F.struct("date", "close")
    given = bars.where(F.col("close").isNotNull())
    both = releases.select("ticker", "date", F.struct("fiscal_year", "fiscal_quarter", "beat").alias("release")).unionByName(
        given.select("ticker", "date", bar.alias("bar")), allowMissingColumns=True
    )
    both = spread(both, "ticker", source=bars)
    is_bar = F.col("release").isNull()

    def nearest(direction):
        seen = Window.partitionBy("ticker").orderBy(direction, is_bar).rowsBetween(Window.unboundedPreceding, -1)
        return F.when(F.col("date").isNotNull(), F.last("bar", ignorenulls=True).over(seen))

    around = both.withColumn("before", nearest(F.col("date").asc())).withColumn("after", nearest(F.col("date").desc()))
    change = F.try_divide(F.col("after.close").cast("double"), F.col("before.close").cast("double")) - 1
    return around.where(~is_bar).select(
        "ticker", "release.fiscal_year", "release.fiscal_quarter", "date", "release.beat",
        F.col("before.date").alias("date_before"), F.col("before.close").alias("close_before"),
        F.col("after.date").alias("date_after"), F.col("after.close").alias("close_after"), change.alias("reaction"),
    )


def release_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stock moved across its release days, next to whether it beat."""
    return price_reaction(stages.labelled_releases(spark, data_dir), stages.bars(spark, data_dir))


def upcoming_features(bars: DataFrame, releases: DataFrame) -> DataFrame:
    """The flags of every ticker's running quarter: the bars that lead to its next release.

    A ticker has a next release if its newest bar has one; then all of its bars do, and the
    indicators see the whole series.
    """
    dated = releases.withColumn("release_date", F.col("date"))
    attached = attach_next_release(bars, dated, release_columns=("fiscal_year", "fiscal_quarter", "release_date"))
    flags = [majority(signal).alias(name) for name, signal in BUILT_IN_FLAGS.items()]
    quarters = with_daily_signals(attached).groupBy("ticker", "fiscal_year", "fiscal_quarter", "release_date").agg(
        F.count(F.lit(1)).alias("bars"), F.max("date").alias("last_bar"), *flags
    )
    newest = usable_bars(bars).groupBy("ticker").agg(F.max("date").alias("last_bar"))
    return quarters.join(newest, ["ticker", "last_bar"]).select(
        "ticker", F.col("fiscal_year").alias("yr"), F.col("fiscal_quarter").alias("qtr"), "release_date", "bars",
        *settings.FEATURE_FLAGS,
    )


def upcoming_beat_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each ticker's next release will beat the estimate, by the archive's forest."""
    path = model_path(spark, data_dir, "beat_prediction", "rf")
    forest = models.saved_or_fitted("rf", path, stages.examples(spark, data_dir))
    rows = upcoming_features(stages.bars(spark, data_dir), stages.releases(spark, data_dir))
    return save_job_table(models.predict(forest, rows), data_dir, "upcoming_beat_forecast", "forecast")


def _holdout_report(scored: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """One row per model over rows with ``label`` and a prediction column for each name."""
    long = scored.select("label", F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(f"prediction_{name}").alias("prediction")) for name in names
    ])).alias("p")).select("label", "p.*")
    cell = lambda label, prediction: F.count_if((F.col("label") == label) & (F.col("prediction") == prediction))
    counts = long.groupBy("model").agg(
        F.count(F.lit(1)).alias("holdout_rows"), cell(0, 0).alias("true_negatives"), cell(0, 1).alias("false_positives"),
        cell(1, 0).alias("false_negatives"), cell(1, 1).alias("true_positives"),
    )
    right = {0: "true_negatives", 1: "true_positives"}
    missed = {0: "false_positives", 1: "false_negatives"}
    accuracy = (F.col(right[0]) + F.col(right[1])) / F.col("holdout_rows")
    columns = ["model", "holdout_rows", accuracy.alias("accuracy"), right[0], missed[0], missed[1], right[1]]
    for c in (0, 1):
        hits, others = F.col(right[c]), F.col(missed[1 - c])
        support = hits + F.col(missed[c])
        columns += [
            safe_ratio(hits, hits + others).alias(f"precision_{c}"),
            safe_ratio(hits, support).alias(f"recall_{c}"),
            safe_ratio(2 * hits, hits + others + support).alias(f"f1_{c}"),
            support.alias(f"support_{c}"),
        ]
    return counts.select(*columns)


def _with_three_models(spark: SparkSession, data_dir: str, job: str, split: DataFrame) -> DataFrame:
    """Train the three models on the training part, save them, and predict every row with the saved ones."""
    train, scored = split.where(F.col("split") == "train"), models.with_label(split)
    for name in models.MODEL_NAMES:
        path = model_path(spark, data_dir, job, name)
        models.fit(name, train).write().overwrite().save(path)
        scored = models.predict(models.saved_model(spark, path), scored).withColumnRenamed("prediction", f"prediction_{name}")
    return scored


def model_scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, confusion counts and per-class figures of the three models on one holdout."""
    split = models.with_split(stages.examples(spark, data_dir)).cache()
    scored = _with_three_models(spark, data_dir, "model_scoring_report", split)
    report = _holdout_report(scored.where(F.col("split") == "holdout"), models.MODEL_NAMES)
    saved = save_job_table(report, data_dir, "model_scoring_report", "report")
    split.unpersist()
    return saved


def beat_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features from the landed tables, three models trained on them, and their predictions."""
    features = save_job_table(stages.features(spark, data_dir), data_dir, "beat_model_build", "features")
    scored = _with_three_models(spark, data_dir, "beat_model_build", models.with_split(features, key=QUARTER))
    saved = save_job_table(scored, data_dir, "beat_model_build", "predictions")
    report = _holdout_report(saved.where(F.col("split") == "holdout"), models.MODEL_NAMES)
    save_job_table(report, data_dir, "beat_model_build", "report")
    return saved.select(*QUARTER, "target", "split", *[F.col(f"prediction_{name}").alias(name) for name in models.MODEL_NAMES])


def beat_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each past release predicted from the years before it, with how the stock then moved.

    Also writes the mean reaction after predicted beats and after the others, per year and
    overall. Release years number a few dozen at most; their fits run side by side.
    """
    moved = release_price_reaction(spark, data_dir).select(
        "ticker", F.col("fiscal_year").alias("yr"), F.col("fiscal_quarter").alias("qtr"),
        F.col("date").alias("release_date"), "reaction",
    )
    features = stages.features(spark, data_dir, strict=True).join(moved, list(QUARTER))
    examples = save_job_table(
        features.withColumn("release_year", F.year("release_date")), data_dir, "beat_forecast_backtest", "examples"
    )
    years = sorted(r[0] for r in examples.select("release_year").distinct().collect())

    def predicted(year: int) -> DataFrame:
        model = models.fit("logistic", examples.where(F.col("release_year") < year))
        return models.predict(model, examples.where(F.col("release_year") == year))

    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(predicted, years[1:]))
    scored = examples.withColumn("prediction", F.lit(None).cast("double")).limit(0)
    for part in parts:
        scored = scored.unionByName(part)
    saved = save_job_table(scored, data_dir, "beat_forecast_backtest", "predictions")
    figures = [F.count("reaction").alias("releases"), F.avg("reaction").alias("mean_reaction")]
    overall = saved.groupBy("prediction").agg(*figures)  # without a release year
    report = saved.groupBy("release_year", "prediction").agg(*figures).unionByName(overall, allowMissingColumns=True)
    save_job_table(report, data_dir, "beat_forecast_backtest", "mean_reactions")
    return saved.select(*QUARTER, "release_date", "target", "prediction", "reaction")
