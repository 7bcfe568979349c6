"""Jobs that judge the models and their inputs: earnings history, calibration, drift, price gaps.

Each ``*_SQL`` constant states the result of the job after it for DuckDB, over the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatcast import settings
from beatcast.operators import metrics, models
from beatcast.operators.history import HISTORY_INPUTS, earnings_history
from beatcast.operators.refetch import market_days, refetch_stretches
from beatcast.plans import stages
from beatcast.plans.reference_sql import BARS_SQL, EXAMPLES_SQL, FEATURES_SQL, LABELLED_RELEASES_SQL, UNIVERSE_SQL
from beatcast.plans.workspace import save_job_table, table_location
from beatcast.sources.tables import WATCHLIST, read_table
from beatcast.sources.watchlist import watched_tickers

EARNINGS_HISTORY_SQL = f"""
WITH labelled AS MATERIALIZED ({LABELLED_RELEASES_SQL}), earlier AS (
    SELECT r.ticker, r.fiscal_year, r.fiscal_quarter, e.beat, e.eps - e.wallstreet_estimates AS surprise,
           row_number() OVER (PARTITION BY r.ticker, r.fiscal_year, r.fiscal_quarter
                              ORDER BY e.date DESC, e.fiscal_year DESC, e.fiscal_quarter DESC) AS age
    FROM labelled r JOIN labelled e ON e.ticker = r.ticker AND e.date < r.date
)
SELECT r.ticker, r.fiscal_year, r.fiscal_quarter, r.date, r.beat, count(e.age) AS prior_releases,
       max(e.beat) FILTER (e.age = 1) AS last_beat,
       CAST(coalesce(sum(e.beat) FILTER (e.age <= 4), 0) AS BIGINT) AS beats_in_4,
       max(e.surprise) FILTER (e.age = 1) AS last_surprise
FROM labelled r LEFT JOIN earlier e USING (ticker, fiscal_year, fiscal_quarter)
GROUP BY ALL
"""


def earnings_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's earnings record as it stood before every labelled release."""
    return earnings_history(stages.labelled_releases(spark, data_dir))


def earnings_history_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarter predicted by two forests, one of which also knows the earnings history.

    Both learn from the same 80% of the quarters. Saves the forests, the predictions and, for
    each forest, its accuracy, confusion counts and class report over the other quarters.
    """
    job = "earnings_history_model"
    history = earnings_history_features(spark, data_dir).select(
        "ticker", F.col("fiscal_year").alias("yr"), F.col("fiscal_quarter").alias("qtr"), *HISTORY_INPUTS
    )
    quarter = ["ticker", "yr", "qtr"]
    joined = stages.features(spark, data_dir).join(history, quarter, "left").na.fill(0, list(HISTORY_INPUTS))
    examples = save_job_table(models.with_split(joined, key=quarter), data_dir, job, "examples")
    train = models.with_label(examples.where(F.col("split") == "train"))
    scored = examples
    inputs = {"flags": settings.MODEL_INPUTS, "history": (*settings.MODEL_INPUTS, *HISTORY_INPUTS)}
    for name, columns in inputs.items():
        forest = Pipeline(stages=[models.assembler(columns), models.classifier("rf")]).fit(train)
        forest.write().overwrite().save(table_location(spark, data_dir, job, f"model_{name}"))
        scored = models.predict(forest, scored).withColumnRenamed("prediction", f"{name}_prediction")
    predictions = [f"{name}_prediction" for name in inputs]
    out = save_job_table(scored.select(*quarter, "target", "split", *predictions), data_dir, job, "predictions")
    for name in inputs:
        held_out = out.where(F.col("split") == "holdout").select(
            F.col("target").alias("label"), F.col(f"{name}_prediction").alias("prediction")
        )
        save_job_table(metrics.accuracy_summary(held_out), data_dir, job, f"{name}_accuracy")
        save_job_table(metrics.confusion_table(held_out), data_dir, job, f"{name}_confusion")
        save_job_table(metrics.classification_report(held_out), data_dir, job, f"{name}_report")
    return out


def beat_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and tenth of predicted probability, how many held-out companies really beat."""
    split = models.with_split(stages.examples(spark, data_dir)).cache()
    train, holdout = (split.where(F.col("split") == part) for part in ("train", "holdout"))
    probability = vector_to_array("probability")[1]
    scored = [
        models.fit(name, train).transform(holdout)
        .select(F.lit(name).alias("model"), "target", probability.alias("probability"))
        for name in models.MODEL_NAMES
    ]
    tenth = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    table = reduce(DataFrame.unionByName, scored).groupBy("model", tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("examples"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("target") == 1).cast("int")).alias("beat_share"),
    )
    saved = save_job_table(table, data_dir, "beat_probability_calibration", "calibration")
    split.unpersist()
    return saved


_COMPARED = ", ".join((*settings.MODEL_INPUTS, "target"))
FEATURE_DRIFT_SQL = f"""
WITH archive AS (UNPIVOT (SELECT {_COMPARED} FROM ({EXAMPLES_SQL})) ON {_COMPARED} INTO NAME column_name VALUE value),
fresh AS (UNPIVOT (SELECT {_COMPARED} FROM ({FEATURES_SQL})) ON {_COMPARED} INTO NAME column_name VALUE value),
counted AS (
    SELECT column_name, value, count(*) FILTER (old) AS archive_rows, count(*) FILTER (NOT old) AS fresh_rows
    FROM (SELECT *, true AS old FROM archive UNION ALL SELECT *, false FROM fresh) GROUP BY ALL
)
SELECT *, archive_rows / nullif(sum(archive_rows) OVER (PARTITION BY column_name), 0) AS archive_share,
       fresh_rows / nullif(sum(fresh_rows) OVER (PARTITION BY column_name), 0) AS fresh_share
FROM counted
"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each value of each model input occurs in the archive and in fresh features."""
    columns = [*settings.MODEL_INPUTS, "target"]

    def counts(rows: DataFrame, name: str) -> DataFrame:
        values = rows.unpivot([], columns, "column_name", "value")
        return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(name))

    archive = counts(stages.examples(spark, data_dir), "archive_rows")
    fresh = counts(stages.features(spark, data_dir), "fresh_rows")
    both = archive.join(fresh, ["column_name", "value"], "full").na.fill(0, ["archive_rows", "fresh_rows"])
    of_column = Window.partitionBy("column_name")
    return both.select("*", *[
        F.try_divide(F.col(f"{name}_rows"), F.sum(f"{name}_rows").over(of_column)).alias(f"{name}_share")
        for name in ("archive", "fresh")
    ])


PRICE_REFETCH_SQL = f"""
WITH bars AS MATERIALIZED ({BARS_SQL}), days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM bars)
), lacking AS (
    SELECT s.symbol, d.date, d.day,
           CASE WHEN b.ticker IS NULL THEN 'no_bar'
                WHEN b.open IS NULL OR b.high IS NULL OR b.low IS NULL OR b.close IS NULL OR b.volume IS NULL THEN 'null_bar'
                WHEN b.high < greatest(b.open, b.low, b.close) OR b.low > least(b.open, b.high, b.close)
                THEN 'inconsistent_bar' END AS fault
    FROM ({UNIVERSE_SQL}) s CROSS JOIN days d LEFT JOIN bars b ON b.ticker = s.symbol AND b.date = d.date
), stretches AS (
    SELECT *, day - row_number() OVER (PARTITION BY symbol ORDER BY day) AS stretch FROM lacking WHERE fault IS NOT NULL
)
SELECT symbol, min(date) AS from_date, max(date) AS to_date, count(*) AS days,
       count(*) FILTER (fault = 'no_bar') AS no_bar, count(*) FILTER (fault = 'null_bar') AS null_bar,
       count(*) FILTER (fault = 'inconsistent_bar') AS inconsistent_bar
FROM stretches GROUP BY symbol, stretch
"""


def price_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of trading days whose prices each watched symbol must download again; written."""
    bars = stages.bars(spark, data_dir)
    days = save_job_table(market_days(bars), data_dir, "price_refetch_plan", "market_days")
    watched = watched_tickers(read_table(spark, data_dir, WATCHLIST))
    plan = refetch_stretches(bars, watched, days, last_day=days.count())
    return save_job_table(plan, data_dir, "price_refetch_plan", "plan")
