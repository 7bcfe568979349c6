"""Beat classifiers: example assembly, reproducible splits, training and scoring.

Models are ``pyspark.ml`` pipelines (a ``VectorAssembler`` over the six model inputs
followed by one classifier), so training is distributed and a fitted pipeline can be
saved, loaded and applied to any DataFrame with the input columns.

Splits and folds are drawn from a hash of the example key and the seed rather than from
``rand()``, so an example's part depends only on its key and the seed, not on how the
data happens to be partitioned: the same seed gives the same split on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast import settings

MODEL_NAMES = ("logistic", "tree", "rf")
EXAMPLE_KEY = ("file_name", "line_no")


def check_model_name(name: str) -> str:
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model name {name!r}; expected one of {', '.join(MODEL_NAMES)}")
    return name


def uniform_draw(key: Sequence[str], seed: int, salt: str = "") -> Column:
    """A value in [0, 1) that depends only on the key columns, the seed and the salt."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(k) for k in key])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def with_split(
    examples: DataFrame,
    weights: tuple[float, float] = settings.SPLIT_WEIGHTS,
    seed: int = settings.SPLIT_SEED,
    key: Sequence[str] = EXAMPLE_KEY,
) -> DataFrame:
    """Add ``split``: ``train`` with probability weights[0] / sum, else ``holdout``."""
    share = weights[0] / float(sum(weights))
    return examples.withColumn(
        "split", F.when(uniform_draw(key, seed, "split") < share, "train").otherwise("holdout")
    )


def with_fold(examples: DataFrame, folds: int, seed: int = settings.SPLIT_SEED,
              key: Sequence[str] = EXAMPLE_KEY, column: str = "fold") -> DataFrame:
    """Add an integer fold in [0, folds), each example in exactly one fold."""
    return examples.withColumn(
        column, F.floor(uniform_draw(key, seed, "fold") * folds).cast("int")
    )


def with_label(examples: DataFrame, target: str = "target") -> DataFrame:
    return examples.withColumn("label", F.col(target).cast("double"))


def assembler(inputs: Iterable[str] = settings.MODEL_INPUTS, output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid="error")


def classifier(name: str, suffix: str = "", seed: int = settings.SPLIT_SEED):
    """The classifier of a model name with the workload's settings.

    ``suffix`` renames the output columns (``prediction<suffix>`` ...) so that several
    fitted models can be chained over one DataFrame.
    """
    check_model_name(name)
    cols = dict(
        featuresCol="features", labelCol="label",
        predictionCol=f"prediction{suffix}",
        rawPredictionCol=f"raw{suffix}", probabilityCol=f"probability{suffix}",
    )
    if name == "logistic":
        return LogisticRegression(
            fitIntercept=False, regParam=0.0, maxIter=settings.LOGISTIC_MAX_ITER,
            threshold=0.5, family="binomial", **cols,
        )
    if name == "tree":
        return DecisionTreeClassifier(
            impurity="gini", maxDepth=settings.TREE_DEPTH, maxBins=settings.TREE_BINS, seed=seed, **cols,
        )
    return RandomForestClassifier(
        numTrees=settings.FOREST_TREES, featureSubsetStrategy="auto", impurity="gini",
        maxDepth=settings.FOREST_DEPTH, maxBins=settings.FOREST_BINS, seed=seed, **cols,
    )


def model_pipeline(name: str, suffix: str = "", seed: int = settings.SPLIT_SEED) -> Pipeline:
    return Pipeline(stages=[assembler(), classifier(name, suffix, seed)])


def fit(name: str, examples: DataFrame, suffix: str = "", seed: int = settings.SPLIT_SEED) -> PipelineModel:
    """Fit a named model on examples with the six inputs and ``target``."""
    return model_pipeline(name, suffix, seed).fit(with_label(examples))


def predict(model: PipelineModel, rows: DataFrame, suffix: str = "") -> DataFrame:
    """Rows plus ``prediction<suffix>``; intermediate model columns are dropped."""
    out = model.transform(rows)
    return out.drop("features", f"raw{suffix}", f"probability{suffix}")


def saved_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model saved at ``path``, or None if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/metadata/_SUCCESS")
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return PipelineModel.load(path) if store.exists(folder) else None


def examples_version(examples: DataFrame) -> str:
    """Names a set of examples: changes when one is added, removed or altered, not with their order."""
    row = F.xxhash64(*[F.col(c) for c in examples.columns]).cast("decimal(38,0)")
    count, total = examples.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{count}-{int(total or 0) % (1 << 64):016x}"


def save_for(model: PipelineModel, path: str, examples: DataFrame) -> str:
    """Save a model under ``path``, in a folder named for its examples; that folder."""
    place = f"{path}/{examples_version(examples)}"
    model.write().overwrite().save(place)
    return place


def saved_or_fitted(name: str, path: str, examples: DataFrame) -> PipelineModel:
    """The model saved under ``path`` for these examples.

    If there is none, or only models of other examples, a new one is fitted and saved.
    """
    model = saved_model(SparkSession.active(), f"{path}/{examples_version(examples)}")
    return model or PipelineModel.load(save_for(fit(name, examples), path, examples))
