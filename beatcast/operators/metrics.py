"""Evaluation of hard 0/1 predictions against 0/1 labels.

Every metric here follows from the four confusion counts, so each report is one
aggregation pass (partial counts per task, one small merge) and never collects scored
rows. Ratios with an empty denominator are 0.

* accuracy       = correct / examples
* roc_area       = (TPR + TNR) / 2: with hard predictions the ROC curve has a single
  inner point (FPR, TPR).
* pr_area        = r*p + (1 - r)*(p + s)/2 for recall r, precision p (0 when nothing is
  predicted 1) and positive share s: the curve runs from (0, p) to (r, p) and then
  straight to (1, s).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatcast import settings
from beatcast.functions.columns import safe_ratio

CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_aggs(label: Column, prediction: Column, prefix: str = "") -> list[Column]:
    """Four aggregate columns ``{prefix}tn, fp, fn, tp`` (counts as BIGINT)."""
    lab = label.cast("int")
    pred = prediction.cast("int")
    return [
        F.count_if((lab == want_l) & (pred == want_p)).cast("bigint").alias(f"{prefix}{name}")
        for name, (want_l, want_p) in CELLS.items()
    ]


def _c(prefix: str, name: str) -> Column:
    return F.col(f"{prefix}{name}")


def accuracy_expr(prefix: str = "") -> Column:
    tp, tn, fp, fn = (_c(prefix, n) for n in ("tp", "tn", "fp", "fn"))
    return safe_ratio(tp + tn, tp + tn + fp + fn)


def roc_area_expr(prefix: str = "") -> Column:
    tp, tn, fp, fn = (_c(prefix, n) for n in ("tp", "tn", "fp", "fn"))
    return (safe_ratio(tp, tp + fn) + safe_ratio(tn, tn + fp)) / 2


def pr_area_expr(prefix: str = "") -> Column:
    tp, tn, fp, fn = (_c(prefix, n) for n in ("tp", "tn", "fp", "fn"))
    r = safe_ratio(tp, tp + fn)
    p = safe_ratio(tp, tp + fp)
    s = safe_ratio(tp + fn, tp + tn + fp + fn)
    return r * p + (F.lit(1.0) - r) * (p + s) / 2


def confusion_table(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Always four rows ``(label, prediction, examples)``, zeros included."""
    counts = scored.agg(*confusion_aggs(F.col(label), F.col(prediction)))
    return counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(l).alias("label"), F.lit(p).alias("prediction"), F.col(n).alias("examples"))
            for n, (l, p) in CELLS.items()
        ])).alias("cell")
    ).select("cell.*")


def accuracy_summary(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: examples, correct, accuracy."""
    lab, pred = F.col(label).cast("int"), F.col(prediction).cast("int")
    counts = scored.agg(
        F.count(F.lit(1)).alias("examples"),
        F.count_if(lab == pred).cast("bigint").alias("correct"),
    )
    return counts.select(
        "examples", "correct", safe_ratio(F.col("correct"), F.col("examples")).alias("accuracy")
    )


def area_summary(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: roc_area and pr_area from hard predictions."""
    counts = scored.agg(*confusion_aggs(F.col(label), F.col(prediction)))
    return counts.select(roc_area_expr().alias("roc_area"), pr_area_expr().alias("pr_area"))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class and their support-weighted average."""
    counts = scored.agg(*confusion_aggs(F.col(label), F.col(prediction)))
    tp, tn, fp, fn = (F.col(n) for n in ("tp", "tn", "fp", "fn"))

    def cls(hit: Column, predicted: Column, actual: Column):
        p = safe_ratio(hit, predicted)
        r = safe_ratio(hit, actual)
        f1 = safe_ratio(2 * p * r, p + r)
        return p, r, f1, actual.cast("bigint")

    p0, r0, f0, s0 = cls(tn, tn + fn, tn + fp)
    p1, r1, f1, s1 = cls(tp, tp + fp, tp + fn)
    total = s0 + s1

    def weighted(a: Column, b: Column) -> Column:
        return safe_ratio(a * s0 + b * s1, total)

    rows = [
        (settings.CLASS_NAMES[0], p0, r0, f0, s0),
        (settings.CLASS_NAMES[1], p1, r1, f1, s1),
        ("weighted", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), total),
    ]
    return counts.select(F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("class_name"), p.alias("precision"), r.alias("recall"),
            f.alias("f1"), s.cast("bigint").alias("support"),
        ) for name, p, r, f, s in rows
    ])).alias("row")).select("row.*")


def flag_power(examples: DataFrame, flags: Iterable[str] = settings.FEATURE_FLAGS, label: str = "target") -> DataFrame:
    """Each flag used alone as the prediction: accuracy, ROC area, beat rate when set.

    All flags are scored in the same single pass over the examples.
    """
    flags = list(flags)
    aggs = []
    for f in flags:
        aggs += confusion_aggs(F.col(label), F.col(f), prefix=f"{f}__")
    counts = examples.agg(*aggs)
    return counts.select(F.explode(F.array(*[
        F.struct(
            F.lit(f).alias("flag"),
            accuracy_expr(f"{f}__").alias("accuracy"),
            roc_area_expr(f"{f}__").alias("roc_area"),
            safe_ratio(F.col(f"{f}__tp"), F.col(f"{f}__tp") + F.col(f"{f}__fp")).alias("beat_rate_when_set"),
        ) for f in flags
    ])).alias("row")).select("row.*")


def majority_baseline(examples: DataFrame, year: str = "yr", label: str = "target") -> DataFrame:
    """Accuracy of always predicting a beat, per year and (year null) overall."""
    return examples.rollup(year).agg(
        F.count(F.lit(1)).alias("examples"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("beats"),
    ).select(
        F.col(year).cast("int").alias("yr"), "examples", "beats",
        safe_ratio(F.col("beats"), F.col("examples")).alias("baseline_accuracy"),
    )


def label_ceiling(examples: DataFrame, inputs: Iterable[str] = settings.MODEL_INPUTS, label: str = "target") -> DataFrame:
    """Per distinct input vector: beats, misses and the best achievable correct count."""
    inputs = list(inputs)
    return examples.groupBy(*inputs).agg(
        F.count(F.lit(1)).alias("examples"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("beats"),
        F.count_if(F.col(label) == 0).cast("bigint").alias("misses"),
    ).withColumn("best_correct", F.greatest("beats", "misses"))
