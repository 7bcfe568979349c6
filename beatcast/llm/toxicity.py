"""Toxicity scores of whole documents from a small recurrent network."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.llm.recurrent import Classifier, train
from beatcast.llm.tables import corpus_table
from beatcast.llm.words import text_slices

# Labelled documents that one model learns from: at most half of them of each class.
TRAINING_DOCS = 4000


def toxicity_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> Classifier:
    """Learn from up to ``most`` labelled documents, chosen by a hash of their doc_id.

    They are chosen among the labels, before any text is read.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("label")).distinct()
    order = [F.xxhash64("doc_id"), "doc_id"]
    clean, toxic = (known.where(F.col("label") == value).orderBy(*order).limit(most // 2) for value in (0, 1))
    sample = docs.select("doc_id", "text").join(F.broadcast(clean.unionByName(toxic)), "doc_id").toArrow()
    return train(sample.sort_by([("doc_id", "ascending"), ("text", "ascending")]))


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Rows (doc_id, score) for every document; ``score`` is the probability of label 1.

    A text scores as the highest of its overlapping windows. Null and empty texts get the
    score of a window without words.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            scores = pa.array(model.scores(batch.column("text")).astype("float64"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    given = docs.select("doc_id", "text")
    return given.mapInArrow(score, given.select("doc_id").schema.add("score", "double"))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are not learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from labels outside the held-out fifth."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    model = toxicity_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
