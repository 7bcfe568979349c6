"""Text quality scores from logistic regression over hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates (FTRL-Proximal), one
document at a time, and a text's score is the sparse dot product of its n-gram
frequencies with them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.llm.tables import corpus_table
from beatcast.llm.words import mixed, span_hashes, text_column, text_slices, utf8, word_spans

# Weights are kept for 2**BITS hashed n-grams.
BITS = 20
LONGEST = 2
# Labelled documents that one model learns from, at most.
TRAINING_DOCS = 4000


def hashed_ngrams(texts: pa.Array, longest: int = LONGEST, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every n-gram of up to ``longest`` words, lower-cased in A-Z.

    N-grams that repeat one word share a bucket, whatever the word.
    """
    data, offsets = utf8(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, first = word_spans(data, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    word = span_hashes(data, starts, ends)
    texts_of, grams, run, same = [text], [word], word, np.ones(len(word), bool)
    for n in range(1, longest):
        same = same[:-1] & (word[n:] == word[n - 1 : -1])
        run = np.where(same, np.uint64(n), mixed(run[:-1] * np.uint64(3) + word[n:]))
        inside = text[n:] == text[: len(text) - n]
        texts_of.append(text[n:][inside])
        grams.append(run[inside])
    return np.concatenate(texts_of), (np.concatenate(grams) >> np.uint64(64 - bits)).astype(np.int64)


@dataclass
class Ftrl:
    """FTRL-Proximal logistic regression over sparse rows."""

    size: int
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.002
    l2: float = 0.0

    def __post_init__(self):
        self.z, self.n = np.zeros(self.size), np.zeros(self.size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        """Learn from one row; ``at`` holds distinct positions."""
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label
        gradient = error * values
        grown = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.alpha * weights
        self.n[at] = grown


def frequencies(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of one text and their frequencies, scaled to length 1; the last is a constant."""
    at, counts = np.unique(buckets, return_counts=True)
    values = np.sqrt(counts)
    return np.append(at, 1 << BITS).astype(np.int32), np.append(values / max(np.linalg.norm(values), 1), 1.0)


def train(sample: pa.Table, passes: int = 6, seed: int = 5) -> np.ndarray:
    """Weights of all buckets and of the constant, from rows (text, label).

    Texts are cut into n-grams slice by slice, and only their bucket frequencies are kept.
    """
    model, documents = Ftrl((1 << BITS) + 1), []
    for batch in text_slices(sample.to_batches()):
        rows, buckets = hashed_ngrams(batch.column("text"))
        buckets = buckets[np.argsort(rows, kind="stable")]
        ends = np.cumsum(np.bincount(rows, minlength=batch.num_rows))
        labels = batch.column("label").to_pylist()
        documents += [(*frequencies(own), label) for own, label in zip(np.split(buckets, ends[:-1]), labels)]
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(documents)):
            model.update(*documents[i])
    return model.weights()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_DOCS) -> DataFrame:
    """Rows (doc_id, text, label): up to ``most`` labelled documents.

    The choice follows a hash of the doc_id, and is made among the labels before any text
    is read.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_weights(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> np.ndarray:
    sample = labelled_sample(docs, labels, "quality", most).toArrow()
    return train(sample.sort_by([("doc_id", "ascending"), ("text", "ascending")]))


def text_scores(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text, as a sparse dot product with the weights."""
    n = len(texts)
    rows, buckets = hashed_ngrams(texts)
    pairs, counts = np.unique(rows << BITS | buckets, return_counts=True)
    rows, buckets, values = pairs >> BITS, pairs & (1 << BITS) - 1, np.sqrt(counts)
    length = np.sqrt(np.bincount(rows, values**2, n))
    logit = np.bincount(rows, values * table[buckets], n) / np.maximum(length, 1) + table[-1]
    return 1 / (1 + np.exp(-logit))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Rows (doc_id, score) for every document; ``score`` is the probability of label 1.

    Null and empty texts get the score of a text without words. Weights learned without
    any label give every text 0.5.
    """
    table = weights.astype(np.float32)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text_scores(batch.column("text"), table))], ["doc_id", "score"])

    given = docs.select("doc_id", "text")
    return given.mapInArrow(score, given.select("doc_id").schema.add("score", "double"))


def with_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Rows (row, quality): every document as it is, and its score."""
    table = weights.astype(np.float32)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "row.text"):
            scores = text_scores(text_column(batch, "row.text"), table)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], ["row", "quality"])

    given = docs.select(F.struct("*").alias("row"))
    return given.mapInArrow(score, given.select("row").schema.add("quality", "double"))


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are not learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from labels outside the held-out third."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    weights = quality_weights(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, weights).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
