"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds (multiplies) its
letters' vectors, each rotated by its place in the trigram; a text's vector bundles (adds)
those of its trigrams, and a language's prototype bundles its labelled texts. A text gets
the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from beatcast.llm.tables import corpus_table
from beatcast.llm.words import text_column, text_slices, utf8

DIMENSIONS = 1024
# Letters share this many vectors; 0 stands for everything between words.
LETTERS = 64
UNDETERMINED = "und"


@cache
def letter_codes() -> np.ndarray:
    """Vector number of every code point: 0 for other characters, the case ignored."""
    codes = np.zeros(0x110000, dtype=np.uint8)
    for point in range(0x110000):
        if not 0xD800 <= point < 0xE000 and (letter := chr(point)).isalpha():
            low = ord(letter.lower()[0])
            codes[point] = 1 + (low - 97 if low < 128 else 26 + low % (LETTERS - 27))
    return codes


def letter_vectors(dimensions: int = DIMENSIONS, seed: int = 11) -> np.ndarray:
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (LETTERS, dimensions))


class Profiler:
    """Turns texts into hypervectors; trigram vectors are bound once per slice of texts."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.codes = letter_codes()
        letters = letter_vectors(dimensions)
        self.places = [np.roll(letters, turn, axis=1) for turn in (2, 1, 0)]

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text number, trigram code) of all trigrams that touch a letter; texts with letters."""
        data, offsets = utf8(texts)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        lead = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        starts = lead[offsets]
        code = self.codes[points]
        text = np.repeat(np.arange(len(texts)), np.diff(starts))
        has_letter = np.bincount(text[code > 0], minlength=len(texts)) > 0
        keep = np.ones(len(code), bool)  # one gap between words, whatever fills it
        keep[1:] = (code[1:] > 0) | (code[:-1] > 0) | (text[1:] != text[:-1])
        code, text = code[keep].astype(np.int32), text[keep]
        inside = text[2:] == text[:-2]
        grams = (code[:-2] * LETTERS + code[1:-1]) * LETTERS + code[2:]
        return text[2:][inside], grams[inside], has_letter

    def vectors(self, rows: np.ndarray, grams: np.ndarray, n: int) -> np.ndarray:
        """Bundle the trigrams of each of ``n`` rows."""
        seen = np.zeros(LETTERS**3, dtype=bool)
        seen[grams] = True
        known = np.flatnonzero(seen)
        column = np.zeros(LETTERS**3, dtype=np.int64)
        column[known] = np.arange(len(known))
        bound = self.places[0][known // LETTERS**2] * self.places[1][known // LETTERS % LETTERS] * self.places[2][known % LETTERS]
        counts = np.bincount(rows * len(known) + column[grams], minlength=n * len(known)).astype(np.float32)
        return counts.reshape(n, len(known)) @ bound.astype(np.float32)


def language_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> tuple[list[str], np.ndarray]:
    """Languages and their prototypes from all rows (text, lang) with a language.

    Every partition sends one vector per language; the sums are one row per language and
    dimension. What all languages have in common is taken out of the prototypes.
    """

    def bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = Profiler(dimensions), {}
        for batch in text_slices(batches):
            langs = batch.column("lang").dictionary_encode()
            rows, grams, _ = profiler.trigrams(batch.column("text"))
            names = langs.dictionary.to_pylist()
            vectors = profiler.vectors(langs.indices.to_numpy()[rows], grams, len(names))
            for name, vector in zip(names, vectors.astype(np.float64)):
                sums[name] = sums.get(name, 0) + vector
        for name, vector in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * dimensions), pa.array(range(dimensions), pa.int32()), pa.array(vector)], ["lang", "place", "total"]
            )

    parts = labelled.where("lang IS NOT NULL").select("text", "lang").mapInArrow(bundles, "lang string, place int, total double")
    sums = parts.groupBy("lang", "place").agg(F.sum("total").alias("total")).toPandas()
    table = sums.pivot(index="lang", columns="place", values="total").sort_index()
    vectors = table.to_numpy().reshape(len(table), dimensions if len(table) else 0)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(table.index), vectors / np.where(lengths > 0, lengths, 1)


def identify_language(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """Rows (row, lang_pred, score), one per document; ``row`` holds its columns unchanged.

    ``score`` is the cosine with the best prototype, cut at 0. Null texts and texts without a
    letter get the language ``und`` and score 0, as does everything if no language is known.
    Texts of equal cosines get the first language by name.
    """
    shared = prototypes.mean(axis=0) if len(languages) > 1 else 0
    centred = (prototypes - shared).astype(np.float32)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(prototypes.shape[1] if languages else DIMENSIONS)
        for batch in text_slices(batches, "row.text", max_bytes=1 << 20):
            rows, grams, has_letter = profiler.trigrams(text_column(batch, "row.text"))
            best, score = np.zeros(len(has_letter), np.int64), np.zeros(len(has_letter))
            if languages:
                vectors = profiler.vectors(rows, grams, len(has_letter))
                best = (vectors @ centred.T).argmax(axis=1)
                length = np.linalg.norm(vectors, axis=1)
                score = np.einsum("ij,ij->i", vectors, prototypes.astype(np.float32)[best]) / np.where(length > 0, length, 1)
            named = has_letter & bool(languages)
            lang = pa.array(np.array([*languages, UNDETERMINED], object)[np.where(named, best, -1)], pa.string())
            score = pa.array(np.where(named, np.clip(score, 0, 1), 0).astype(np.float64))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lang, score], ["row", "lang_pred", "score"])

    given = docs.select(F.struct("*").alias("row"))
    return given.mapInArrow(
        predict, StructType([*given.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    )


def with_language(docs: DataFrame) -> DataFrame:
    """Documents with a letter; those without a language get the predicted one as their ``lang``.

    Languages are learned from the documents' own labels, of which ``und`` is none. If there
    are no labels, ``lang`` stays as it is. Columns and rows are otherwise unchanged.
    """
    languages, prototypes = language_prototypes(docs.where(F.col("lang") != UNDETERMINED))
    if not languages:  # one without a name stands for all
        languages, prototypes = [None], np.zeros((1, DIMENSIONS))
    found = identify_language(docs, languages, prototypes)
    lang = F.coalesce(F.nullif("row.lang", F.lit(UNDETERMINED)), "lang_pred", "row.lang")
    named = found.where(~F.col("lang_pred").eqNullSafe(UNDETERMINED)).select(F.col("row").withField("lang", lang).alias("row"))
    return named.select("row.*")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents from which no language is learned."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out of training."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    languages, prototypes = language_prototypes(docs.where(~held))
    found = identify_language(docs.select("doc_id", "text"), languages, prototypes)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held.alias("held_out"), "lang_pred", "score")


def language_mix(found: DataFrame) -> DataFrame:
    """Documents, words and mean score per source and predicted language, from rows (source, text, lang_pred, score).

    Words are what white space of any kind separates. Texts without a letter have no language.
    """
    language = F.nullif("lang_pred", F.lit(UNDETERMINED)).alias("language")
    words = F.coalesce(F.regexp_count("text", F.lit(r"(?U)\S+")), F.lit(0)).cast("long")
    score = F.when(F.col("lang_pred") != UNDETERMINED, F.col("score"))
    return found.groupBy("source", language).agg(F.count("*").alias("documents"), F.sum(words).alias("words"), F.avg(score).alias("mean_score"))


def language_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each source holds in each language, by the texts themselves."""
    docs = corpus_table(spark, data_dir, "documents").select("source", "text", "lang")
    found = identify_language(docs.select("source", "text"), *language_prototypes(docs))
    return language_mix(found.select("row.*", "lang_pred", "score"))
