"""Replacing personal data in documents by surrogates."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from beatcast.llm.surrogates import HINT, Surrogates
from beatcast.llm.tables import corpus_table
from beatcast.llm.words import text_slices

# Session setting with the secret that decides which surrogate a value gets.
KEY_CONF = "spark.beatcast.surrogateKey"


def surrogate_key(spark: SparkSession) -> str:
    """The session's key. Without one each run draws its own, which nobody can look up."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Rows (row, n_replaced), one per document; ``row`` is the document with its new text.

    Replaced are e-mail and IP addresses, phone, card, social security and bank account
    numbers, passwords and access keys, and names that follow a form of address or begin
    with a common given name. Equal values get equal surrogates in all documents that are
    treated with one key, and different values different ones. Null texts stay null, and
    texts without entities stay as they are. A text of any length takes time in proportion to it.
    """

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key.encode())
        for batch in text_slices(batches, "row.text"):
            rows = batch.column("row")
            texts = pc.struct_field(rows, "text")
            maybe = pc.fill_null(pc.match_substring_regex(texts, HINT), False)
            found = [surrogates.replace(text) for text in texts.filter(maybe).to_pylist()]
            new = pc.replace_with_mask(texts, maybe, pa.array([text for text, _ in found], texts.type))
            counts = pc.replace_with_mask(pa.array([0] * len(rows), pa.int64()), maybe, pa.array([n for _, n in found], pa.int64()))
            fields = [new if field.name == "text" else pc.struct_field(rows, [i]) for i, field in enumerate(rows.type)]
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(fields, fields=list(rows.type)), counts], ["row", "n_replaced"])

    given = docs.select(F.struct("*").alias("row"))
    return given.mapInArrow(replace, StructType([*given.schema, StructField("n_replaced", LongType())]))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of replacements."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced = replace_personal_data(docs, surrogate_key(spark))
    return replaced.select("row.doc_id", "row.text", "n_replaced")
