"""From raw documents to a training mix, stage by stage.

Every stage takes the documents that the one before it kept, and its result is written
out before the next one starts, so a run that lost executors repeats only their tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatcast.llm.decontamination import without_contaminated
from beatcast.llm.language import with_language
from beatcast.llm.mixing import mix_documents
from beatcast.llm.pii import replace_personal_data, surrogate_key
from beatcast.llm.quality_model import quality_weights
from beatcast.llm.simhash import without_near_duplicates
from beatcast.llm.tables import corpus_table, new_folder


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Name the language of documents without one; drop those without a letter."""
    return with_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark items."""
    return without_contaminated(docs, corpus_table(spark, data_dir, "benchmark"))


def replace_private_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return replace_personal_data(docs, surrogate_key(spark)).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents, the best first, until it has its share of the words."""
    return mix_documents(docs, model=quality_weights(docs, corpus_table(spark, data_dir, "labels")))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data replacement", replace_private_values),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table of a data folder.

    Also reads ``benchmark``, and ``labels`` for the quality of documents. Null and empty
    texts go in the first stage, other null values are handled as each stage states, and an
    empty table gives an empty mix.
    """
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
