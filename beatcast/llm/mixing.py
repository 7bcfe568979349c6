"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis-Spirakis): reading a source in key order is a weighted random order without
replacement. A source's target is met with complete passes over the source (epochs) as
long as they fit; the rest is filled with documents in key order until their words reach
what is missing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatcast.llm.quality_model import quality_weights, with_quality
from beatcast.llm.tables import corpus_table, stored
from beatcast.llm.words import word_count

# Weights dealt to the sources in order, repeating.
WEIGHTS = (1, 2, 3)
# No source is repeated more often than this.
MAX_EPOCHS = 3
# Key bands per factor e. The logarithm of an exponential key has a density below 0.37
# whatever the document's weight, so a band holds under 1/10,000 of a source.
BANDS = 4096
# Weight of the worst documents; the best have 1.
LEAST_QUALITY = 0.05


def with_draws(docs: DataFrame, quality: Column | None = None, seed: int = 7, model: np.ndarray | None = None) -> DataFrame:
    """Each document as ``row`` with its source, size in words, key and key band.

    Better documents get smaller keys. Their weight is ``quality``, or their score by the
    weights of a quality ``model``; without either all weigh the same. Keys depend on the
    document, its weight and the seed alone, so that reruns agree.
    """
    if model is None:
        docs = docs.select(F.struct("*").alias("row"))
        weight = F.lit(1.0) if quality is None else quality
    else:
        docs = with_quality(docs, model)
        weight = F.greatest(F.col("quality"), F.lit(LEAST_QUALITY))
    text = F.col("row.text")
    ticket = F.xxhash64(F.lit(seed), F.col("row.doc_id"), text)
    uniform = (F.shiftrightunsigned(ticket, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return docs.select(
        "row",
        F.col("row.source").alias("source"),
        word_count(text).alias("size"),
        ticket.alias("ticket"),
        (-F.log(uniform) / weight).alias("key"),
    ).withColumn("band", F.floor(F.log("key") * BANDS))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source from rows (source, source_size), one per source.

    Sources in code point order, null last, get the weights in turn and share the words
    of all sources. No target exceeds ``max_epochs`` times its source; the excess goes to
    the others by weight. With sources ordered by how soon they reach their limit, the
    share per unit of weight is the largest quotient of words and weights still open.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    open_words = F.sum("source_size").over(everything) - (F.sum("cap").over(by_limit) - F.col("cap"))
    open_weight = F.sum("weight").over(everything) - (F.sum("weight").over(by_limit) - F.col("weight"))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("cap", F.col("source_size") * max_epochs)
        .withColumn("unit", open_words / open_weight)
        .withColumn("target", F.least(F.col("cap").cast("double"), F.max("unit").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mixing_plan(draws: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its target, complete epochs, and where the last epoch stops.

    Sizes are summed per key band before any ordering, and only the band in which a
    source's target falls is sorted, so no task orders a whole source.
    """
    bands = stored(draws.groupBy("source", "band").agg(F.sum("size").alias("words")), "mixing-bands")
    sources = source_targets(bands.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    sources = stored(
        sources.withColumn("epochs", epochs)
        .withColumn("missing", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "name"),
        "mixing-sources",
    )
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("band"))
    last_band = (
        bands.withColumn("before", upto - F.col("words"))
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .where((F.col("before") <= F.col("missing")) & (F.col("before") + F.col("words") > F.col("missing")))
        .select("name", F.col("band").alias("last_band"), (F.col("missing") - F.col("before")).alias("room"))
    )
    last_band = stored(last_band, "mixing-last-bands")
    in_band = Window.partitionBy("source").orderBy("key", "ticket", "size")
    stop = (
        draws.select("source", "band", "key", "ticket", "size")
        .join(last_band, F.col("source").eqNullSafe(F.col("name")) & (F.col("band") == F.col("last_band")))
        .withColumn("middle", F.sum("size").over(in_band.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
        .where(F.col("middle") <= F.col("room"))
        .groupBy(F.col("source").alias("stop_source"))
        .agg(F.max(F.struct("key", "ticket")).alias("stop"))
    )
    plan = sources.join(last_band.withColumnRenamed("name", "band_source"), F.col("name").eqNullSafe(F.col("band_source")), "left")
    plan = plan.join(stop, F.col("name").eqNullSafe(F.col("stop_source")), "left")
    return stored(plan.select("name", "source_size", "target", "epochs", "last_band", "stop"), "mixing-plan")


def with_copies(draws: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, the times that the mix takes each document, and its source's figures."""
    chosen = (F.col("band") < F.col("last_band")) | (
        (F.col("band") == F.col("last_band")) & (F.struct("key", "ticket") <= F.col("stop"))
    )
    return draws.join(plan, F.col("source").eqNullSafe(F.col("name")), "left").withColumn(
        "copies", F.col("epochs") + F.coalesce(chosen, F.lit(False)).cast("long")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The training mix of ``docs``: each document as often as the mix takes it.

    Documents without words take no part in sizes and appear as often as their source's
    other documents do. Null sources form a source of their own. Repeated rows are
    documents of their own that share a key, and are taken or left together. An empty
    table gives an empty mix. Columns of ``docs`` are returned unchanged.
    """
    draws = with_draws(docs, **options)
    plan = mixing_plan(stored(draws.drop("row"), "mixing-draws"))
    mixed = with_copies(draws, plan).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document, with the sizes and targets behind it.

    Documents of high quality, as learned from the labels, are taken first.
    """
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    draws = with_draws(docs, model=quality_weights(docs, corpus_table(spark, data_dir, "labels"))).withColumn("doc_id", F.col("row.doc_id")).drop("row")
    draws = stored(draws, "mixing-draws")
    return with_copies(draws, mixing_plan(draws)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
