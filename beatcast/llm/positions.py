"""Numbering the rows of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatcast.llm.tables import stored


def with_positions(rows: DataFrame, by: str, *order: str) -> DataFrame:
    """Add ``position`` (from 0) and ``total``, each row's place in its group and the group's rows.

    The rows are range-partitioned and numbered where they lie; only one count for each
    partition and group is added up, so a group may hold any share of the rows. Nulls
    form a group.
    """
    placed = rows.repartitionByRange(by, *order).sortWithinPartitions(by, *order)
    placed = stored(placed.withColumn("number", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("number", 33)
    runs = placed.groupBy(F.col(by).alias("run_of"), part.alias("run_part")).agg(F.min("number").alias("run_first"), F.count("*").alias("n"))
    group = Window.partitionBy("run_of")
    before = F.sum("n").over(group.orderBy("run_part")) - F.col("n")
    runs = runs.select("run_of", "run_part", "run_first", before.alias("run_before"), F.sum("n").over(group).alias("total"))
    joined = placed.join(runs, F.col(by).eqNullSafe(F.col("run_of")) & (part == F.col("run_part")))
    position = F.col("number") - F.col("run_first") + F.col("run_before")
    return joined.select(*rows.columns, position.alias("position"), "total")
