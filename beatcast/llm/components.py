"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatcast.llm.tables import stored


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node near it, then the smaller ones.

    Both halves keep the components as they are and shorten the paths to each
    component's smallest node. Nodes with many neighbours meet only an aggregate and a
    join, which Spark can split.
    """
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    large = (
        both.join(nearest, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    ).distinct()
    nearest = large.groupBy("high").agg(F.min("low").alias("least"))
    rest = large.join(nearest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return rest.unionByName(nearest.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` but each component's smallest.

    ``edges`` has two columns of longs, ``high`` and ``low``; self-links and repeated
    edges have no effect. The component is its smallest node. Each round is written out,
    and rounds go on until one changes nothing, which takes about as many as the
    logarithm of the longest path.
    """
    edges = stored(edges.where("high != low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct(), "edges")
    state = None
    while True:
        print_of = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if print_of == state or print_of[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = print_of
        edges = stored(_toward_smallest(edges), "edges")
