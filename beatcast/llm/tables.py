"""Corpus tables of a data folder, and tables that jobs keep while they run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.plans.workspace import work_root


# The most that a table sent to every executor may hold.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` (documents, labels, benchmark, pages) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared work folder that no other run uses."""
    return f"{work_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the table read back.

    Cuts the lineage: a lost executor costs only the tasks that read its part, and the
    planner knows the size of what it joins.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(table: DataFrame, text: str) -> bool:
    """Whether a stored table is small enough to send to every executor.

    ``text`` names its column of strings, or of arrays of strings, that takes the room.
    """
    rows, size = table.agg(F.count("*"), F.sum(F.octet_length(F.concat_ws("", text)))).first()
    return rows <= BROADCAST_ROWS and (size or 0) <= BROADCAST_BYTES
