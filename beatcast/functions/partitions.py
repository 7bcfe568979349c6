"""Shuffle partitions whose size does not grow with the input.

Left alone, adaptive execution merges shuffle partitions up to a number of compressed
bytes. Bars and price rows compress to a small part of the memory that a sort needs for
them, so the merged partitions of a large table would sort millions of rows per task, once
for every window pass. A partition count in proportion to the input keeps that constant.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of input files per shuffle partition: some 150,000 price rows as Parquet.
PARTITION_BYTES = 4 << 20


def input_bytes(df: DataFrame) -> int:
    """Total size of the files that ``df`` is read from; 0 if it is not read from files."""
    # Listed paths are URL-encoded, and a reader would take some characters for a pattern.
    files = [re.sub(r"([\\*?{}\[\]])", r"\\\1", unquote(f)) for f in df.inputFiles()]
    if not files:
        return 0
    listing = df.sparkSession.read.format("binaryFile").option("recursiveFileLookup", True).load(files)
    return listing.agg(F.sum("length")).first()[0] or 0


def spread(df: DataFrame, *keys: str, source: DataFrame | None = None) -> DataFrame:
    """``df`` shuffled by ``keys`` into partitions in proportion to its input files.

    ``source`` is a DataFrame over fewer files that grows like ``df``. Where no files tell
    the size, Spark chooses the number of partitions.
    """
    size = input_bytes(df if source is None else source)
    if not size:
        return df.repartition(*keys)
    count = max(-(-size // PARTITION_BYTES), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(count, *keys)
