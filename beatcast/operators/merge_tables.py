"""Keyed tables maintained by merging deliveries of new downloads.

A merge table stores every delivery as it comes and resolves the current version of each
key when it is read: among all stored rows of a key, the newest download wins. This gives
the properties an incremental load needs without rewriting the whole table per delivery:

* a merge only adds its own rows, so its cost grows with the delivery, not with the
  table, and no delivery can replace or hide another;
* merging a delivery again adds equal versions of its keys, which change nothing;
* deliveries can be merged in any order, and one that stopped half-way is simply merged
  again;
* the newest-wins resolution is associative and commutative, so the table after any
  sequence of merges equals a single ingest over all the rows.

Deliveries and snapshots are numbered by generation:

    <path>/snapshots/<g>    the resolved table at the start of generation g
    <path>/deliveries/<g>   what was merged during generation g
    <path>/log              when each generation was opened, and when its snapshot was complete

``compact`` opens the next generation, resolves everything before it into a snapshot and
records that as complete. Readers take the newest complete snapshot and the deliveries since.
So a table with any number of past deliveries is read from a few folders, and nobody lists
the others. Nothing is deleted here: ``superseded_folders`` names what no reader needs any more.

Merges may run beside a compaction. One that ends after the next generation was opened may
have been missed by the snapshot, so it adds its rows to the new generation too. Only one
compaction may run at a time. One that stops half-way leaves an open generation without a
snapshot, which readers treat as further deliveries and the next compaction takes in.

Snapshots are split into a fixed number of buckets by the first key column, so reading a few
of its values opens only their buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"
BUCKET = "bucket"
BUCKETS = 32


def bucket_of(column: str, buckets: int = BUCKETS) -> Column:
    """The bucket of a key value, from 0."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def buckets_of(rows: DataFrame, column: str, buckets: int = BUCKETS) -> list[int]:
    """The buckets that the rows fall into: at most ``buckets`` numbers, whatever the rows."""
    return sorted(r[0] for r in rows.select(bucket_of(column, buckets)).distinct().collect())


def by_bucket(rows: DataFrame, column: str, buckets: int = BUCKETS) -> DataFrame:
    """The rows with their bucket, gathered so that each is written to few files.

    Adaptive execution splits buckets that are large and joins those that are small.
    """
    return rows.withColumn(BUCKET, bucket_of(column, buckets)).hint("rebalance", BUCKET)


class MergeTable:
    """A table keyed by ``key`` where the row first in ``newest_first`` order wins.

    ``buckets`` belongs to the stored layout: a table keeps the number it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        newest_first: Sequence[Column],
        schema: str,
        buckets: int = BUCKETS,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.newest_first = list(newest_first)
        self.schema = schema
        self.buckets = buckets

    def merge(self, rows: DataFrame) -> None:
        """Add the rows of one delivery."""
        delivery = uuid.uuid4().hex
        generation = self.generations()[1]
        self._add(rows, delivery, generation)
        while (newest := self.generations()[1]) != generation:
            written = self._read(f"{self._deliveries(generation)}/{BATCH}={delivery}", self.schema)
            if written is None:  # the delivery had no rows
                return
            self._add(written, delivery, newest)
            generation = newest

    def _add(self, rows: DataFrame, delivery: str, generation: int) -> None:
        (
            rows.withColumn(BATCH, F.lit(delivery))
            .sortWithinPartitions(*self.key)
            .write.mode("append")
            .partitionBy(BATCH)
            .parquet(self._deliveries(generation))
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's content with ``rows``; nothing merged earlier is read again."""
        generation = self._open_next()
        self._write_snapshot(self._resolve(rows), generation)

    def compact(self) -> int:
        """Resolve the table into the snapshot of a new generation; returns its number."""
        generation = self._open_next()
        self._write_snapshot(self._resolve(self._stored(*self._span(generation - 1))), generation)
        return generation

    def compact_if_needed(self, max_uncovered: int = 20) -> int | None:
        """Compact once ``max_uncovered`` or more deliveries came after the newest snapshot."""
        return self.compact() if self.uncovered_batches() >= max_uncovered else None

    def uncovered_batches(self) -> int:
        """Number of deliveries since the newest snapshot."""
        since = [self._read(self._deliveries(g), f"{self.schema}, {BATCH} string") for g in range(*self._span())]
        return sum(d.select(BATCH).distinct().count() for d in since if d is not None)

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """One row per key: the newest stored version.

        ``among`` holds values of the first key column; only their rows are resolved, and of
        the snapshot only their buckets are read.
        """
        if among is None:
            return self._resolve(self._stored(*self._span()))
        wanted = among.select(self.key[0]).distinct()
        stored = self._stored(*self._span(), buckets_of(wanted, self.key[0], self.buckets))
        return self._resolve(stored.join(wanted, self.key[0], "left_semi"))

    def superseded_folders(self) -> list[str]:
        """Folders of generations before the newest snapshot, for the owner's retention rule.

        Queries that began before that snapshot may still read them.
        """
        complete = self.generations()[0]
        return [f"{self.path}/{kind}/{g}" for g in range(complete) for kind in ("snapshots", "deliveries")
                if (kind, g) != ("snapshots", 0)]

    def generations(self) -> tuple[int, int]:
        """The newest generation with a complete snapshot (0: none yet) and the newest opened."""
        log = self._read(f"{self.path}/log", "generation int, complete boolean")
        if log is None:
            return 0, 0
        complete, newest = log.agg(
            F.max(F.when(F.col("complete"), F.col("generation"))), F.max("generation")
        ).first()
        return complete or 0, newest or 0

    def _span(self, last: int | None = None) -> tuple[int, int]:
        """Bounds of the generations to read: from the newest snapshot up to ``last``."""
        complete, newest = self.generations()
        return complete, (newest if last is None else last) + 1

    def _deliveries(self, generation: int) -> str:
        return f"{self.path}/deliveries/{generation}"

    def _open_next(self) -> int:
        generation = self.generations()[1] + 1
        self._log(generation, complete=False)
        return generation

    def _log(self, generation: int, complete: bool) -> None:
        row = self.spark.range(1).select(F.lit(generation).alias("generation"), F.lit(complete).alias("complete"))
        row.write.mode("append").parquet(f"{self.path}/log")

    def _write_snapshot(self, rows: DataFrame, generation: int) -> None:
        (
            by_bucket(rows, self.key[0], self.buckets).sortWithinPartitions(BUCKET, *self.key)
            .write.mode("overwrite").option("partitionOverwriteMode", "static")
            .partitionBy(BUCKET).parquet(f"{self.path}/snapshots/{generation}")
        )
        self._log(generation, complete=True)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        w = Window.partitionBy(*self.key).orderBy(*self.newest_first)
        return rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")

    def _read(self, path: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    def _stored(self, first: int, end: int, buckets: list[int] | None = None) -> DataFrame:
        """The snapshot of generation ``first`` and all deliveries from then to before ``end``."""
        out = self.spark.createDataFrame([], self.schema)
        if first > 0:
            snapshot = self.spark.read.schema(f"{self.schema}, {BUCKET} int").parquet(f"{self.path}/snapshots/{first}")
            if buckets is not None:
                snapshot = snapshot.where(F.col(BUCKET).isin(buckets))
            out = snapshot.drop(BUCKET)
        for generation in range(first, end):
            merged = self._read(self._deliveries(generation), self.schema)
            if merged is not None:
                out = out.unionByName(merged.select(*out.columns))
        return out
