"""Packing tokenized documents into as few training sequences as possible.

How documents fit together depends on their lengths alone, and there are no more lengths
than a sequence has places. So the plan is made from the number of pieces of each length:
a sequence begins with the longest piece left, and the rest is looked up in an index of
sums, for one, two or three pieces that fill the gap exactly. Where none do, the piece
that leaves the smallest gap goes in, and the search goes on. A combination is used as
often as its lengths last, which keeps the plan short for a corpus of any size. Pieces
then find their sequence by their number among those of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.llm.positions import with_positions
from beatcast.llm.tables import corpus_table, stored
from beatcast.llm.token_ids import WordTokenizer, tokenizer_file
from beatcast.llm.words import text_slices

SEQUENCE_TOKENS = 4096
# Closes every document.
END_ID = 1
TOKENIZER = "word_bpe_49k.json"


class ExactSums:
    """Finds one, two or three of the lengths left that add up to a total.

    ``left`` counts the pieces of each length. Counts only ever fall, so a total for which
    nothing was found stays without, and a combination is searched anew once it has run out.
    """

    def __init__(self, left: np.ndarray):
        self.left = left
        self.index: dict[tuple[int, int], tuple[int, ...]] = {}

    def available(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[length] >= times for length, times in Counter(lengths).items())

    def _search(self, total: int, pieces: int) -> tuple[int, ...]:
        if pieces == 1:
            return (total,) if self.left[total] else ()
        if pieces == 2:
            longer = np.arange(total - 1, (total - 1) // 2, -1)
            both = (self.left[longer] > 0) & (self.left[total - longer] > (longer * 2 == total))
            found = longer[both.argmax()] if both.any() else 0
            return (int(found), int(total - found)) if found else ()
        for longest in np.flatnonzero(self.left[: total - 1])[::-1].tolist():
            if longest * 3 < total:
                break
            self.left[longest] -= 1
            rest = self._search(total - longest, 2)
            self.left[longest] += 1
            if rest:
                return (longest, *rest)
        return ()

    def find(self, total: int) -> tuple[int, ...]:
        """The fewest lengths, at most three, that add up to ``total``; none if there are none."""
        for pieces in (1, 2, 3):
            found = self.index.get((total, pieces))
            if found is None or found and not self.available(found):
                found = self.index[total, pieces] = self._search(total, pieces)
            if found:
                return found
        return ()


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how often each is used, from the pieces of each length.

    ``counts[length]`` is the number of pieces; the last length fills a sequence.
    """
    left, limit, plan = counts.copy(), len(counts) - 1, []
    sums, longest = ExactSums(left), limit
    while longest := next(iter(np.flatnonzero(left[: longest + 1])[::-1].tolist()), 0):
        lengths, gap = [longest], limit - longest
        left[longest] -= 1
        while gap:
            exact = sums.find(gap)
            fitting = exact or np.flatnonzero(left[: gap + 1])[-1:].tolist()
            if not fitting:
                break
            for length in fitting:
                left[length] -= 1
            lengths += fitting
            gap -= sum(fitting)
        used = Counter(lengths)
        more = min(int(left[length]) // times for length, times in used.items())
        for length, times in used.items():
            left[length] -= more * times
        plan.append((tuple(lengths), 1 + more))
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]], lengths: int) -> dict[str, np.ndarray]:
    """For each length in order, from which piece on a slot takes them, and where it puts them."""
    taken, sequence, rows = [0] * lengths, 0, []
    for members, times in plan:
        offset = 0
        for length in members:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return dict(zip(("length", "first", "sequence", "offset"), columns))


def token_pieces(docs: DataFrame, definition: str, limit: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32[, ids]): tokenized documents, cut where too long."""

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        for batch in text_slices(batches):
            ids, starts = tokenizer.encode(batch.column("text"))
            ids = np.insert(ids, starts[1:], END_ID).astype("<u4")
            starts = starts + np.arange(len(starts))
            number = -(-np.diff(starts) // limit)
            text = np.repeat(np.arange(len(number)), number)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
            begin = starts[text] + piece * limit
            end = np.minimum(begin + limit, starts[text + 1])
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
            columns = [batch.column("doc_id").take(pa.array(text)), *map(pa.array, (piece, piece * limit, end - begin)), pa.array(checks, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, end[-1:]), pa.int32()), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    kinds = "doc_id long, piece long, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, kinds)


def packed_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with (doc_id, piece, start, length, ids_crc32).

    Every sequence is filled from 0 without gaps, up to ``limit`` tokens.
    """
    numbered = stored(with_positions(stored(pieces, "token-pieces"), "length", "doc_id", "piece", "ids_crc32"), "numbered-pieces")
    counts = np.zeros(limit + 1, np.int64)
    for length, n in numbered.groupBy("length").count().collect():  # one row per length
        counts[length] = n
    slots = _slots(packing_plan(counts), limit + 1)
    widest, names = int(counts.max()) + 1, pieces.columns

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = slots["length"] * widest + slots["first"]
        for batch in batches:
            length, position = (batch.column(name).to_numpy() for name in ("length", "position"))
            slot = np.searchsorted(keys, length * widest + position, "right") - 1
            sequence = slots["sequence"][slot] + position - slots["first"][slot]
            columns = [batch.column(name) for name in names] + [pa.array(sequence), pa.array(slots["offset"][slot])]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return numbered.mapInArrow(placed, f"{kinds}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, definition: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Rows (sequence_id, doc_ids, ids): the training sequences of ``docs``.

    Null and empty texts are documents with their end id alone; repeated rows and rows
    without a doc_id are packed like others. An empty table has no sequences.
    """
    placed = packed_pieces(token_pieces(docs, definition, limit, with_ids=True), limit)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    return placed.groupBy("sequence_id").agg(parts).select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which training sequence holds each piece of every document, and where."""
    docs = corpus_table(spark, data_dir, "documents")
    return packed_pieces(token_pieces(docs, tokenizer_file(TOKENIZER)))
