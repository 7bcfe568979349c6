"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A text is cut into units (a run of letters A-Z, or any other character). Two cuts, drawn
from the doc_id, part it into prefix, middle and suffix, and markers tell the parts of the
rearranged text. Documents travel as pieces of some thousand units, keyed by document and
place in the output: after one shuffle they arrive in order, so that a text of any length
is digested or joined piece by piece. Sorting a partition's pieces once more, by the
places that the markers tell, restores the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.llm.tables import corpus_table
from beatcast.llm.words import text_slices, utf8

PREFIX, SUFFIX, MIDDLE = MARKERS = b"<P>", b"<S>", b"<M>"
# The order in which the parts stand in the original text.
ORIGINAL = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
# Shares (in percent) of texts that are rearranged, and of those that begin with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20
# Units of one piece.
PIECE_UNITS = 8192
# Bytes of pieces, or of texts, that are handed on at a time.
BATCH_BYTES = 4 << 20

ABOUT = "place long, copy long, doc_id long, n long, form string, prefix_chars long, middle_chars long"
KEYS = ABOUT.count(",") + 1

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def draws(doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the doc_id alone (nothing stands for null)."""
    text = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(text[i : i + 8], 16) for i in range(0, 32, 8)]


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which units start, and where characters do (as flags)."""
    character = (data & 0xC0) != 0x80
    letter = _LETTER[data]
    joined = np.zeros(len(data), bool)
    joined[1:] = letter[1:] & letter[:-1]
    joined[offsets[:-1][offsets[:-1] < len(data)]] = False
    return np.flatnonzero(character & ~joined), character


def arrangement(doc_id: int | None, text: bytes, n: int) -> tuple[str, int, int]:
    """Form of a text of ``n`` units, and the units before its first and second cut."""
    h1, h2, h3, h4 = draws(doc_id)
    if not n or h3 % 100 >= REARRANGED or any(marker in text for marker in MARKERS):
        return "plain", n, n
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    return "spm" if h4 % 100 < SUFFIX_FIRST else "psm", first, second


def record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``BATCH_BYTES``; the last column tells the size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1])
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _schema(*last: tuple[str, pa.DataType]) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ABOUT.split(", "))] + list(last))


PIECES = _schema(("position", pa.int64()), ("piece", pa.binary()))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of every document, numbered in the order of the rearranged text."""

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        data, offsets = utf8(batch.column("text"))
        units, character = unit_starts(data, offsets)
        firsts = np.searchsorted(units, offsets).tolist()
        keys = zip(*(batch.column(name).to_pylist() for name in ("place", "copy", "doc_id")))
        for i, (place, copy, doc_id) in enumerate(keys):
            begin, end = offsets[i], offsets[i + 1]
            text, n = data[begin:end].tobytes(), firsts[i + 1] - firsts[i]
            form, first, second = arrangement(doc_id, text, n)
            at = np.append(units[firsts[i] : firsts[i + 1]], end) - begin
            cuts = at[[first, second]] + begin
            chars = [None, None] if form == "plain" else [int(character[a:b].sum()) for a, b in ((begin, cuts[0]), cuts)]
            parts = {PREFIX: (0, first), SUFFIX: (second, n), MIDDLE: (first, second)}
            if form == "plain":
                parts = {b"": (0, n)}
            elif form == "spm":
                parts = {part: parts[part] for part in (SUFFIX, PREFIX, MIDDLE)}
            position = 0
            for marker, (start, stop) in parts.items():
                for unit in range(start, max(stop, start + 1), PIECE_UNITS):
                    piece = text[at[unit] : at[min(unit + PIECE_UNITS, stop)]]
                    yield place, copy, doc_id, n, form, *chars, position, marker + piece if unit == start else piece
                    position += 1

    for batch in text_slices(batches):
        yield from record_batches(pieces(batch), PIECES)


def output_pieces(docs: DataFrame) -> DataFrame:
    """The rearranged texts as rows of pieces, each document's together and in order."""
    keys = F.xxhash64("doc_id", "text").alias("place"), F.monotonically_increasing_id().alias("copy")
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select(*keys, "doc_id", "text")
    pieces = given.mapInArrow(_cut, f"{ABOUT}, position long, piece binary")
    return pieces.repartition("place").sortWithinPartitions("place", "copy", "position")


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Each document's shared columns, and its rows from an ordered partition as they come."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(slice(KEYS)))


class Joined(list):
    """Collects a text from its pieces; has the methods of a digest."""

    update = list.append

    def digest(self) -> bytes:
        return b"".join(self)


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n, form, prefix_chars, middle_chars, text), one per document.

    ``text`` is the training text: ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle), or the ``plain`` original. Null and empty texts give an empty plain
    text, and texts that hold a marker stay plain. Repeated rows are returned as often as
    they come; rows without a doc_id share their draws.
    """

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((*about, b"".join(row[-1] for row in rows)) for about, rows in _documents(batches))
        yield from record_batches(texts, _schema(("text", pa.binary())))

    texts = output_pieces(docs).mapInArrow(joined, f"{ABOUT}, text binary")
    return texts.drop("place", "copy").withColumn("text", F.col("text").cast("string"))


def round_trips(docs: DataFrame, digest: Callable = hashlib.sha256) -> DataFrame:
    """Rows (doc_id, n, form, prefix_chars, middle_chars, output, restored), as digests of both texts.

    The restored text is rebuilt from the pieces of the output and its form alone. Any
    ``digest`` with ``update`` and ``digest`` will do; ``Joined`` returns the texts.
    """

    def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The output's digest, and its pieces under their places in the original."""

        def rows() -> Iterator[tuple]:
            for about, pieces in _documents(batches):
                whole, part = digest(), 0
                for *_, position, piece in pieces:
                    whole.update(piece)
                    if about[4] != "plain" and piece[:3] in ORIGINAL:
                        part, piece = ORIGINAL[piece[:3]], piece[3:]
                    yield *about, part << 40 | position, piece
                yield *about, -1, whole.digest()

        yield from record_batches(rows(), PIECES)

    def restored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for about, pieces in _documents(batches):
                output, whole = next(pieces)[-1], digest()
                for row in pieces:
                    whole.update(row[-1])
                yield *about, output, whole.digest()

        yield from record_batches(rows(), _schema(("output", pa.binary()), ("restored", pa.binary())))

    pieces = output_pieces(docs).mapInArrow(digested, f"{ABOUT}, position long, piece binary")
    again = pieces.sortWithinPartitions("place", "copy", "position")
    return again.mapInArrow(restored, f"{ABOUT}, output binary, restored binary").drop("place", "copy")


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the training text and of the text restored from it."""
    found = round_trips(corpus_table(spark, data_dir, "documents"))
    digests = [F.lower(F.hex(name)).alias(f"{name}_sha256") for name in ("output", "restored")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
