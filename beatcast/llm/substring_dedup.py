"""Removing passages that an earlier document, or an earlier place, already holds.

A passage is a window of 20 words. Two equal windows hold the same five-word runs, so they
agree on the one with the smallest hash, their anchor. That splits the work:

1. Every document is cut into segments, stretches of neighbouring windows with one anchor.
   Anchors that occur only once in the corpus are dropped here, and with them most text.
2. The remaining segments are sent to shards by anchor. Each shard builds a compressed
   FM-index of its segments and streams them through it: the matching statistics tell
   where 20 words and more occur elsewhere, and the sampled places which one is earliest.
3. Windows that also start earlier are sent back to their documents, whose covered words go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.llm.fm_index import FmIndex
from beatcast.llm.tables import corpus_table, stored
from beatcast.llm.words import mixed, run_hashes, span_hashes, text_slices, utf8, word_spans

WINDOW = 20
ANCHOR = 5
# Windows of an anchor that has more segments than this are dealt to several shards.
SEGMENTS = 2000
# Words that one FM-index holds, about.
SHARD_WORDS = 500_000

OWNER = "struct<doc_id:long,print:long>"


def owner() -> Column:
    """A document's doc_id, and a hash that tells apart texts which share one."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print"))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and each text's first word (plus the end)."""
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends), first


def find_segments(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, windows, anchor, repeats) of every segment; ``start`` counts from the text.

    ``repeats`` marks segments in which a window occurs twice.
    """
    if len(words) < WINDOW:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, bool))
    runs = len(words) - ANCHOR + 1
    at = np.arange(runs)
    shingles = run_hashes(words, at, at + ANCHOR)
    span = WINDOW - ANCHOR + 1
    close = np.zeros(runs, bool)
    for step in range(1, span + 1):  # neighbouring places of one anchor are at most this far apart
        close[:-step] |= shingles[:-step] == shingles[step:]
    lowest, width = shingles, 1
    while width < span:  # smallest shingle among the next ``span``
        step = min(width, span - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    starts = np.arange(len(lowest))
    text = np.searchsorted(first, starts, "right") - 1
    inside = starts + WINDOW <= first[text + 1]
    starts, text, lowest = starts[inside], text[inside], lowest[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (starts[1:] != starts[:-1] + 1) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    windows = np.diff(np.append(begin, len(starts)))
    seen = np.concatenate(([0], np.cumsum(close)))
    # Only segments that hold a five-word run twice can hold a window twice.
    maybe = np.flatnonzero(seen[starts[begin] + windows - 1 + span] > seen[starts[begin]])
    segment, length = np.repeat(maybe, windows[maybe]), windows[maybe]
    at = np.arange(length.sum()) + np.repeat(starts[begin[maybe]] - np.cumsum(length) + length, length)
    content = run_hashes(words, at, at + WINDOW)
    order = np.lexsort((content, segment))
    same = (np.diff(content[order]) == 0) & (np.diff(segment[order]) == 0)
    repeats = np.zeros(len(begin), bool)
    repeats[segment[order[1:]][same]] = True
    return text[begin], starts[begin] - first[text[begin]], windows, lowest[begin], repeats


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        text, start, windows, anchor, repeats = find_segments(*hashed_words(batch.column("text")))
        columns = [batch.column("owner").take(pa.array(text)), *map(pa.array, (start, windows, anchor.view(np.int64), repeats))]
        yield pa.RecordBatch.from_arrays(columns, ["owner", "start", "windows", "anchor", "repeats"])


def repeated_segments(docs: DataFrame) -> DataFrame:
    """Rows (owner, start, windows, anchor, shards): segments whose anchor is not alone."""
    given = docs.where("text IS NOT NULL").select("text", owner().alias("owner"))
    found = given.mapInArrow(_segments, f"owner {OWNER}, start long, windows long, anchor long, repeats boolean")
    counts = found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("repeats").alias("repeats"))
    shared = counts.where((F.col("n") > 1) | F.col("repeats")).select("anchor", F.ceil(F.col("n") / SEGMENTS).alias("shards"))
    return found.drop("repeats").join(shared, "anchor").select("owner", "start", "windows", "anchor", "shards")


def _with_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments with the hashes of their words; the second of two equal ones comes without.

    What a slice of documents holds twice is merged here, so a passage that very many
    documents share reaches its shard once per slice; its other places are dealt out evenly.
    """
    for batch in text_slices(batches):
        words, first = hashed_words(batch.column("text"))
        lists = batch.column("segments")
        text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        start, windows, anchor, shards = (x.to_numpy() for x in lists.flatten().flatten())
        times = np.where(shards > 1, windows, 1)  # a crowded anchor's windows go one by one
        part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        text, start, anchor, shards = (np.repeat(x, times) for x in (text, start, anchor, shards))
        windows = np.where(shards > 1, 1, np.repeat(windows, times))
        start = start + part
        begin = first[text] + start
        content = run_hashes(words, begin, begin + windows + WINDOW - 1)
        shard = np.where(shards > 1, mixed(anchor.view(np.uint64) + content % shards.astype(np.uint64)), anchor.view(np.uint64))
        owners = batch.column("owner")
        doc, mark = (x.to_numpy(zero_copy_only=False) for x in owners.flatten())
        order = np.lexsort((start, doc[text], content))
        again = np.zeros(len(order), bool)
        earlier, later = order[:-1], order[1:]
        same = content[earlier] == content[later]
        # Repeated rows are not earlier than each other.
        tied = same & (doc[text[earlier]] == doc[text[later]]) & (start[earlier] == start[later])
        run = np.maximum.accumulate(np.where(np.concatenate(([True], ~tied)), np.arange(len(order)), 0)) if len(order) else order
        again[order] = np.concatenate((np.zeros(min(len(order), 1), bool), same))[run] if len(order) else False
        shard = np.where(again, mixed(shard + begin.astype(np.uint64)), shard)
        length = np.where(again, 0, windows + WINDOW - 1)
        ends = np.concatenate(([0], np.cumsum(length)))
        place = np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])
        binary = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(ends * 8), pa.py_buffer(words[place])])
        names = ["shard", "owner", "start", "windows", "words"]
        columns = [pa.array(shard.view(np.int64)), owners.take(pa.array(text)), pa.array(start), pa.array(windows), binary.cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)


def earlier_windows(text: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which windows of an indexed text also start where ``rank`` is smaller.

    ``text`` holds sequences of symbols from 1 on, each closed by a 0; ``rank`` says how
    early each position stands in the corpus.
    """
    index = FmIndex(text, WINDOW)
    length, suffix = index.matching_statistics(text)
    # The earliest place of every window that occurs twice, at the first suffix of its range.
    earliest = np.full(len(text), np.iinfo(np.int64).max)
    rows = index.repeated
    if len(rows):
        first = index.groups(WINDOW)[0][rows]
        new = np.flatnonzero(np.diff(first, prepend=-1))
        earliest[first[new]] = np.minimum.reduceat(rank[index.locate(rows)], new)
    return (length == WINDOW) & (earliest[suffix] < rank)


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows (owner, start, windows) that also start earlier, from rows sorted by shard."""

    def solved(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        data, ends = utf8(rows["words"].combine_chunks().cast(pa.large_binary()))
        words, ends = data.view(np.uint64) if data.ctypes.data % 8 == 0 else data.copy().view(np.uint64), ends // 8
        owners = rows["owner"].combine_chunks()
        doc = pa.compute.struct_field(owners, "doc_id").to_numpy(zero_copy_only=False)
        start, windows = (rows[name].to_numpy() for name in ("start", "windows"))
        length = np.diff(ends)
        # Segments without words are known to stand earlier in their slice of documents.
        again, kept = np.flatnonzero(length == 0), np.flatnonzero(length)
        length = length[kept]
        closed = np.cumsum(length + 1)
        text = np.zeros(int(length.sum()) + len(kept), np.int32)
        inside = np.ones(len(text), bool)
        inside[closed - 1] = False
        text[inside] = np.unique(words, return_inverse=True)[1] + 1
        member = np.repeat(kept, length + 1)
        place = start[member] + np.arange(len(text)) - np.repeat(closed - length - 1, length + 1)
        # Repeated rows tie, so they are not earlier than each other.
        rank = np.unique(doc, return_inverse=True)[1][member] << 32 | place
        hit = np.flatnonzero(earlier_windows(text, rank)) if len(text) else np.zeros(0, np.int64)
        run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
        hit, length = hit[run], np.diff(np.append(run, len(hit)))
        columns = [
            owners.take(pa.array(np.concatenate((again, member[hit])))),
            pa.array(np.concatenate((start[again], place[hit]))),
            pa.array(np.concatenate((windows[again], length))),
        ]
        return pa.RecordBatch.from_arrays(columns, ["owner", "start", "windows"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("words").nbytes // 8
        if size > SHARD_WORDS:
            rows = pa.Table.from_batches(held)
            shard = rows["shard"].to_numpy()
            cut = int(np.searchsorted(shard, shard[-1]))
            if cut:
                yield solved(rows.slice(0, cut))
                held, size = rows.slice(cut).to_batches(), rows.slice(cut)["words"].nbytes // 8
    if held:
        yield solved(pa.Table.from_batches(held))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Rows (owner, start, windows): runs of windows that also start earlier in the corpus."""
    segments = stored(repeated_segments(docs), "repeated-segments")
    # Sets, since rows that repeat a document have the same segments.
    grouped = segments.groupBy("owner").agg(F.collect_set(F.struct("start", "windows", "anchor", "shards")).alias("segments"))
    texts = docs.select(owner().alias("of"), "text").join(grouped, F.col("of") == F.col("owner")).select("text", "owner", "segments")
    spread = texts.mapInArrow(_with_words, f"shard long, owner {OWNER}, start long, windows long, words binary")
    shards = spread.repartition("shard").sortWithinPartitions("shard")
    return shards.mapInArrow(_search, f"owner {OWNER}, start long, windows long")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        kept, counts = [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            words = (text or "").encode().split()
            if runs:
                keep = np.ones(len(words), bool)
                for run in runs:
                    keep[run["start"] : run["start"] + run["windows"] + WINDOW - 1] = False
                counts.append((len(words), len(words) - int(keep.sum())))
                words = compress(words, keep.tolist())
            else:
                counts.append((len(words), 0))
            kept.append(b" ".join(words).decode())
        total, removed = zip(*counts)
        columns = [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, n_removed, kept_text), one per document.

    ``kept_text`` joins the words outside of repeated windows by single spaces. Earlier means
    a smaller doc_id, or an earlier place in one document; rows that repeat a doc_id and its
    text are not earlier than each other. Null and empty texts have no words, and texts of
    fewer than 20 words lose none. A null doc_id counts as the smallest.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), "text")
    found = stored(repeated_passages(docs), "repeated-passages")
    runs = found.groupBy("owner").agg(F.collect_set(F.struct("start", "windows")).alias("runs"))
    joined = docs.select("doc_id", "text", owner().alias("of")).join(runs, F.col("of") == F.col("owner"), "left")
    cut = joined.select("doc_id", "text", "runs").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses to passages found earlier, and a hash of the rest."""
    cut = remove_repeated_passages(corpus_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
