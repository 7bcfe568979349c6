"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Of six blocks of a 64-bit fingerprint, three bits can touch three at most, so two
fingerprints that near agree in three whole blocks. Each is sent to twenty places, one for
every choice of three blocks, and meets there only those with the same 31 to 33 bits. In a
place the sorted fingerprints form a binary trie: pairs of nodes are followed downwards
together, the bits in which they differ are counted, and a pair is given up once it exceeds
the budget.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.llm.components import connected_components
from beatcast.llm.tables import BROADCAST_ROWS, corpus_table, stored
from beatcast.llm.words import text_slices

SHINGLE_WORDS = 3
MAX_BITS = 3
# Blocks of a fingerprint, and how many of them two near fingerprints have in common.
BLOCKS, IN_COMMON = 6, 3
# Bits below those that all choices of blocks have in common.
OPEN_BITS = 33
# Fingerprints of a place with more than this many must agree in one more block.
GROUP_ROWS = 4096
# Node pairs, and pairs of fingerprints below them, that are held in memory at once.
PAIRS_AT_ONCE = 1 << 20


def shingle_hashes(text: bytes, length: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 (seed 42) of every run of ``length`` words, or of all words if there are fewer."""
    words = text.lower().split()
    joined = b" ".join(words)
    if len(words) <= length:
        return [xxhash.xxh64_intdigest(joined, 42)] if words else []
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-length] + 1))
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[length - 1 :].tolist())]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint per run of ``counts`` hashes: the bits set in over half of them."""
    prints = np.zeros(len(counts), dtype=np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        first = np.cumsum(counts)[some] - counts[some]
        for bit in range(64):
            shift = np.uint64(bit)
            ones = np.add.reduceat((hashes >> shift) & np.uint64(1), first)
            prints[some] |= (2 * ones > counts[some].astype(np.uint64)).astype(np.uint64) << shift
    return prints


def with_fingerprints(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, bits): each document's fingerprint as a long; 0 without words."""

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes = [shingle_hashes((text or "").encode(), length) for text in batch.column("text").to_pylist()]
            counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
            flat = np.fromiter((h for own in hashes for h in own), np.uint64, counts.sum())
            bits = majority_bits(flat, counts).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(prints, "doc_id long, bits long")


def _cross(a: np.ndarray, b: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs below node pairs; i < j where a node is met with itself."""
    wide = b[:, 1] - b[:, 0]
    sizes = (a[:, 1] - a[:, 0]) * wide
    node = np.repeat(np.arange(len(a)), sizes)
    at = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    i, j = a[node, 0] + at // wide[node], b[node, 0] + at % wide[node]
    keep = ~same[node] | (i < j)
    return i[keep], j[keep]


def trie_pairs(keys: np.ndarray, groups: np.ndarray, budget: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of keys in one group that differ in at most ``budget`` bits.

    ``keys`` are distinct within a group and sorted by group and key; the keys of a group
    agree above their ``OPEN_BITS``. A trie node is the run of keys that share its path.
    """
    edges = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
    nodes = np.stack((edges[:-1], edges[1:]), axis=1)
    nodes = nodes[nodes[:, 1] - nodes[:, 0] > 1]
    ones: dict[int, np.ndarray] = {}
    stack = [(OPEN_BITS - 1, nodes, nodes, np.zeros(len(nodes), np.int8), np.ones(len(nodes), bool))]
    while stack:
        bit, a, b, differ, same = stack.pop()
        pairs = (a[:, 1] - a[:, 0]) * (b[:, 1] - b[:, 0])
        small = (pairs <= 64) | (bit < 0)
        found = np.flatnonzero(small)
        for part in np.split(found, np.flatnonzero(np.diff(np.cumsum(pairs[found]) // PAIRS_AT_ONCE)) + 1):
            i, j = _cross(a[part], b[part], same[part])
            near = np.bitwise_count(keys[i] ^ keys[j]) <= budget
            yield i[near], j[near]
        left = np.flatnonzero(~small)
        if not len(left):
            continue
        if len(left) > PAIRS_AT_ONCE:
            for half in np.array_split(left, 2):
                stack.append((bit, a[half], b[half], differ[half], same[half]))
            continue
        a, b, differ, same = a[left], b[left], differ[left], same[left]
        if bit not in ones:
            ones[bit] = np.concatenate(([0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int32)))
        mid_a, mid_b = (x[:, 1] - (ones[bit][x[:, 1]] - ones[bit][x[:, 0]]) for x in (a, b))
        a0, a1 = np.stack((a[:, 0], mid_a), 1), np.stack((mid_a, a[:, 1]), 1)
        b0, b1 = np.stack((b[:, 0], mid_b), 1), np.stack((mid_b, b[:, 1]), 1)
        other = ~same
        a = np.concatenate((a0, a1, a0, a1[other]))
        b = np.concatenate((b0, b1, b1, b0[other]))
        differ = np.concatenate((differ, differ, differ + 1, differ[other] + 1))
        same = np.concatenate((same, same, np.zeros(len(same) + other.sum(), bool)))
        alive = (differ <= budget) & (a[:, 1] > a[:, 0]) & (b[:, 1] > b[:, 0]) & ~(same & (a[:, 1] - a[:, 0] < 2))
        stack.append((bit - 1, a[alive], b[alive], differ[alive], same[alive]))


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the sets that ``labels`` (each position's smallest known partner) gives i and j."""
    while True:
        low, high = np.minimum(labels[i], labels[j]), np.maximum(labels[i], labels[j])
        apart = low < high
        if not apart.any():
            return labels
        i, j = i[apart], j[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _links(tables: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect what lies within the budget, from rows sorted by place and key."""

    def solved(place: np.ndarray, key: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
        labels = np.arange(len(key))
        for i, j in trie_pairs(key.view(np.uint64), place):
            labels = merge_labels(labels, i, j)
        linked = np.flatnonzero(labels != np.arange(len(key)))
        return pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[labels[linked]])], ["high", "low"])

    rest = [np.zeros(0, np.int64)] * 3
    for batch in tables:
        rows = [np.concatenate((old, batch.column(c).to_numpy())) for c, old in zip(("place", "key", "doc_id"), rest)]
        last = int(np.flatnonzero(np.concatenate(([True], rows[0][1:] != rows[0][:-1])))[-1])
        if last:
            yield solved(*(x[:last] for x in rows))
        rest = [x[last:] for x in rows]
    if len(rest[0]):
        yield solved(*rest)


def covering_keys(keys: np.ndarray, width: int, blocks: int, in_common: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every choice of ``in_common`` blocks: where each key goes, and the key with these blocks on top.

    The blocks part the lowest ``width`` bits; what stands above them stays. Places of
    different choices differ.
    """
    edges = [width * i // blocks for i in range(blocks + 1)]
    spans = list(zip(edges, edges[1:]))
    above = keys >> np.uint64(width) << np.uint64(width) if width < 64 else np.zeros_like(keys)
    choices = list(combinations(spans, in_common))
    for number, chosen in enumerate(choices):
        moved, shared = np.zeros_like(keys), sum(high - low for low, high in chosen)
        for low, high in [*chosen, *(span for span in spans if span not in chosen)]:
            moved = moved << np.uint64(high - low) | keys >> np.uint64(low) & np.uint64((1 << high - low) - 1)
        yield (moved >> np.uint64(width - shared)) * np.uint64(len(choices)) + np.uint64(number), above | moved


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint under the places where it meets those near to it."""
    for batch in batches:
        for place, key in covering_keys(batch.column("bits").to_numpy().view(np.uint64), 64, BLOCKS, IN_COMMON):
            columns = [pa.array(place.view(np.int64)), pa.array(key.view(np.int64)), batch.column("doc_id")]
            yield pa.RecordBatch.from_arrays(columns, ["place", "key", "doc_id"])


def _narrower_places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Crowded places parted by one more block that two near fingerprints have in common."""
    for batch in batches:
        crowd = batch.column("place").to_numpy()
        for place, key in covering_keys(batch.column("key").to_numpy().view(np.uint64), OPEN_BITS, MAX_BITS + 1, 1):
            # Below 2**12 within a crowd; negative, unlike the places above.
            columns = [pa.array(~(crowd << 12 | place.view(np.int64))), pa.array(key.view(np.int64)), batch.column("doc_id")]
            yield pa.RecordBatch.from_arrays(columns, ["place", "key", "doc_id"])


def linked_prints(prints: DataFrame) -> DataFrame:
    """Edges (high, low) between the doc_ids of near fingerprints, from distinct (bits, doc_id).

    Every pair within the budget ends up connected; pairs are not listed one by one, so a
    large family of near copies gives no more edges than members. A fingerprint is copied
    20 times, and 80 times at most where many crowd, whatever the size of the corpus.
    """
    kinds = "place long, key long, doc_id long"
    placed = prints.select("bits", "doc_id").mapInArrow(_places, kinds)
    crowded = placed.groupBy("place").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_ROWS)
    crowded = stored(crowded.select(F.col("place").alias("crowd")), "crowded-prints")
    if not crowded.isEmpty():
        crowds = placed.join(crowded, F.col("place") == F.col("crowd")).drop("crowd")
        others = placed.join(crowded, F.col("place") == F.col("crowd"), "left_anti")
        placed = others.unionByName(crowds.mapInArrow(_narrower_places, kinds))
    return placed.repartition("place").sortWithinPartitions("place", "key").mapInArrow(_links, "high long, low long")


def near_duplicate_groups(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, bits, component_id), one per document.

    ``component_id`` is the smallest doc_id that is reachable over fingerprints differing
    in at most three bits, the document itself included. Null and empty texts have
    fingerprint 0 and are linked like others. Repeated rows are returned as often as they
    come. A null doc_id joins its fingerprint's group and names none.
    """
    prints = stored(with_fingerprints(docs, length), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    known = distinct.where("first_id IS NOT NULL").select("bits", F.col("first_id").alias("doc_id"))
    components = connected_components(linked_prints(known))
    named = distinct.join(components, F.col("first_id") == F.col("node"), "left").select(
        F.col("bits").alias("own_bits"), F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(stored(named, "fingerprint-groups"), F.col("bits") == F.col("own_bits")).drop("own_bits")


def without_near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest doc_id.

    Of repeated rows one stays. Documents without a doc_id come after the others, so one of
    them stays where a group has no doc_id.
    """
    rows = docs.select(F.struct("*").alias("row")).withColumn("print", F.xxhash64("row.text"))
    # Stand-ins at the upper end of the numbers, one for each text.
    last = F.lit((1 << 63) - 1) - F.col("print").bitwiseAND(F.lit((1 << 56) - 1))
    rows = rows.withColumn("doc_id", F.coalesce(F.col("row.doc_id").cast("long"), last))
    groups = near_duplicate_groups(rows.select("doc_id", "row.text"), length)
    # Ids and hashes decide; texts are moved only where very many documents go.
    removed = stored(groups.where("component_id != doc_id").select(F.col("doc_id").alias("gone")).distinct(), "removed-documents")
    few = removed.count() <= BROADCAST_ROWS
    kept = rows.join(F.broadcast(removed) if few else removed, F.col("doc_id") == F.col("gone"), "left_anti")
    repeated = rows.groupBy("doc_id", "print").count().where("count > 1")
    repeated = stored(repeated.select(F.col("doc_id").alias("twice"), F.col("print").alias("same")), "repeated-documents")
    if repeated.isEmpty():
        return kept.select("row.*")
    again = (F.col("doc_id") == F.col("twice")) & (F.col("print") == F.col("same"))
    once = kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "print"])
    return kept.join(repeated, again, "left_anti").unionByName(once).select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the near-duplicate group it belongs to."""
    groups = near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
