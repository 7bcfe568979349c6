"""Operators that compare documents, against brute force over small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from made_texts import sentence

from beatcast.llm import decontamination, simhash, substring_dedup
from beatcast.llm.components import connected_components
from beatcast.llm.fm_index import FmIndex


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def families(odd_texts):
    """Odd texts, copies, near copies, shared passages and one that repeats itself."""
    rng = random.Random(1)
    texts = list(odd_texts)
    passage = sentence(rng, 30)
    for _ in range(12):
        texts.append(f"{sentence(rng, 25)} {passage} {sentence(rng, 25)}")
    long = sentence(rng, 300)
    texts += [long, long, long + " end", long.replace(" ", "  \n", 3), "la " * 60, sentence(rng, 19), passage]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_fingerprints_and_groups(make_docs, odd_texts):
    rows = families(odd_texts)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(make_docs([*rows, rows[0]])).collect()}
    prints = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[doc_id].bits % (1 << 64) == prints[doc_id]
    group = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {doc_id: row.component_id for doc_id, row in got.items()} == group


def test_trie_join_finds_every_near_pair():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 1 << simhash.OPEN_BITS, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, simhash.OPEN_BITS, (40, 30, 2), dtype=np.uint64)
    keys = np.unique(centres[:, None] ^ flips[..., 0] ^ flips[..., 1])
    found = {(a, b) for i, j in simhash.trie_pairs(keys, np.zeros(len(keys))) for a, b in zip(i.tolist(), j.tolist())}
    near = np.bitwise_count(keys[:, None] ^ keys[None]) <= 3
    assert {(min(p), max(p)) for p in found} == {(a, b) for a, b in np.argwhere(near).tolist() if a < b}


def test_near_fingerprints_share_a_place():
    rng = np.random.default_rng(3)
    for width, blocks, in_common, copies in ((64, 6, 3, 20), (33, 4, 1, 4)):
        keys = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
        near = keys.copy()
        for _ in range(3):
            near ^= np.uint64(1) << rng.integers(0, width, len(keys), dtype=np.uint64)
        places = [list(simhash.covering_keys(x, width, blocks, in_common)) for x in (keys, near)]
        assert len(places[0]) == copies
        met = np.zeros(len(keys), bool)
        for (place, key), (other_place, other_key) in zip(*places):
            assert (np.bitwise_count(key ^ other_key) == np.bitwise_count(keys ^ near)).all()
            same = place == other_place
            assert (key[same] >> np.uint64(33) == other_key[same] >> np.uint64(33)).all()
            met |= same
        assert met.all()


def test_crowded_fingerprints_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 8)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) & ~0xFFFF for _ in range(5)]  # one quarter in common
    prints = sorted({rng.choice(centres) ^ (1 << rng.randrange(16, 64)) ^ (1 << rng.randrange(16, 64)) for _ in range(80)})
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    edges = simhash.linked_prints(spark.createDataFrame(rows, "bits long, doc_id long"))
    got = dict(connected_components(edges).collect())
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: got.get(i, i) for i in range(len(prints))} == dict(enumerate(group))
    assert len(set(group)) < len(prints)


def test_one_document_of_each_group_stays(make_docs):
    rng = random.Random(3)
    copied, other, third = (sentence(rng, 80) for _ in range(3))
    docs = make_docs([(5, copied), (3, copied), (3, copied), (9, other), (None, other), (None, third), (None, third), (None, third + "\n")])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(make_docs([(3, copied), (9, other), (None, third)]).collect(), key=str)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "high long, low long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def windows_of(text, length=10):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    return words, [tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))] if words else []


def test_contamination_matches_brute_force(spark, make_docs, odd_texts, monkeypatch):
    rng = random.Random(5)
    items = [sentence(rng, n) for n in (25, 10, 10, 3, 1)] + [None, "", "...!"]
    items[2] = items[1].upper() + "!"
    rows = [*enumerate(odd_texts), (50, f"x, {items[0]}."), (51, items[1]), (52, " ".join(items[0].split()[:9])),
            (53, f"{items[3]} and {items[3].title()}"), (54, f"{items[4]}-{items[4]}"), (55, f"{items[0]} {items[0]}")]
    table = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    expected = {}
    for doc_id, text in rows:
        words, hit, found = windows_of(text)[0], set(), set()
        for item_id, item in enumerate(items):
            for window in windows_of(item)[1]:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item_id))
        expected[doc_id] = (len(words), len(hit), sorted(found))
    docs = make_docs([*rows, rows[3]])
    for most in (decontamination.fits_broadcast, lambda *_: False):
        monkeypatch.setattr(decontamination, "fits_broadcast", most)
        got = decontamination.find_contamination(docs, table).collect()
        assert len(got) == len(rows) + 1
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == expected
    clean = decontamination.without_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, v in expected.items() if not v[1]}


@pytest.mark.parametrize("most", [3, 20])
def test_matching_statistics_of_streamed_texts(most):
    rng = np.random.default_rng(1)
    collection = lambda symbols, texts: np.concatenate([np.append(rng.integers(1, symbols, n), 0) for n in rng.integers(0, 90, texts)])
    text, streamed = collection(4, 40), collection(5, 30)  # the index lacks one of the symbols
    index = FmIndex(text, most)
    known = {tuple(text[i : i + n]): i for n in range(1, most + 1) for i in range(len(text) - n + 1) if (text[i : i + n] > 0).all()}
    for other in (text, streamed):
        lengths, suffixes = index.matching_statistics(other)
        for i, (length, place) in enumerate(zip(lengths.tolist(), index.locate(suffixes).tolist())):
            longest = next((n for n in range(min(most, len(other) - i), 0, -1) if tuple(other[i : i + n]) in known), 0)
            assert length == longest and (text[place : place + length] == other[i : i + length]).all()
    assert sorted(index.locate(np.arange(len(text))).tolist()) == list(range(len(text)))


def without_passages(rows):
    """(n_words, n_removed, kept_text) by doc_id, window by window."""
    seen, expected = set(), {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(window)
        expected[doc_id] = (len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep) if k).decode())
    return expected


def test_repeated_passages_match_brute_force(make_docs, odd_texts, monkeypatch):
    rows = families(odd_texts)
    expected = without_passages(rows)
    for segments in (2000, 2):  # with few and with crowded anchors
        monkeypatch.setattr(substring_dedup, "SEGMENTS", segments)
        got = substring_dedup.remove_repeated_passages(make_docs(rows)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected


def test_lines_of_every_length_that_repeat_in_one_document(make_docs):
    rng = random.Random(9)
    rows = [(n, " ".join([sentence(rng, n, "abcdefghijklmnopqrstuvwxyz")] * (20 // n + 2))) for n in range(1, 22)]
    expected = without_passages(rows)
    assert expected[16][:2] == (48, 32)
    got = substring_dedup.remove_repeated_passages(make_docs(rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected


def test_repeated_rows_keep_what_they_share(make_docs):
    text = sentence(random.Random(6), 50)
    got = substring_dedup.remove_repeated_passages(make_docs([(1, text), (1, text), (2, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 50)]


def test_many_equal_rows_take_time_in_proportion(make_docs):
    text = sentence(random.Random(7), 200)
    found = substring_dedup.repeated_passages(make_docs([(1, text)] * 300 + [(2, text)] * 300).select("doc_id", "text"))
    assert found.count() <= 300 * 181  # every copy is told once at most
    got = substring_dedup.remove_repeated_passages(make_docs([(1, text)] * 300 + [(2, text)] * 300)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0)] * 300 + [(2, 200)] * 300


def test_empty_tables(spark, make_docs):
    none, items = make_docs([]), spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicate_groups(none).count() == 0
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert decontamination.find_contamination(none, items).count() == 0
    some = decontamination.find_contamination(make_docs([(1, "a b")]), items).collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in some] == [(2, 0, [])]
