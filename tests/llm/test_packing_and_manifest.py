"""Packing, fill-in-the-middle and Merkle manifests, against direct versions on small tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from made_texts import sentence
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatcast.llm import fill_in_middle, merkle, packing
from beatcast.llm.positions import with_positions
from beatcast.llm.token_ids import tokenizer_file


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def as_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def saved(tmp_path, odd_texts):
    """Writes documents (doc_id, text, lang, source, n_chars) to a data folder."""

    def save(docs):
        folder = str(tmp_path / "data")
        docs.withColumn("n_chars", F.length("text")).write.parquet(f"{folder}/documents.parquet")
        return folder

    return save


def rows_with_oddities(odd_texts):
    rng = random.Random(11)
    texts = [*odd_texts, "It's 1990s' style: don't, 'TIS Kİ é ≠ 　x", "a <S> b", "A" * 30_000]
    langs = ["en", "de", None, "é"]
    rows = [(i, text, langs[i % 4]) for i, text in enumerate(texts)]
    rows += [(i, sentence(rng, rng.randint(1, 30)).title(), "en") for i in range(100, 190)]
    return [*rows, rows[3], (None, "No number", "en"), (None, "No number", "en"), (7, "Same doc_id", "de")]


def rearranged(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    h = sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(units), form, len(prefix), len(middle), output


@pytest.mark.parametrize("units", [8192, 3])
def test_texts_are_rearranged_and_restored(spark, make_docs, odd_texts, saved, monkeypatch, units):
    monkeypatch.setattr(fill_in_middle, "PIECE_UNITS", units)
    monkeypatch.setattr(fill_in_middle, "BATCH_BYTES", 5000)
    rows = rows_with_oddities([text and text[:3000] for text in odd_texts])
    docs = make_docs(rows)
    expected = [rearranged(*row[:2]) for row in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert as_rows(fill_in_middle.fill_in_middle(docs)) == sorted(expected, key=str)
    digests = [(*row[:5], sha(row[5]), sha(text or "")) for row, (_, text, _) in zip(expected, rows)]
    assert as_rows(fill_in_middle.rearranged_documents(spark, saved(docs))) == sorted(digests, key=str)
    assert fill_in_middle.fill_in_middle(make_docs([])).count() == 0


def manifest(rows):
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified), node by node."""
    code = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = {}
    for doc_id, text, lang in rows:
        low = text and re.sub("[A-Z]", lambda m: m[0].lower(), text)
        leaf, changed = (sha(*map(code, (doc_id, None, lang, None if text is None else len(text), t))) for t in (text, low))
        tampered = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf, changed if tampered else leaf))

    def tree(nodes):
        paths, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for i, place in enumerate(at):
                run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
                paths[i].append((run[: place % 8], run[place % 8 + 1 :]))
                at[i] = place // 8
            nodes = [sha(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
        return nodes[0], paths

    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf[2] for leaf in sorted(groups[lang])]) for lang in order]
    root, upper = tree([subroot for subroot, _ in trees])
    for lang, (subroot, paths), top in zip(order, trees, upper):
        for (known, doc_id, leaf, folded), path in zip(sorted(groups[lang]), paths):
            for left, right in path + top:
                folded = sha(*left, folded, *right)
            proof = sha(*(node for left, right in path + top for node in left + right))
            yield doc_id if known else None, leaf, subroot, root, proof, folded, folded == root


@pytest.mark.parametrize("groups", ["few", "one", "many"])
def test_manifest_matches_a_tree_built_node_by_node(spark, make_docs, odd_texts, saved, groups):
    rows = rows_with_oddities(odd_texts)
    if groups == "one":
        rows = [(1, "Alone", "en")]
    elif groups == "many":
        rows = [(i, text, f"l{(i or 0) % 70}") for i, text, _ in rows]
    got = as_rows(merkle.verified_documents(spark, saved(make_docs(rows))))
    assert got == sorted(manifest(rows), key=str)


def test_manifest_of_an_empty_table(spark, make_docs, saved):
    assert merkle.verified_documents(spark, saved(make_docs([]))).count() == 0


def test_positions_in_groups_of_any_size(spark):
    rows = [(None if i % 3 == 0 else "b" if i % 7 else "a", -i) for i in range(500)]
    got = with_positions(spark.createDataFrame(rows, "name string, value long").repartition(5), "name", "value")
    by_name = {name: sorted(value for other, value in rows if other == name) for name in (None, "a", "b")}
    expected = [(name, value, i, len(values)) for name, values in by_name.items() for i, value in enumerate(values)]
    assert as_rows(got) == sorted(expected, key=str)


def test_packed_documents(spark, make_docs, odd_texts, saved):
    rows = rows_with_oddities(odd_texts)
    tokenizer = Tokenizer.from_str(tokenizer_file(packing.TOKENIZER))
    tokens = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for _, text, _ in rows]
    pieces = [
        (row[0], at // 4096, at, len(ids[at : at + 4096]), zlib.crc32(np.array(ids[at : at + 4096], "<u4").tobytes()))
        for row, ids in zip(rows, tokens) for at in range(0, len(ids), 4096)
    ]
    got = packing.packed_documents(spark, saved(make_docs(rows))).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(pieces, key=str)
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 4096
    assert len(sequences) == -(-sum(map(len, tokens)) // 4096)


def test_packed_sequences_hold_whole_documents(make_docs):
    rng = random.Random(12)
    docs = make_docs([(i, sentence(rng, rng.randint(0, 60))) for i in range(200)])
    definition = tokenizer_file(packing.TOKENIZER)
    tokenizer = Tokenizer.from_str(definition)
    sequences = packing.packed_sequences(docs, definition, limit=100).collect()
    cut = {}
    for r in sequences:
        assert len(r.ids) <= 100
        for doc_id in r.doc_ids:
            cut.setdefault(doc_id, []).append(r)
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text, add_special_tokens=False).ids, 1]
        if len(ids) <= 100:
            (own,) = cut[r.doc_id]
            assert any(own.ids[i : i + len(ids)] == ids for i in range(len(own.ids)))
    assert packing.packed_sequences(make_docs([]), definition).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plans_use_every_piece_once_and_waste_little(seed):
    rng = np.random.default_rng(seed)
    limit = 64
    counts = np.zeros(limit + 1, np.int64)
    lengths = rng.integers(1, [limit, 12, 40, 64, 33, 2][seed] + 1, [300, 500, 3, 1, 5000, 999][seed])
    np.add.at(counts, lengths, 1)
    used, sequences = np.zeros(limit + 1, np.int64), 0
    plan = packing.packing_plan(counts)
    for members, times in plan:
        assert sum(members) <= limit and times > 0
        np.add.at(used, list(members), times)
        sequences += times
    assert (used == counts).all() and len(plan) <= 2 * limit
    # A sequence of its own for each piece over half of the limit, or the words to hold.
    least = max(-(-int(lengths.sum()) // limit), int((lengths * 2 > limit).sum()))
    assert sequences <= least * 1.02 + 1


def test_sums_of_up_to_three_lengths():
    left = np.array([0, 1, 0, 2, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0])
    sums = packing.ExactSums(left)
    assert [sums.find(n) for n in (3, 4, 6, 7, 2, 11, 13, 9)] == [(3,), (3, 1), (3, 3), (7,), (), (7, 3, 1), (7, 3, 3), ()]
    left[3] = 1
    assert (sums.find(13), sums.find(6), sums.find(11)) == ((), (), (7, 3, 1))
