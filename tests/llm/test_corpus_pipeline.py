"""The pipeline from raw documents to a training mix, stage by stage."""

from __future__ import annotations

import collections
import random

import corpus_pipeline
import pytest
from made_texts import sentence


@pytest.fixture()
def corpus(spark, tmp_path):
    """Saves the three tables that the pipeline reads."""

    def save(documents, benchmark, labels):
        folder = str(tmp_path / "corpus")
        spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return folder

    return save


def test_stages_take_effect_one_after_another(spark, corpus):
    rng = random.Random(21)
    texts = {i: sentence(rng, 60) for i in range(60)}
    item = sentence(rng, 20)
    texts |= {100: texts[3], 101: texts[3] + "\n", 102: f"{texts[4]} {item}", 103: None, 104: "12 34 !", 105: f"{sentence(rng, 60)} Mr. Adler"}
    rows = [(i, text, "xx", "ab"[i % 2], text and len(text)) for i, text in texts.items()]
    folder = corpus(rows, [(1, item)], [(i, i % 2, 0) for i in range(60)])
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    times = collections.Counter(r.doc_id for r in mix.collect())
    assert not times.keys() & {100, 101, 102, 103, 104} and max(times.values()) <= 3
    assert all(r.text == texts[r.doc_id] for r in mix.collect() if r.doc_id != 105)
    assert not any("Adler" in r.text for r in mix.collect())
    taken = collections.Counter()
    for r in mix.collect():
        taken[r.source] += len(r.text.split())
    total = sum(len(texts[i].split()) for i in [*range(60), 105])
    assert abs(taken["a"] - total / 3) < 70 and abs(taken["b"] - 2 * total / 3) < 70


def test_a_corpus_without_documents(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [], [])).count() == 0
