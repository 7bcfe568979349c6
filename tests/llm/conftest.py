"""Small made-up documents, with the rows that break careless code."""

from __future__ import annotations

import random

import pytest
from made_texts import sentence

# Columns whose names the operators use themselves.
EXTRA = "row string, size long, score double, words array<string>, n_words long, copies int, marked string"
SCHEMA = f"doc_id long, text string, lang string, source string, {EXTRA}"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Turns rows (doc_id, text[, lang[, source]]) into documents with clashing extra columns."""

    def make(rows):
        full = [(*row, *(None,) * (4 - len(row)), "mine", 1, 0.5, ["x"], 2, 3, "m") for row in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, unusual spaces, one word, non-ASCII, and a very long text."""
    rng = random.Random(4)
    return [
        None, "", " \t\n ", "\x0bone\x0c\rtwo\x1cstill two\xa0", "word", "Ünïcödé ÉCOLE ß Ж 漢字 😀 école",
        "\n".join(sentence(rng, 12) for _ in range(2000)), "a\n\nb\na\n", "123 456 !!! ...",
    ]
