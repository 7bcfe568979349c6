"""Token ids of whole texts, worked out once for every distinct word."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words that a task remembers before it starts afresh.
REMEMBERED = 500_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's definition in ``folder`` (default: the folder $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """A tokenizer that drops white space and case and never joins letters, digits and signs.

    For such a definition the ids of a text are those of its words in turn. Words are parted
    further where ASCII letters end and around digits; what is left of plain letters goes
    straight to the merge table, and everything else through the whole tokenizer.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known: dict[str, np.ndarray] = {}

    def _learn(self, words: list[str]) -> None:
        plain = [word for word in words if word.isascii() and word.isalpha()]
        other = [word for word in words if not (word.isascii() and word.isalpha())]
        for word in plain:
            self.known[word] = np.array([token.id for token in self.model.tokenize(word)], np.uint32)
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in turn, and where those of each text start (plus the end); null is empty."""
        lowered = pc.ascii_lower(pc.fill_null(texts, ""))
        parted = pc.replace_substring_regex(lowered, r"([0-9])", r" \1 ")
        parted = pc.replace_substring_regex(parted, r"([a-z])([!-/:-@\[-`{-~])", r"\1 \2")
        lists = pc.ascii_split_whitespace(parted)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([word for word in distinct if word not in self.known])
        found = [self.known[word] for word in distinct]
        flat = np.concatenate([np.zeros(0, np.uint32), *found])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = np.cumsum(sizes) - sizes
        order = words.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[order])))
        at = np.arange(ends[-1]) + np.repeat(starts[order] - ends[:-1], sizes[order])
        offsets = lists.offsets.to_numpy()
        return flat[at], ends[offsets - offsets[0]]
