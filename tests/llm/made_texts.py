"""Random words for tests."""

from __future__ import annotations

import random


def sentence(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))
