"""A small bidirectional recurrent text classifier in numpy.

A text is read in overlapping windows of words. Each word enters with a vector of its own,
if it was frequent in training, and with the mean vector of its characters. Gated
recurrent units read the window in both directions, attention weighs their states, and the
weighted state gives the window's logit. A text scores as its highest window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from beatcast.llm.words import span_hashes, text_slices, utf8, word_spans

WINDOW = 32
STRIDE = 16
STATE = 8
EMBEDDING = 8
CHARACTERS = 64
# Words in fewer training texts than this have no vector of their own.
FREQUENT = 5


# Bytes between words: all of ASCII but letters and digits.
_MARKS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def character_classes() -> np.ndarray:
    """Class of each UTF-8 byte: a letter (case ignored), a digit, or one of two mixed ranges."""
    byte = np.arange(256)
    classes = np.where(byte < 128, 28 + byte % 4, 32 + byte % 32)
    for first in (65, 97):
        classes[first : first + 26] = np.arange(1, 27)
    classes[48:58] = 27
    return classes


@dataclass
class Windows:
    """Texts as windows over their distinct words.

    ``words`` has a row per window with numbers of distinct words, -1 after the end;
    ``text`` says which text a window belongs to. Every text has a window. ``letters``
    counts the characters of each distinct word by class, up to 255.
    """

    words: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    letters: np.ndarray

    def letter_shares(self) -> np.ndarray:
        return self.letters / self.letters.sum(axis=1, dtype=np.float32, keepdims=True)


def cut_windows(texts: pa.Array) -> Windows:
    data, offsets = utf8(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, first = word_spans(data, offsets, _MARKS)
    hashes, at, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    sizes = (ends - starts)[at]
    inside = np.repeat(starts[at] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    places = np.repeat(np.arange(len(at)), sizes) * CHARACTERS + character_classes()[data[inside]]
    letters = np.bincount(places, minlength=len(at) * CHARACTERS).reshape(-1, CHARACTERS)
    count = np.diff(first)
    per_text = np.maximum(-(-(count - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(count)), per_text)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    place = (turn * STRIDE)[:, None] + np.arange(WINDOW)
    words = np.append(number, -1)[np.where(place < count[text][:, None], first[text][:, None] + place, len(number))]
    return Windows(words.astype(np.int32), text, hashes, np.minimum(letters, 255).astype(np.uint8))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Classifier:
    """Parameters and passes of the network; ``vocabulary`` holds sorted word hashes."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.vocabulary = vocabulary
        self.values = {
            "word": 0.1 * rng.standard_normal((len(vocabulary) + 1, EMBEDDING)).astype(np.float32),
            "character": 0.1 * rng.standard_normal((CHARACTERS, EMBEDDING)).astype(np.float32),
            "attention": draw(2 * STATE),
            "out": draw(2 * STATE),
            "bias": np.zeros(1, np.float32),
        }
        for side in "fb":  # forwards, backwards; gates: reset, update, new state
            self.values |= {f"in_{side}": draw(2 * EMBEDDING, 3 * STATE), f"state_{side}": draw(STATE, 3 * STATE), f"gate_{side}": np.zeros(3 * STATE, np.float32)}

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each word's vector; the last row stands for all rare words."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def inputs(self, windows: Windows) -> np.ndarray:
        v = self.values
        return np.concatenate((v["word"][self.numbers(windows.hashes)], windows.letter_shares() @ v["character"]), axis=1)

    def forward(self, inputs: np.ndarray, words: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logits of windows; with ``keep``, also what the backward pass needs."""
        v, kept = self.values, {}
        real = (words >= 0).astype(np.float32).T[:, :, None]
        states = np.zeros((WINDOW, len(words), 2 * STATE), np.float32)
        for side, order, part in (("f", range(WINDOW), slice(0, STATE)), ("b", range(WINDOW)[::-1], slice(STATE, None))):
            gates_of = np.concatenate((inputs @ v[f"in_{side}"], np.zeros((1, 3 * STATE), np.float32))) + v[f"gate_{side}"]
            h, steps = np.zeros((len(words), STATE), np.float32), []
            for t in order:
                x, u = gates_of[words[:, t]], h @ v[f"state_{side}"]
                both = _sigmoid(x[:, : 2 * STATE] + u[:, : 2 * STATE])
                reset, update = both[:, :STATE], both[:, STATE:]
                new = np.tanh(x[:, 2 * STATE :] + reset * u[:, 2 * STATE :])
                if keep:
                    steps.append((t, h, u[:, 2 * STATE :], reset, update, new))
                h = (new + update * (h - new)) * real[t]
                states[t, :, part] = h
            kept[side] = steps
        weight = states @ v["attention"] - 1e4 * (1 - real[:, :, 0])
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        each = states @ v["out"]
        return (weight * each).sum(axis=0) + v["bias"][0], kept | {"states": states, "weight": weight, "each": each, "real": real}

    def backward(self, windows: Windows, inputs: np.ndarray, words: np.ndarray, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients for ``error``, the loss's derivative by each window's logit."""
        v, states, weight = self.values, kept["states"], kept["weight"]
        by_each = weight * error
        by_weight = by_each * (kept["each"] - (weight * kept["each"]).sum(axis=0))
        grads = {"bias": error.sum(keepdims=True), "out": np.einsum("tn,tnh->h", by_each, states), "attention": np.einsum("tn,tnh->h", by_weight, states)}
        by_state = by_each[:, :, None] * v["out"] + by_weight[:, :, None] * v["attention"]
        by_input = np.zeros_like(inputs)
        for side, part in (("f", slice(0, STATE)), ("b", slice(STATE, None))):
            recurrent, carried = v[f"state_{side}"], 0
            by_recurrent, by_gates = np.zeros_like(recurrent), np.zeros((len(inputs) + 1, 3 * STATE), np.float32)
            for t, h, u, reset, update, new in reversed(kept[side]):
                by_h = (by_state[t, :, part] + carried) * kept["real"][t]
                by_new = by_h * (1 - update) * (1 - new**2)
                by_update = by_h * (h - new) * update * (1 - update)
                by_reset = by_new * u * reset * (1 - reset)
                by_u = np.concatenate((by_reset, by_update, by_new * reset), axis=1)
                by_x = np.concatenate((by_reset, by_update, by_new), axis=1)
                by_recurrent += h.T @ by_u
                carried = by_h * update + by_u @ recurrent.T
                np.add.at(by_gates, words[:, t], by_x)
            grads |= {f"state_{side}": by_recurrent, f"gate_{side}": by_gates.sum(axis=0), f"in_{side}": inputs.T @ by_gates[:-1]}
            by_input += by_gates[:-1] @ v[f"in_{side}"].T
        grads["word"] = np.zeros_like(v["word"])
        np.add.at(grads["word"], self.numbers(windows.hashes), by_input[:, :EMBEDDING])
        grads["character"] = windows.letter_shares().T @ by_input[:, EMBEDDING:]
        return grads

    def scores(self, texts: pa.Array, at_once: int = 4096) -> np.ndarray:
        """Probability of label 1 for each text, from all of its windows."""
        windows = cut_windows(texts)
        inputs = self.inputs(windows)
        logits = [self.forward(inputs, windows.words[i : i + at_once])[0] for i in range(0, len(windows.text), at_once)]
        best = np.full(len(texts), -np.inf)
        if logits:
            np.maximum.at(best, windows.text, np.concatenate(logits))
        return 1 / (1 + np.exp(-best))


def frequent_words(sample: pa.Table) -> np.ndarray:
    """Sorted hashes of the words that at least ``FREQUENT`` texts hold."""
    seen = [np.zeros(0, np.uint64)]
    for batch in text_slices(sample.to_batches(), max_bytes=1 << 20):
        windows = cut_windows(batch.column("text"))
        pairs = np.unique(np.repeat(windows.text, WINDOW) * np.int64(len(windows.hashes) + 1) + windows.words.ravel() + 1)
        number = pairs % (len(windows.hashes) + 1)
        seen.append(windows.hashes[number[number > 0] - 1])
    words, texts = np.unique(np.concatenate(seen), return_counts=True)
    return words[texts >= FREQUENT]


def train(sample: pa.Table, steps: int = 200, rate: float = 0.01, seed: int = 1) -> Classifier:
    """Fit a classifier to rows (text, label) with Adam, in whole passes of at least ``steps`` updates in all.

    Only the label of a whole text is known. The windows of a text share its error by how
    high they score, so those that hold the reason for a label 1 come to stand out.
    """
    model = Classifier(frequent_words(sample), seed)
    rng = np.random.default_rng(seed)
    mean = {name: np.zeros_like(value) for name, value in model.values.items()}
    square = {name: np.zeros_like(value) for name, value in model.values.items()}
    batches = list(text_slices(sample.to_batches(), max_bytes=1 << 17))
    order = [i for _ in range(-(-steps // max(len(batches), 1))) for i in rng.permutation(len(batches))]
    for step, i in enumerate(order, 1):
        windows, labels = cut_windows(batches[i].column("text")), batches[i].column("label").to_numpy()
        inputs = model.inputs(windows)
        logits, kept = model.forward(inputs, windows.words, keep=True)
        top = np.full(len(labels), -np.inf, np.float32)
        np.maximum.at(top, windows.text, logits)
        share = np.exp(2 * (logits - top[windows.text]))
        share /= np.bincount(windows.text, share)[windows.text]
        error = (1 / (1 + np.exp(-top)) - labels)[windows.text] * share / len(labels)
        for name, gradient in model.backward(windows, inputs, windows.words, kept, error.astype(np.float32)).items():
            mean[name] += 0.1 * (gradient - mean[name])
            square[name] += 0.01 * (gradient**2 - square[name])
            scale = rate / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
            model.values[name] -= (scale * mean[name]).astype(np.float32)
    return model
