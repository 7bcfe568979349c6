"""A compressed full-text index (FM-index) over sequences of numbers, in numpy.

The index keeps the last column of the sorted suffixes as a wavelet matrix, the places of
a sample of suffixes, and how far neighbouring suffixes agree. It answers how far each
position of a streamed text can be matched (matching statistics) and where.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Of each sequence every so many-th place is kept; the others are found by walking back to one.
SAMPLE = 4
# Streamed texts are cut into stretches of so many positions, which are matched side by side.
STRETCH = 64


class BitPlane:
    """Bits with a count of the ones before any place."""

    def __init__(self, bits: np.ndarray):
        self.packed = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.packed.view(np.uint8)[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.packed), dtype=np.int64)[:-1]))
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, places: np.ndarray) -> np.ndarray:
        block, inside = places >> 6, (places & 63).astype(np.uint64)
        return self.before[block] + np.bitwise_count(self.packed[block] & ((np.uint64(1) << inside) - np.uint64(1)))

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self.packed[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, from one bit plane per bit."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = range(max(int(size - 1).bit_length(), 1))[::-1]
        self.planes = []
        for level in self.levels:
            bits = (symbols >> level & 1).astype(bool)
            self.planes.append(BitPlane(bits))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))
        self.first = self._moved(np.arange(size), np.zeros(size, np.int64))

    def _moved(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where places end up when every plane sorts by its bit of the symbol."""
        for level, plane in zip(self.levels, self.planes):
            ones = plane.ones(places)
            places = np.where(symbols >> level & 1, plane.zeros + ones, places - ones)
        return places

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before its place."""
        return self._moved(symbols, places) - self.first[symbols]

    def read(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and how often it occurs before."""
        symbols = np.zeros(len(places), np.int64)
        for level, plane in zip(self.levels, self.planes):
            bits, ones = plane[places], plane.ones(places)
            symbols |= bits.astype(np.int64) << level
            places = np.where(bits, plane.zeros + ones, places - ones)
        return symbols, places - self.first[symbols]


class FmIndex:
    """Index of a collection of sequences of symbols from 1 on; each ends with a 0 in ``text``.

    Matches are followed up to ``most`` symbols.
    """

    def __init__(self, text: np.ndarray, most: int):
        ends = np.flatnonzero(text == 0)
        suffixes = self._sorted_suffixes(text, ends)
        size = int(text.max(initial=0)) + 1
        self.size, self.most = len(text), most
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))
        self.last = WaveletMatrix(text[suffixes - 1], size)
        # A walk back must not leave its sequence, so the first place of each is in the sample.
        offset = np.arange(len(text)) - np.repeat(np.append(0, ends[:-1] + 1), np.diff(ends, prepend=-1))
        chosen = offset[suffixes] % SAMPLE == 0
        self.sampled, self.places = BitPlane(chosen), suffixes[chosen].astype(np.int32)
        # How many symbols each sorted suffix has in common with the one before it.
        self.common = np.zeros(len(text) + 1, np.int8)
        alike = np.arange(1, len(text))
        for step in range(most):
            one, other = suffixes[alike] + step, suffixes[alike - 1] + step
            alike = alike[(text[one] == text[other]) & (text[one] > 0)]
            self.common[alike] += 1
        self.common[0] = -1
        self._groups: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Order of the suffixes by prefix doubling; no comparison goes past a sequence's end."""
        rank = text.astype(np.int64) + len(ends)
        rank[ends] = np.arange(len(ends))
        step = 1
        while True:
            following = np.zeros(len(text), np.int64)
            following[:-step] = rank[step:] + 1
            following[ends] = 0
            key = rank * (max(len(text), int(rank.max(initial=0)) + 1) + 2) + following
            order = np.argsort(key)
            new = np.zeros(len(text), np.int64)
            new[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
            if len(text) < 2 or new[order[-1]] == len(text) - 1:
                return order
            rank, step = new, min(step * 2, len(text) - 1)

    def groups(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For every sorted suffix, where those with the same first ``length`` symbols begin and end."""
        if length not in self._groups:
            edges = np.flatnonzero(self.common[:-1] < length)
            sizes = np.diff(np.append(edges, self.size))
            self._groups[length] = tuple(np.repeat(x, sizes).astype(np.int32) for x in (edges, edges + sizes))
        return self._groups[length]

    def _extended(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        both = self.last.count(np.concatenate((symbol, symbol)), np.concatenate((low, high)))
        return self.before[symbol] + both[: len(symbol)], self.before[symbol] + both[len(symbol) :]

    def matching_statistics(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each position of ``text``, how many symbols from there on occur in the index, and a suffix that begins with them.

        ``text`` is a collection like the index's own, whose symbols the index may lack. It is
        read backwards: the range of suffixes that match is extended by one symbol after the
        other, and shortened at its far end where it could not go on.
        """
        depths, found = np.zeros(len(text), np.int8), np.zeros(len(text), np.int64)
        ends = np.flatnonzero(text == 0)
        starts = np.append(0, ends[:-1] + 1)
        number = -(-(ends - starts) // STRETCH)
        begin = np.repeat(starts, number) + STRETCH * (np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number))
        stop = np.minimum(begin + STRETCH, np.repeat(ends, number))
        # Each stretch starts a little after its end, with what its last positions match.
        after = np.minimum(stop + self.most - 1, np.repeat(ends, number))
        order = np.argsort(begin - after, kind="stable")
        begin, stop, after = begin[order], stop[order], after[order]
        low, high, depth = np.zeros(len(begin), np.int64), np.full(len(begin), self.size), np.zeros(len(begin), np.int64)
        for step in range(int((after - begin).max(initial=0))):
            going = int(np.searchsorted(begin - after, -step, "left"))
            at = after[:going] - 1 - step
            left = np.arange(going)
            full = left[depth[:going] == self.most]
            while len(left):
                if len(full):
                    depth[full] -= 1
                    for length in np.unique(depth[full]).tolist():
                        some = full[depth[full] == length]
                        first, last = self.groups(length)
                        low[some], high[some] = first[low[some]], last[high[some] - 1]
                symbol = text[at[left]]
                known = symbol < len(self.before) - 1
                new_low, new_high = self._extended(np.where(known, symbol, 0), low[left], high[left])
                longer = known & (new_high > new_low)
                grown = left[longer]
                low[grown], high[grown] = new_low[longer], new_high[longer]
                depth[grown] += 1
                left = full = left[~longer & (depth[left] > 0)]
            inside = at < stop[:going]
            depths[at[inside]], found[at[inside]] = depth[:going][inside], low[:going][inside]
        return depths, found

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where in the indexed text the given sorted suffixes start."""
        places, rows, steps, left = np.zeros(len(suffixes), np.int64), suffixes.copy(), 0, np.arange(len(suffixes))
        while len(left):
            here = self.sampled[rows[left]]
            known = left[here]
            places[known] = self.places[self.sampled.ones(rows[known])] + steps
            left = left[~here]
            symbols, before = self.last.read(rows[left])
            rows[left] = self.before[symbols] + before
            steps += 1
        return places

    @cached_property
    def repeated(self) -> np.ndarray:
        """Sorted suffixes whose first ``most`` symbols occur more than once."""
        alike = self.common >= self.most
        return np.flatnonzero(alike[:-1] | alike[1:])
