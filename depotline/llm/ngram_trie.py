"""A compact trie of word pairs in a memory-mapped file.

Two levels hold the contexts and their successors.  Both, and the pointers between
them, are rising sequences of numbers in Elias-Fano form: the low bits are stored as
they are, the high bits as gaps in a bit vector.  Successors are stored relative to
their context, which makes the whole level one rising sequence.  A pair is found by
searching the context, then the successor in the context's stretch of the second level.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Probabilities are kept as steps of this size in log10; 0 stands for an unseen pair.
STEP = 0.03


def quantise(probability: np.ndarray) -> np.ndarray:
    """One byte per probability, from 1 for a certain pair."""
    return np.clip(np.rint(-np.log10(probability) / STEP) + 1, 1, 255).astype(np.uint8)


#: Probability for each code.
LEVELS = np.concatenate([[0.0], 10.0 ** (-STEP * np.arange(255))])


def _mapped(values: np.ndarray, file) -> np.ndarray:
    """Append an array to a file and map it back into memory."""
    if not values.size:
        return values
    start = file.seek(0, 2)
    file.write(np.ascontiguousarray(values).data)
    file.flush()
    return np.memmap(file, values.dtype, "r", start, values.shape)


class EliasFano:
    """A rising sequence of whole numbers below ``universe``."""

    def __init__(self, values: np.ndarray, universe: int, file):
        wanted = max(universe // max(len(values), 1), 1).bit_length() - 1
        size = next(width for width in (1, 2, 4, 8) if wanted <= 8 * width)
        self.low_bits, self.size = 8 * size if wanted else 0, len(values)
        high = values >> self.low_bits if self.low_bits < 64 else np.zeros_like(values)
        self.low = _mapped((values - (high << self.low_bits)).astype(f"u{size}"), file) if self.low_bits else None
        length = int(-(-(len(values) + (universe >> self.low_bits) + 2) // 64) * 64)
        bits = np.zeros(length, bool)
        bits[high + np.arange(len(values))] = True
        self.words = _mapped(np.packbits(bits, bitorder="little").view(np.uint64), file)
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.ones = _mapped(np.cumsum(ones) - ones, file)
        self.gaps = _mapped(np.arange(len(ones)) * 64 - self.ones, file)

    def _select(self, rank: np.ndarray, one: bool) -> np.ndarray:
        """Position of the set (or clear) bit number ``rank``."""
        before = self.ones if one else self.gaps
        word = np.searchsorted(before, rank, side="right") - 1
        bits = self.words[word] if one else ~self.words[word]
        left, place = (rank - before[word]).astype(np.uint64), np.zeros(len(rank), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            lower = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.uint64)
            over = left >= lower
            left, place = np.where(over, left - lower, left), place + np.where(over, width, 0)
            bits = np.where(over, bits >> np.uint64(width), bits)
        return word * 64 + place

    def get(self, index: np.ndarray) -> np.ndarray:
        high = self._select(index, True) - index
        return high if self.low is None else (high << self.low_bits) + self.low[index].astype(np.int64)

    def find(self, value: np.ndarray) -> np.ndarray:
        """Index of each value, -1 where it is missing."""
        if not self.size:
            return np.full(len(value), -1)
        high = value >> self.low_bits
        end = self._select(high, False) - high
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0)
        if self.low is None:
            return np.where(start < end, start, -1)
        low = value - (high << self.low_bits)
        last = end
        while (start < end).any():
            middle = (start + end) >> 1
            less = (start < end) & (self.low[np.minimum(middle, self.size - 1)] < low)
            end = np.where(less | (start >= end), end, middle)
            start = np.where(less, middle + 1, start)
        hit = (start < last) & (self.low[np.minimum(start, self.size - 1)] == low)
        return np.where(hit, start, -1)


class PairTrie:
    """Probabilities of successors by context; ids are below ``words``."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, probability: np.ndarray, words: int):
        """Pairs come in order of context, then successor, each once."""
        self.file, self.universe = tempfile.TemporaryFile(), words
        first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])) if len(contexts) else np.zeros(0, int)
        self.contexts = EliasFano(contexts[first], words, self.file)
        self.pointers = EliasFano(first, len(contexts) + 1, self.file)
        place = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(contexts))))
        self.successors = EliasFano(place * words + successors, max(len(first), 1) * words, self.file)
        self.codes = _mapped(quantise(probability), self.file)

    def __len__(self) -> int:
        return self.successors.size

    def lookup(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Quantised probability of each pair, 0 where it is missing."""
        out = np.zeros(len(contexts), np.uint8)
        for at in range(0, len(contexts), 1 << 16):
            part = slice(at, at + (1 << 16))
            known, back = np.unique(contexts[part], return_inverse=True)
            place = self.contexts.find(known)[back]
            rows = np.flatnonzero(place >= 0)
            if len(rows):
                index = self.successors.find(place[rows] * self.universe + successors[part][rows])
                out[at + rows[index >= 0]] = self.codes[index[index >= 0]]
        return out

    def stretch(self, context: int) -> tuple[int, int]:
        """Where a context's successors begin and end in the second level."""
        place = int(self.contexts.find(np.array([context]))[0])
        if place < 0:
            return 0, 0
        start = int(self.pointers.get(np.array([place]))[0])
        last = place + 1 >= self.contexts.size
        return start, len(self) if last else int(self.pointers.get(np.array([place + 1]))[0])
