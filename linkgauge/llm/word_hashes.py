"""Words of many texts at once, as byte ranges and 64-bit hashes in numpy arrays."""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

IN_WORD = np.zeros(256, bool)
IN_WORD[ord("0"):ord("9") + 1] = IN_WORD[ord("a"):ord("z") + 1] = IN_WORD[0x80:] = True

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for every byte."""
    return _BYTE_VALUES[data]


class RangeHash:
    """Polynomial hashes (modulo 2**64) of ranges of a sequence; keeps its table of powers between calls."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 2**64))
        self.tables = [np.ones(1, np.uint64)] * 2

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for every range.

        Differences of one running sum give every range's hash; multiplying by
        the inverse power moves it to the range's own start.
        """
        if len(self.tables[0]) <= len(values):
            for k, base in enumerate(self.bases):
                factors = np.full(len(values) * 5 // 4 + 1, base, np.uint64)
                factors[0] = 1
                self.tables[k] = np.multiply.accumulate(factors)
        powers, inverse = self.tables
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], out=total[1:])
        mixed = (total[ends] - total[starts]) * inverse[starts]
        return (mixed ^ (mixed >> np.uint64(31))) * _STEP


class WordHash:
    """Hashes of words and of runs of words, the same in every task."""

    def __init__(self):
        self.of_bytes, self.of_words = RangeHash(0x5851F42D4C957F2D), RangeHash(0x2545F4914F6CDD1D)


class Words:
    """The words of a block of texts, A-Z lowered: runs of the bytes that ``in_word`` marks, by default
    letters, digits and all non-ASCII characters.

    ``data`` and ``offsets`` are the texts' bytes and borders. ``start``,
    ``end`` and ``doc`` tell where each word lies, ``hash`` is its value.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, hasher: WordHash, in_word: np.ndarray = IN_WORD):
        self.hasher = hasher
        self.data = LOWER[data]
        inside = in_word[self.data]
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True
        outside_before = np.concatenate(([True], ~inside[:-1])) if len(data) else np.zeros(0, bool)
        outside_after = np.concatenate((~inside[1:], [True])) if len(data) else np.zeros(0, bool)
        self.start = np.flatnonzero(inside & (outside_before | border[:-1]))
        self.end = np.flatnonzero(inside & (outside_after | border[1:])) + 1
        self.doc = np.searchsorted(offsets, self.start, side="right") - 1
        self.hash = hasher.of_bytes(_BYTE_VALUES[self.data], self.start, self.end)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``width`` words within one text."""
        first = np.arange(max(0, len(self.start) - width + 1))
        first = first[self.doc[first] == self.doc[first + width - 1]]
        return first, self.hasher.of_words(self.hash, first, first + width)

    def spelled(self, first: int, width: int) -> bytes:
        """The words from ``first`` on, one space between them."""
        return b" ".join(self.data[a:b].tobytes() for a, b in
                         zip(self.start[first:first + width], self.end[first:first + width]))
