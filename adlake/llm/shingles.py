"""Word shingles of many texts at once, as 64-bit hashes, in numpy.

Letters A-Z are taken as lower case, and words are runs of characters other than ASCII
white space.  Each byte stands for a random number; a word's hash is a polynomial in
them, read off prefix sums, so that all words of a batch are hashed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.random.default_rng(2025).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class Shingler:
    """Shingle sets of texts; keeps the powers that the word hashes need."""

    def __init__(self, width: int = 5) -> None:
        self.width = width
        self._grow(1 << 20)

    def _grow(self, size: int) -> None:
        self.power = np.cumprod(np.full(size, _BASE, np.uint64))
        self.inverse = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))

    def words(self, text: np.ndarray) -> np.ndarray:
        """A hash for each word of one text, given as bytes."""
        if len(text) > len(self.power):
            self._grow(2 * len(text))
        inside = np.zeros(len(text) + 2, np.int8)
        inside[1:-1] = ~_SPACE[text]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTES[text] * self.power[:len(text)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverse[starts])

    def hashes(self, text: np.ndarray) -> np.ndarray:
        """The text's distinct shingles, sorted; a text of fewer words is one shingle."""
        words = self.words(text)
        width = min(self.width, len(words))
        if not width:
            return words
        n = len(words) - width + 1
        total = np.full(n, width, np.uint64)
        for j in range(width):
            total += words[j:j + n] * _PLACES[j]
        return np.unique(mix(total))

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """One sorted set for each text of a binary column; null has none."""
        for text in texts:
            yield self.hashes(np.frombuffer(text.as_py() or b"", np.uint8))
