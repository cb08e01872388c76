"""Hashes of all words in many texts at once, computed on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendwise.llm.frames import utf8

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Bytes of words: ASCII letters and digits, and every byte of a character beyond ASCII.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 at least of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        _powers = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b)])) for b in (_BASE, _BASE_INVERSE))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes so that all their bits are usable."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class Words:
    """The words of ``texts``, lower-cased: runs of letters and digits.

    ``doc`` has each word's text number and ``hash`` its hash; equal words have equal hashes in every
    process. ``first`` has each text's first word, with the number of words appended.
    """

    def __init__(self, texts: pa.Array):
        raw, at = utf8(pc.utf8_lower(pc.fill_null(texts, "")))
        inside = np.zeros(len(raw) + 1, bool)
        inside[:-1] = _IN_WORD[raw]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        opens[at] = inside[at]  # a word ends with its text, even if the next one goes on with a letter
        last = at[1:][at[1:] > 0] - 1
        closes[last] = inside[last]
        self.start, self.end = np.flatnonzero(opens[:-1]), np.flatnonzero(closes[:-1]) + 1
        power, self._inverse = _powers_to(len(raw) + 1)
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:len(raw)])])
        self.first = np.searchsorted(self.start, at)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.hash = self._of(self.end)

    def _of(self, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[self.start]) * self._inverse[self.start])

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes where the words go on after them, else of the words."""
        cut = self.start + size < self.end
        return self._of(np.where(cut, self.start + size, self.end)) ^ np.where(cut, np.uint64(size) << np.uint64(50), np.uint64(0))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` successive words, and their texts; a shorter text is one shingle."""
    n = len(words.hash)
    counts = np.diff(words.first)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    h = np.zeros(n, np.uint64)
    left = np.repeat(words.first[1:], counts) - np.arange(n)  # words from here to the end of the text
    for i in range(size):
        h = h * _BASE + np.where(left > i, padded[i:n + i], np.uint64(0))
    whole = (left >= size) | (left == np.repeat(counts, counts))
    return mix(h[whole]), words.doc[whole]
