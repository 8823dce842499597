"""Words of many texts at once, as flat NumPy arrays.

A word is a run of characters other than the six ASCII white-space characters.
:func:`split_words` takes one Arrow batch of texts and finds the words of all of
them with a few array passes over the shared UTF-8 buffer, so the cost does not
depend on how long or short single texts are.  A null text has no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


_BYTE_CODE = mix(np.arange(256, dtype=np.uint64), 11)


@dataclass
class Words:
    """The words of a batch: word ``i`` is ``buffer[start[i]:end[i]]``, those of
    text ``d`` are the words ``first[d]`` up to ``first[d + 1]``."""

    buffer: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def codes(self) -> np.ndarray:
        """A 64-bit code of each word, equal for equal words."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        powers = _powers(_BASE, len(self.buffer) + 1)
        sums = np.zeros(len(self.buffer) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[self.buffer] * powers[:-1], out=sums[1:])
        total = (sums[self.end] - sums[self.start]) * _powers(_BASE_INVERSE, len(powers))[self.start]
        return mix(total + (self.end - self.start).astype(np.uint64))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64, kept for batches of usual size."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 1 << 21:
            _POWERS[int(base)] = known
    return known[:n]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z first."""
    buffer, offsets = text_buffer(texts)
    if lower:
        buffer = _LOWER[buffer]
    inside = ~_SPACE[buffer]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    # Texts stand directly behind each other: a word also ends with its text.
    edges = offsets[(offsets > 0) & (offsets < len(buffer))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(buffer, offsets, start, end, np.searchsorted(start, offsets))


def ngram_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """A code for every run of ``n`` neighbouring words, runs across texts included."""
    if len(codes) < n:
        return np.zeros(0, dtype=np.uint64)
    size = len(codes) - n + 1
    total = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        total = total * _BASE + codes[k:k + size]
    return mix(total, n)


def whole_ngrams(words: Words, n: int) -> np.ndarray:
    """Positions at which ``n`` neighbouring words lie in one text."""
    size = max(len(words.start) - n + 1, 0)
    owner = words.owner()
    return np.flatnonzero(owner[:size] == owner[n - 1:n - 1 + size])
