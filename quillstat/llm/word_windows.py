"""Hashes of words and of runs of words, for many texts at once.

Texts are handled as one array of UTF-8 bytes. A hash of any span is the
difference of two prefix sums of a polynomial, so hashing every window of
w words costs the same few array operations whatever w is. Words are runs
of characters other than ASCII white space, unchanged.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, log_size: int) -> np.ndarray:
    out = np.full(1 << log_size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, the same wherever it lies."""
    log_size = max(16, len(values).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(int(BASE), log_size)[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(int(INVERSE), log_size)[starts])


class WordTable:
    """Word hashes of consecutive texts.

    ``hashes`` holds one hash per word; the words of text i are those from
    ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``stops`` are where
    each word begins and ends in the bytes.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        first = np.zeros(len(data) + 1, dtype=bool)
        first[np.concatenate([[0], ends])] = True
        word = ~WHITE[data]
        before = np.concatenate([[False], word[:-1]]) if len(data) else word
        after = np.concatenate([word[1:], [False]]) if len(data) else word
        starts = np.flatnonzero(word & (~before | first[:-1]))
        stops = np.flatnonzero(word & (~after | first[1:])) + 1
        self.starts, self.stops = starts, stops
        self.hashes = span_hashes(BYTE_VALUES[data], starts, stops)
        self.bounds = np.searchsorted(starts, np.concatenate([[0], ends]))
        self.counts = np.diff(self.bounds)

    def text_of_words(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``width`` words within one text."""
        room = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))
        starts = np.flatnonzero(room >= width)
        return starts, span_hashes(self.hashes, starts, starts + width)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and where each text ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts), dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets[1:] - offsets[0]
