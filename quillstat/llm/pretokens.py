"""Splitting text into pieces that byte-level BPE encodes independently.

Byte-level BPE first cuts a text into words and never merges across a cut. A
run of letters always ends a word, and a single space or line break before it
always starts one. So a text can be cut there, each distinct piece encoded
once, and the token ids of the pieces joined. ``PieceCache`` does this for a
Python worker: natural text repeats its words, so most pieces are look-ups.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CUT = "\x01"
_LETTERS = r"([ \n]\pL+)"
#: Characters that Arrow's patterns don't know, so they might be letters.
_UNKNOWN = r"[^\pL\pM\pN\pP\pS\pZ\pC]"

#: Pieces a worker remembers, at about 40 bytes each.
MAX_PIECES = 3_000_000


class PieceCache:
    """Token ids of texts, encoding each distinct piece once.

    ``encode_texts`` turns a list of strings into the ids of each, as
    little-endian unsigned 32-bit integers in ``bytes``. Texts that hold one of
    the ``special`` strings go to it whole. Pieces are known by 128 bits of
    hashes. A full cache starts anew.
    """

    def __init__(self, encode_texts: Callable[[list[str]], list[bytes]], special: list[str],
                 max_pieces: int = MAX_PIECES):
        self._encode, self._max = encode_texts, max_pieces
        self._whole = "|".join([_UNKNOWN, CUT, *map(re.escape, special)])
        self._seed = 0
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, dtype=np.uint64)
        self._checks = np.zeros(0, dtype=np.uint64)
        self._starts = np.zeros(0, dtype=np.int64)
        self._lengths = np.zeros(0, dtype=np.int32)
        self._ids: list[np.ndarray] = []
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, ends)``: all ids in a row and where each text ends; null counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self._whole)
        at = np.flatnonzero(np.asarray(whole))
        if not len(at):
            return self._encode_pieces(texts)
        ids, ends = self._encode_pieces(pc.if_else(whole, "", texts))
        own = [np.frombuffer(e, dtype="<u4") for e in self._encode(texts.take(pa.array(at)).to_pylist())]
        sizes = np.array([len(o) for o in own])
        ids = np.insert(ids, np.repeat(ends[at], sizes), np.concatenate(own))
        more = np.zeros(len(ends), dtype=np.int64)
        more[at] = sizes
        return ids, ends + np.cumsum(more)

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = pc.split_pattern(pc.replace_substring_regex(texts, _LETTERS, f"{CUT}\\1{CUT}"), CUT)
        coded = parts.values.dictionary_encode()
        rows = self._find(coded.dictionary)
        order = coded.indices.to_numpy()
        lengths = self._lengths[rows][order].astype(np.int64)
        stops = np.cumsum(lengths)
        # The ids of a piece lie together: count on from where each starts.
        moved = self._starts[rows][order] - (stops - lengths)
        self._ids = [np.concatenate([*self._ids, np.zeros(0, dtype=np.uint32)])]
        ids = self._ids[0][np.repeat(moved, lengths) + np.arange(lengths.sum())]
        return ids, np.concatenate([[0], stops])[parts.offsets.to_numpy()[1:]]

    def _find(self, pieces: pa.Array) -> np.ndarray:
        """Where the cache holds each of the distinct pieces, after encoding new ones."""
        strings = pieces.to_numpy(zero_copy_only=False)
        keys, checks = (pd.util.hash_array(strings, hash_key=f"{self._seed + i:016}", categorize=False)
                        for i in (0, 1))
        if len(self._keys) + len(keys) > self._max:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        new = np.flatnonzero(np.append(self._keys, np.uint64(0))[at] != keys)
        if len(new):
            new = new[np.argsort(keys[new])]
            encoded = self._encode(strings[new].tolist())
            lengths = np.array([len(e) // 4 for e in encoded], dtype=np.int32)
            self._ids.append(np.frombuffer(b"".join(encoded), dtype="<u4"))
            starts = self._used + np.cumsum(lengths) - lengths
            self._used += len(self._ids[-1])
            place = at[new]
            self._keys = np.insert(self._keys, place, keys[new])
            self._checks = np.insert(self._checks, place, checks[new])
            self._starts = np.insert(self._starts, place, starts)
            self._lengths = np.insert(self._lengths, place, lengths)
            at = np.searchsorted(self._keys, keys)
        if (self._checks[at] != checks).any():  # two pieces share a hash: take another one
            self._seed += 2
            self._forget()
            return self._find(pieces)
        return at


def id_lists(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Ids in a row as an Arrow array with one list per text."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> list[pa.Array]:
    """``texts`` in consecutive runs of about ``max_bytes``, so that a batch of
    long texts is never held several times over."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    groups = (np.cumsum(sizes) - sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
