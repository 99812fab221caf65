"""Byte-level BPE encoding and decoding with a segment tree of merge ranks.

BPE repeatedly merges the adjacent pair of symbols with the lowest rank,
the leftmost on ties. A segment tree over the pairs keeps the next merge at
its root: each merge changes three leaves and the nodes above them, so a
word of n symbols takes O(n log n) steps however long it is.

Short words are merged many at a time: words of similar length share one
array of trees, and each round applies every word's next merge. Longer
words take the same steps one by one.

``encode_text`` and ``decode_ids`` are column functions. Null and empty
texts give an empty list; null lists decode to the empty string. Ids match
those of the tokenizer file's own library, special tokens in a text
included.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

from quillstat.llm.pretokens import PieceCache, id_lists, slices

# How byte-level BPE cuts text into words: English contractions, then runs
# of letters, digits or other signs with one space before them, then white
# space.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

BULK_BYTES = 64
CACHED_PIECES = 2_000_000
#: Text encoded at a time.
BATCH_BYTES = 4 << 20
NONE = np.iinfo(np.int64).max


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Bpe:
    """A byte-level BPE vocabulary read from a tokenizer file's JSON text."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        vocab: dict[str, int] = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self._special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        byte_of = byte_characters()
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for char, byte in byte_of.items():
            self.byte_ids[byte] = vocab[char]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.rank_of = dict(zip(keys.tolist(), range(len(keys)), strict=True))
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, ``NONE`` where they never merge."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.order[at], NONE)

    def merge_long(self, word: bytes) -> list[int]:
        """Token ids of one word of any length."""
        n = len(word)
        size = 1 << max(0, n - 1).bit_length()
        symbols = self.byte_ids[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        none, width, rank_of = (NONE, 0), self.width, self.rank_of
        tree = [none] * (2 * size)

        def leaf(i: int) -> tuple[int, int]:
            j = after[i]
            rank = rank_of.get(symbols[i] * width + symbols[j]) if j < n else None
            return none if rank is None else (rank, i)

        for i in range(n):
            tree[size + i] = leaf(i)
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while size > 1 and tree[1] is not none:
            rank, i = tree[1]
            j = after[i]
            symbols[i], symbols[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            changes = [(j, none), (i, leaf(i))]
            if before[i] >= 0:
                changes.append((before[i], leaf(before[i])))
            for k, value in changes:
                node = size + k
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [s for s in symbols if s >= 0]

    def merge_bulk(self, words: list[bytes], size: int) -> list[bytes]:
        """Ids of many words of at most ``size`` bytes each, a power of two."""
        count = len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=count)
        raw = np.frombuffer(b"".join(w.ljust(size, b"\0") for w in words), dtype=np.uint8)
        place = np.arange(size)
        # Column ``size`` stands for "no symbol": pairs with it never merge.
        symbols = np.full((count, size + 1), -1, dtype=np.int64)
        symbols[:, :size] = np.where(place < lengths[:, None],
                                     self.byte_ids[raw].reshape(count, size), -1)
        after = np.tile(np.minimum(np.arange(1, size + 2), size), (count, 1))
        before = np.tile(np.arange(-1, size), (count, 1))

        def leaves(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
            rank = self.ranks(symbols[rows, at], symbols[rows, after[rows, at]])
            return np.where(rank == NONE, NONE, rank * size + at)

        tree = np.full((count, 2 * size), NONE, dtype=np.int64)
        every = np.arange(count)
        for i in range(size - 1):
            tree[:, size + i] = leaves(every, np.full(count, i))
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
            node = at + size
            tree[rows, node] = value
            for _ in range(size.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] != NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], size)
            gone = after[rows, at]
            following = after[rows, gone]
            symbols[rows, at] = self.merged[rank]
            symbols[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            put(rows, gone, NONE)
            put(rows, at, leaves(rows, at))
            led = before[rows, at] >= 0
            put(rows[led], before[rows[led], at[led]], leaves(rows[led], before[rows[led], at[led]]))
            rows = rows[tree[rows, 1] != NONE]
        kept = symbols[:, :size] >= 0
        ids = symbols[:, :size][kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def merge(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each distinct word."""
        by_size: dict[int, list[bytes]] = {}
        for word in set(words):
            by_size.setdefault(max(2, 1 << (len(word) - 1).bit_length()), []).append(word)
        out: dict[bytes, bytes] = {}
        for size, group in by_size.items():
            if size <= BULK_BYTES:
                for start in range(0, len(group), 8192):
                    part = group[start:start + 8192]
                    out.update(zip(part, self.merge_bulk(part, size), strict=True))
            else:
                out.update((w, np.array(self.merge_long(w), dtype="<u4").tobytes()) for w in group)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        special = self._special.search("\n".join(texts)) if self._special else None
        split: list[list[bytes | int]] = []
        for text in texts:
            if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
                split.append([text.encode()])  # one word, as most pieces are
            elif special is None:
                split.append([w.encode() for w in WORDS.findall(text)])
            else:
                found: list[bytes | int] = []
                for part in self._special.split(text):
                    if part in self.special:
                        found.append(self.special[part])
                    else:
                        found += [w.encode() for w in WORDS.findall(part)]
                split.append(found)
        ids = self.merge([w for found in split for w in found if isinstance(w, bytes)])
        return [b"".join(ids[w] if isinstance(w, bytes) else w.to_bytes(4, "little") for w in found)
                if len(found) != 1 or not isinstance(found[0], bytes) else ids[found[0]] for found in split]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", errors="replace")

    def decode_all(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[str]:
        """The text of each run of ids; ``ends`` tells where they end."""
        start = 0
        for end in ends.tolist():
            yield self.decode(ids[start:end].tolist())
            start = end


@lru_cache(maxsize=1)
def _vocabulary(spec: str) -> Bpe:
    return Bpe(spec)


def _shared_spec(spark: SparkSession, tokenizer: str | None):
    """The tokenizer file, read once by the calling program and sent to every task."""
    return spark.sparkContext.broadcast(Path(tokenizer or tokenizer_path()).read_text("utf-8"))


def _encoded(batches: Iterator[pa.Array], spec: str) -> Iterator[tuple[Bpe, pa.Array, np.ndarray, np.ndarray]]:
    """``(vocabulary, texts, ids, ends)`` for runs of texts of bounded size."""
    vocabulary = _vocabulary(spec)
    # A cache of the task's own: idle workers would keep theirs beside later stages.
    cache = PieceCache(vocabulary.encode, list(vocabulary.special), CACHED_PIECES)
    for batch in batches:
        for run in slices(batch, BATCH_BYTES) if len(batch) else [batch]:
            yield vocabulary, run, *cache.encode(run)


def encode_text(spark: SparkSession, tokenizer: str | None = None) -> Callable[[Column | str], Column]:
    """Column function from text to ``array<int>`` of token ids."""
    shared = _shared_spec(spark, tokenizer)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, _, ids, ends in _encoded(batches, shared.value):
            yield id_lists(ids, ends)

    return encode


def encode_and_decode(spark: SparkSession, tokenizer: str | None = None,
                      compare: bool = False) -> Callable[[Column | str], Column]:
    """Column function from text to its token ids and the text they decode to.

    Returns ``struct<ids: array<int>, decoded: string>``, or with ``compare``
    ``struct<ids: array<int>, exact: boolean>``, which tells whether the decoded text
    is the given one. One function does both, so a worker holds one vocabulary.
    """
    shared = _shared_spec(spark, tokenizer)
    kind = StructType().add("ids", ArrayType(IntegerType()))
    kind = kind.add("exact", BooleanType()) if compare else kind.add("decoded", StringType())

    @F.arrow_udf(kind)
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vocabulary, texts, ids, ends in _encoded(batches, shared.value):
            decoded = pa.array(vocabulary.decode_all(ids, ends), type=pa.string())
            result = pc.equal(decoded, pc.fill_null(texts, "")) if compare else decoded
            yield pa.StructArray.from_arrays([id_lists(ids, ends), result], names=kind.names)

    return both


def decode_ids(spark: SparkSession, tokenizer: str | None = None) -> Callable[[Column | str], Column]:
    """Column function from ``array<int>`` of token ids to text."""
    shared = _shared_spec(spark, tokenizer)

    @F.arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            ends = batch.offsets.to_numpy()
            ids = batch.values.to_numpy(zero_copy_only=False)
            yield pa.array([vocabulary.decode(ids[a:b].tolist())
                            for a, b in zip(ends[:-1], ends[1:], strict=True)], type=pa.string())

    return decode
