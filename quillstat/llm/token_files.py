"""Token ids in files with random access to any token.

The format stores ids as directly addressable codes (Brisaboa, Ladra and
Navarro, "DACs: Bringing direct access to variable-length codes"). Each id
is split into 8-bit chunks, lowest first. Level 1 holds the first chunk of
every id and a bitmap telling which ids go on; level 2 holds the second
chunk of those, and so on. The position of an id's next chunk is the number
of set bits before it, which a rank directory of running counts answers
without decoding anything else.

``write_token_files`` stores documents in ascending id order, as Parquet
rows that each hold one segment: the encoded ids of consecutive documents
and where each document ends. ``read_token_files`` returns every document
with its place in the whole sequence; ``read_tokens`` picks single tokens.

Null texts are stored as empty ones, and null document ids come first.
Documents that share an id keep a fixed order, by their text.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.llm.pretokens import PieceCache, slices

RANK_STEP = 512
SEGMENT_TOKENS = 1 << 20
#: Text encoded at a time.
BATCH_BYTES = 8 << 20

SEGMENT_SCHEMA = ("part int, segment int, n_ids long, doc_ids array<long>, ends array<long>, "
                  "codes binary")


def pack_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned integers."""
    left = np.asarray(ids, dtype=np.uint32)
    levels = []
    while True:
        chunks, left = (left & 0xFF).astype(np.uint8), left >> 8
        more = left > 0
        padded = np.zeros(-(-max(1, len(more)) // RANK_STEP) * RANK_STEP, dtype=bool)
        padded[:len(more)] = more
        counts = padded.reshape(-1, RANK_STEP).sum(axis=1)
        ranks = (np.cumsum(counts) - counts).astype("<u4")
        levels.append(struct.pack("<QQ", len(chunks), len(ranks)) + ranks.tobytes()
                      + np.packbits(padded, bitorder="little").tobytes() + chunks.tobytes())
        left = left[more]
        if not len(left):
            return struct.pack("<Q", len(levels)) + b"".join(levels)


class PackedIds:
    """Random access to the ids in the bytes that ``pack_ids`` made."""

    def __init__(self, data: bytes):
        (count,), at = struct.unpack_from("<Q", data), 8
        self.levels = []
        for _ in range(count):
            n, blocks = struct.unpack_from("<QQ", data, at)
            at += 16
            ranks = np.frombuffer(data, "<u4", blocks, at)
            at += 4 * blocks
            bits = np.frombuffer(data, np.uint8, blocks * RANK_STEP // 8, at)
            at += len(bits)
            self.levels.append((ranks, bits, np.frombuffer(data, np.uint8, n, at)))
            at += n

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Ids at any positions, in the order asked for."""
        at = np.asarray(positions, dtype=np.int64)
        out, which = np.zeros(len(at), dtype=np.uint32), np.arange(len(at))
        for depth, (ranks, bits, chunks) in enumerate(self.levels):
            out[which] |= chunks[at].astype(np.uint32) << np.uint32(8 * depth)
            more = (bits[at >> 3] >> (at & 7)) & 1 == 1
            at, which = at[more], which[more]
            if not len(at):
                break
            # Set bits before a position: those of earlier blocks, from the
            # directory, and those before it within its own block.
            block = at // RANK_STEP
            own = bits.reshape(-1, RANK_STEP // 8)[block]
            before = np.unpackbits(own, axis=1, bitorder="little")
            at = ranks[block] + np.where(np.arange(RANK_STEP) < (at % RANK_STEP)[:, None],
                                         before, 0).sum(axis=1)
        return out

    def all(self) -> np.ndarray:
        """Every id, in order: levels are read straight through, from the last up."""
        deeper = np.zeros(0, dtype=np.uint32)
        for _, bits, chunks in reversed(self.levels):
            out = chunks.astype(np.uint32)
            more = np.unpackbits(bits, bitorder="little")[:len(chunks)].astype(bool)
            out[more] |= deeper << np.uint32(8)
            deeper = out
        return deeper


def special_tokens(spec: str) -> list[str]:
    """Strings that a tokenizer file maps to one id wherever they stand."""
    return [t["content"] for t in json.loads(spec).get("added_tokens", [])]


def _library_encoder(spec: str):
    """Pieces to ids with the tokenizers library."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = special_tokens(spec)
    vocabulary = tokenizer.get_vocab()
    # A token is written with one character per byte that it stands for.
    n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    for token, i in vocabulary.items():
        n_bytes[i] = len(token)

    def joins(piece: str) -> bool:
        """Whether a piece gives the same ids behind and before others of its kind."""
        return (piece[:1] in (" ", "\n") and len(piece) > 1 and not piece[1].isspace()
                and not piece[-1].isspace() and not any(s in piece for s in special))

    def encode(pieces: list[str]) -> list[bytes]:
        # Many pieces share one call; the bytes that tokens stand for tell
        # where each piece ends.
        plain = list(filter(joins, pieces))
        runs = [plain[i:i + 1000] for i in range(0, len(plain), 1000)]
        found = {}
        for run, one in zip(runs, tokenizer.encode_batch_fast(
                ["".join(run) for run in runs], add_special_tokens=False), strict=True):
            ids = np.array(one.ids, dtype="<u4")
            ends = np.cumsum([len(p.encode()) for p in run])
            cuts = (4 * np.searchsorted(np.cumsum(n_bytes[ids]), ends) + 4).tolist()
            raw = ids.tobytes()
            found.update(zip(run, (raw[a:b] for a, b in zip([0, *cuts], cuts, strict=False)), strict=True))
        for p in pieces:
            if p not in found:
                ids = tokenizer.encode(p, add_special_tokens=False).ids
                found[p] = np.array(ids, dtype="<u4").tobytes()
        return [found[p] for p in pieces]

    return encode


@lru_cache(maxsize=1)
def _piece_cache(spec: str) -> PieceCache:
    """Kept by the worker from one task to the next."""
    return PieceCache(_library_encoder(spec), special_tokens(spec))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to each and write all ids to ``path``.

    Rows are range-partitioned by document id, so each task encodes one run
    of consecutive documents and closes a segment about every million ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text("utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        cache = _piece_cache(shared.value)
        held: list[bytes] = []
        keys: list[int | None] = []

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(h) // 4 for h in held])
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "n_ids": pa.array([len(ids)], pa.int64()),
                "doc_ids": pa.array([keys], pa.list_(pa.int64())),
                "ends": pa.array([ends.tolist()], pa.list_(pa.int64())),
                "codes": pa.array([pack_ids(ids)], pa.binary())})

        size = 0
        for batch in batches:
            at = 0
            for run in slices(batch.column("text"), BATCH_BYTES):
                ids, ends = cache.encode(run)
                raw, cuts = ids.tobytes(), (4 * ends).tolist()
                doc_ids = batch.column("doc_id").slice(at, len(run)).to_pylist()
                at += len(run)
                for key, a, b in zip(doc_ids, [0, *cuts], cuts, strict=False):
                    held.append(raw[a:b] + end)
                    keys.append(key)
                    size += len(held[-1]) // 4
                    if size >= SEGMENT_TOKENS:
                        yield close()
                        held, keys, size, segment = [], [], 0, segment + 1
        if held:
            yield close()

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SEGMENT_SCHEMA)
     .write.parquet(path))


def segment_starts(segments: DataFrame) -> DataFrame:
    """``part, segment, start``: ids in all segments before each one.

    Totals per part are summed first, so the running sum over parts sees
    one row per written file and no task gathers all segments.
    """
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("part")) - F.col("_n")
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    return (segments.select("part", "segment", "n_ids")
            .join(parts.select("part", before.alias("_before")), "part")
            .select("part", "segment", (F.col("_before") + within).alias("start")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document.

    ``start`` counts the ids of all documents before it; the checksum is
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = PackedIds(one["codes"].as_py()).all().astype("<u4")
                ends = np.array(one["ends"].values)
                starts = np.concatenate([[0], ends[:-1]])
                n = len(ends)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(n, one["part"].as_py(), dtype=np.int32)),
                    "segment": pa.array(np.full(n, one["segment"].as_py(), dtype=np.int32)),
                    "doc_id": one["doc_ids"].values, "offset": pa.array(starts),
                    "n_tokens": pa.array(ends - starts),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes())
                                           for a, b in zip(starts, ends, strict=True)], pa.int64())})

    docs = segments.mapInArrow(
        describe, "part int, segment int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return (docs.join(segment_starts(segments), ["part", "segment"])
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"),
                    "n_tokens", "ids_crc32"))


def read_tokens(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """``position, token_id`` for each ``position`` in the whole sequence of ids.

    Positions outside the sequence give no row; repeated ones give one each.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    spans = segment_starts(segments).join(segments.select("part", "segment", "n_ids"),
                                          ["part", "segment"])
    wanted = (positions.select(F.col("position").cast("long"))
              .join(spans, (F.col("position") >= F.col("start"))
                    & (F.col("position") < F.col("start") + F.col("n_ids")))
              .groupBy("part", "segment", "start")
              .agg(F.collect_list("position").alias("positions")))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, start, at in zip(*(batch.column(c) for c in ("codes", "start", "positions")),
                                        strict=True):
                where = np.array(at.values)
                ids = PackedIds(codes.as_py()).take(where - start.as_py())
                yield pa.RecordBatch.from_pydict(
                    {"position": pa.array(where), "token_id": pa.array(ids.astype(np.int64))})

    return (segments.join(wanted, ["part", "segment"]).select("codes", "start", "positions")
            .mapInArrow(pick, "position long, token_id long"))
