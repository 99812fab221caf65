"""Removing passages that an earlier document already has.

A window is ``width`` consecutive words. A word goes if it lies in a window
whose words also start somewhere in a document with a smaller id.

Comparing every window of the corpus would shuffle one row per word.
Instead only short anchors at difference-cover positions are compared
first. The positions 0, 1 and 3 modulo 7 have every difference modulo 7, so
wherever two documents share 13 words, some offset from 0 to 6 falls on a
cover position in both; the 7 words from there on are inside the match and
are hashed in both documents. Anchors found in one document only rule out
everything around them. The rest are extended: the full windows that hold a
shared anchor are hashed and compared.

Documents travel in shards, each one row of a few megabytes, and the shards
that one task packed form groups of tens of megabytes. A group sends each
distinct hash once, however many of its documents hold it, so a passage
found everywhere costs one entry per group. Hashes are dealt to buckets of
fixed size, whose number grows with the corpus, and a group sends rows only
to buckets that it has hashes for. Each bucket answers the groups that asked.

Only the removed passages are cut out of a text. White space around them and
everything else stays as it is.

Rows with a null id or text keep all their words and never take words from
others. Rows that share an id don't take words from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, LongType, StringType, StructField, StructType)

from quillstat.llm.word_windows import WordTable, text_bytes
from quillstat.session import checkpoint_root

WIDTH = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WIDTH - PERIOD + 1

SHARD_BYTES = 2 << 20
GROUP_BYTES = 32 << 20
# Text whose anchors go to one bucket. Windows take more room, and go to WINDOW_SPREAD times as many buckets.
BUCKET_BYTES = 64 << 20
WINDOW_SPREAD = 4
NO_ID = np.iinfo(np.int64).max


def pack_shards(docs: DataFrame, doc_id: str, text: str, shard_bytes: int, group_bytes: int) -> DataFrame:
    """``group, bytes, ids, rows, ends, texts``: documents packed into compressed shards.

    ``rows`` keeps every column but the text, so nothing has to be joined back,
    and in ``_`` whether the text is null.
    """
    others = [c for c in docs.columns if c != text]
    plain = docs.select(F.col(doc_id).cast("long").alias("id"), F.struct(
        *[F.col(f"`{c}`") for c in others], F.col(text).isNull().alias("_")).alias("row"), F.col(text).alias("text"))
    schema = StructType([
        StructField("group", LongType()), StructField("bytes", LongType()),
        StructField("ids", ArrayType(LongType())), StructField("rows", ArrayType(plain.schema["row"].dataType)),
        StructField("ends", ArrayType(LongType())), StructField("texts", BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, packer = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=3)
        held: list[pa.RecordBatch] = []

        def close() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            columns = {c: table.column(c).combine_chunks() for c in ("id", "row", "text")}
            columns = {c: a.chunk(0) if isinstance(a, pa.ChunkedArray) else a for c, a in columns.items()}
            data, ends = text_bytes(columns["text"])
            bounds = pa.array([0, len(ends)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([first + packed // group_bytes]), pa.array([len(data)]),
                 pa.ListArray.from_arrays(bounds, columns["id"]),
                 pa.ListArray.from_arrays(bounds, columns["row"]),
                 pa.ListArray.from_arrays(bounds, pa.array(ends)),
                 pa.array([packer.compress(data.tobytes())], pa.binary())],
                names=["group", "bytes", "ids", "rows", "ends", "texts"])

        size = packed = 0
        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0))
            start = 0
            for i, n in enumerate(sizes.tolist()):
                size += n + 16
                if size >= shard_bytes:
                    held.append(batch.slice(start, i + 1 - start))
                    yield close()
                    packed += size
                    held, size, start = [], 0, i + 1
            if start < batch.num_rows:
                held.append(batch.slice(start))
        if held:
            yield close()

    return plain.mapInArrow(pack, schema)


class Shard:
    """The words of one shard, with the id and place of each word's document."""

    def __init__(self, ids: pa.Array, ends: pa.Array, texts: bytes):
        self.data = zstandard.ZstdDecompressor().decompress(texts) if texts else b""
        self.ends = np.asarray(ends, dtype=np.int64)
        self.words = WordTable(np.frombuffer(self.data, dtype=np.uint8), self.ends)
        self.doc_ids = np.asarray(ids.fill_null(NO_ID), dtype=np.int64)
        self.doc = self.words.text_of_words()
        self.id = self.doc_ids[self.doc]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of the anchors at cover positions of long enough documents."""
        starts, hashes = self.words.windows(ANCHOR)
        place = starts - self.words.bounds[self.doc[starts]]
        chosen = (np.isin(place % PERIOD, COVER) & (self.words.counts[self.doc[starts]] >= WIDTH)
                  & (self.id[starts] != NO_ID))
        return starts[chosen], hashes[chosen]

    def windows_around(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of the full windows that hold one of the anchors."""
        wanted = np.zeros(len(self.doc) + 1, dtype=bool)
        low, high = self.words.bounds[self.doc[anchors]], self.words.bounds[self.doc[anchors] + 1]
        for back in range(PERIOD):
            at = anchors - back
            wanted[at[(at >= low) & (at + WIDTH <= high)]] = True
        starts, hashes = self.words.windows(WIDTH)
        chosen = wanted[starts]
        return starts[chosen], hashes[chosen]


def id_ranges(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, with the smallest and greatest id of each."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
    last = np.concatenate([new[1:], [len(hashes)]])[:len(new)] - 1
    return hashes[new], ids[new], ids[last]


def merge_ranges(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The id ranges of several shards as one."""
    if len(parts) == 1:
        return parts[0]
    hashes, low, high = (np.concatenate(column) for column in zip(*parts, strict=True))
    wide = low != high
    return id_ranges(np.concatenate([hashes, hashes[wide]]), np.concatenate([low, high[wide]]))


def cut_words(shard: Shard, gone: np.ndarray) -> pa.Array:
    """The texts of a shard without the words marked in ``gone``; white space goes only between such words."""
    words, doc = shard.words, shard.doc
    joined = gone[1:] & gone[:-1] & (doc[1:] == doc[:-1])
    change = np.zeros(len(shard.data) + 1, dtype=np.int8)
    change[words.starts[gone & ~np.concatenate([[False], joined])[:len(gone)]]] += 1
    change[words.stops[gone & ~np.concatenate([joined, [False]])[:len(gone)]]] -= 1
    cut = np.cumsum(change[:-1], dtype=np.int8) > 0
    ends = shard.ends - np.concatenate([[0], np.cumsum(cut)])[shard.ends]
    data = np.frombuffer(shard.data, dtype=np.uint8)[~cut]
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _deal(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of the hashes that go to each bucket."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        yield b, order[cuts[b]:cuts[b + 1]]


def _short(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Anchors within a bucket are told apart by 32 further bits; a rare clash
    only adds windows to compare."""
    return (hashes // np.uint64(buckets)).astype(np.uint32)


def _places(short: np.ndarray, bucket: np.ndarray | int, buckets: int) -> np.ndarray:
    """One number for a bucket and the bits within it."""
    return short.astype(np.uint64) * np.uint64(buckets) + np.asarray(bucket, dtype=np.uint64)


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted ``known``, and where."""
    at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
    return (known[at] == values if len(known) else np.zeros(len(values), dtype=bool)), at


def _shards(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, Shard]]:
    for row in range(rows.num_rows):
        yield row, Shard(rows.column("ids")[row].values, rows.column("ends")[row].values,
                         rows.column("texts")[row].as_py())


def _binary(rows: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(value, kind) for value in rows.column(column).to_pylist()]


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             shard_bytes: int = SHARD_BYTES, group_bytes: int = GROUP_BYTES,
                             bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` without the repeated passages in ``text``, and with ``n_words`` and
    ``n_removed`` counted. Columns of these names are replaced."""
    checkpoint_root(docs.sparkSession)
    docs = docs.drop(*[c for c in ("n_words", "n_removed") if c not in (doc_id, text)])
    shards = pack_shards(docs, doc_id, text, shard_bytes, group_bytes).checkpoint()
    size = shards.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    buckets = max(1, -(-size // bucket_bytes))

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def close() -> pa.RecordBatch:
            hashes, low, high = merge_ranges(held)
            short, shared = _short(hashes, buckets), low != high
            dealt = [(b, short[at].tobytes(), short[at][shared[at]].tobytes()) for b, at in _deal(hashes, buckets)]
            return pa.RecordBatch.from_pydict({
                "bucket": pa.array([d[0] for d in dealt], pa.int32()),
                "group": pa.array([group] * len(dealt), pa.int64()),
                "hashes": pa.array([d[1] for d in dealt], pa.binary()),
                "shared": pa.array([d[2] for d in dealt], pa.binary())})

        for batch in batches:
            for row, shard in _shards(batch):
                if held and batch.column("group")[row].as_py() != group:
                    yield close()
                    held = []
                group = batch.column("group")[row].as_py()
                starts, hashes = shard.anchors()
                held.append(id_ranges(hashes, shard.id[starts]))
        if held:
            yield close()

    def shared_anchors(parts: pa.Table) -> pa.Table:
        own = _binary(parts, "hashes", np.uint32)
        values = np.sort(np.concatenate([*own, *_binary(parts, "shared", np.uint32)]))
        values = np.unique(values[1:][values[1:] == values[:-1]])
        found = [h[_among(h, values)[0]].tobytes() for h in own]
        return pa.table({"group": parts.column("group"), "bucket": parts.column("bucket"),
                         "hashes": pa.array(found, pa.binary())}).filter(pa.array([bool(f) for f in found]))

    def send_windows(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(_places(h, b, buckets) for h, b in zip(
            _binary(answers, "hashes", np.uint32), answers.column("bucket").to_pylist(), strict=True))]))
        held = []
        for _, shard in _shards(rows) if len(known) else ():
            starts, hashes = shard.anchors()
            shared, _ = _among(_places(_short(hashes, buckets), hashes % np.uint64(buckets), buckets), known)
            starts, hashes = shard.windows_around(starts[shared])
            held.append(id_ranges(hashes, shard.id[starts]))
        dealt = []
        if held:
            hashes, low, high = merge_ranges(held)
            # In order of documents, equal ids follow each other and compress.
            order = np.argsort(low, kind="stable")
            hashes, low, more = hashes[order], low[order], (low != high)[order]
            dealt = [(b, hashes[at].tobytes(), low[at].tobytes(), more[at].tobytes())
                     for b, at in _deal(hashes, buckets * WINDOW_SPREAD)]
        return pa.table({
            "bucket": pa.array([d[0] for d in dealt], pa.int32()),
            "group": pa.array([rows.column("group")[0].as_py()] * len(dealt), pa.int64()),
            "hashes": pa.array([d[1] for d in dealt], pa.binary()), "ids": pa.array([d[2] for d in dealt], pa.binary()),
            "more": pa.array([d[3] for d in dealt], pa.binary())})

    def smaller_ids(parts: pa.Table) -> pa.Table:
        own, ids = _binary(parts, "hashes", np.uint64), _binary(parts, "ids", np.int64)
        values, least, _ = id_ranges(np.concatenate(own), np.concatenate(ids))
        found = []
        for h, i, more in zip(own, ids, _binary(parts, "more", np.bool_), strict=True):
            best = least[np.searchsorted(values, h)]
            # A group also needs its own smallest id where several of its documents have the window.
            wanted = more | (best < i)
            found.append((h[wanted].tobytes(), best[wanted].tobytes()))
        return pa.table({"group": parts.column("group"), "hashes": pa.array([f[0] for f in found], pa.binary()),
                         "least": pa.array([f[1] for f in found], pa.binary())}).filter(pa.array([bool(f[0]) for f in found]))

    rest = [f for f in shards.schema["rows"].dataType.elementType.fields if f.name != "_"]
    out = StructType([*rest, StructField(text, StringType()), StructField("n_words", LongType()),
                      StructField("n_removed", LongType())])

    def clean(packed: pa.Table, answers: pa.Table) -> pa.Table:
        known = np.concatenate([np.zeros(0, np.uint64), *_binary(answers, "hashes", np.uint64)])
        least = np.concatenate([np.zeros(0, np.int64), *_binary(answers, "least", np.int64)])
        order = np.argsort(known)
        known, least = known[order], least[order]
        done = []
        for row, shard in _shards(packed):
            change = np.zeros(len(shard.doc) + 1, dtype=np.int64)
            if len(known):
                starts, hashes = shard.words.windows(WIDTH)
                found, at = _among(hashes, known)
                starts, at = starts[found], at[found]
                gone = starts[(least[at] < shard.id[starts]) & (shard.id[starts] != NO_ID)]
                np.add.at(change, gone, 1)
                np.add.at(change, gone + WIDTH, -1)
            lost = np.cumsum(change[:-1]) > 0
            bounds, sums = shard.words.bounds, np.concatenate([[0], np.cumsum(lost)])
            removed = sums[bounds[1:]] - sums[bounds[:-1]]
            rows = packed.column("rows")[row].values
            done.append(pa.RecordBatch.from_arrays(
                [*(rows.field(f.name) for f in rest),
                 pc.if_else(rows.field("_"), pa.scalar(None, pa.string()), cut_words(shard, lost)),
                 pa.array(shard.words.counts.astype(np.int64)), pa.array(removed.astype(np.int64))],
                names=out.fieldNames()))
        return pa.Table.from_batches(done)

    by_group = shards.groupBy("group")
    anchors = (shards.mapInArrow(send_anchors, "bucket int, group long, hashes binary, shared binary")
               .groupBy("bucket").applyInArrow(shared_anchors, "group long, bucket int, hashes binary"))
    windows = (by_group.cogroup(anchors.groupBy("group"))
               .applyInArrow(send_windows, "bucket int, group long, hashes binary, ids binary, more binary")
               .groupBy("bucket").applyInArrow(smaller_ids, "group long, hashes binary, least binary"))
    return by_group.cogroup(windows.groupBy("group")).applyInArrow(clean, out)
