"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors become small integers, floor(scale * x), and are stored in blocks
of consecutive rows. A block keeps the largest and smallest value of every
dimension, so the sum of a query's best products with them bounds any score
in the block. For each query, blocks are visited from the highest bound
down; once a bound falls below the k-th best score so far, no later block
can matter and the search stops. Nothing is approximated.

Blocks are grouped into files of some thousand rows and queries into
chunks; every chunk meets every group once, and the groups' answers are
merged by score. Rows are laid out in order of ``near``, so that similar
vectors share a block and the bounds are tight.

Vectors that are null or hold null or non-finite components take no part.
Ties go to the smaller id. A query never finds rows with its own id;
repeated query rows are answered once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 64
TOP = 20
GROUP_ROWS = 16384
BLOCK_ROWS = 128
CHUNK_QUERIES = 512

PACKED = "ids binary, codes binary, width int"


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def _packer(rows: int, scale: int):
    """Packs consecutive rows into one: ids, and scaled values as integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def close(width: int) -> pa.RecordBatch:
            ids, codes = zip(*held.pop(width), strict=True)
            return pa.RecordBatch.from_pydict({
                "ids": pa.array([np.array(ids, dtype=np.int64).tobytes()], pa.binary()),
                "codes": pa.array([np.stack(codes).tobytes()], pa.binary()),
                "width": pa.array([width], pa.int32())})

        for batch in batches:
            for i, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                codes = np.floor(scale * np.asarray(vector.values, dtype=np.float64))
                held.setdefault(len(codes), []).append((i, codes))
                if len(held[len(codes)]) >= rows:
                    yield close(len(codes))
        for width in list(held):
            yield close(width)

    return pack


def search_group(queries: np.ndarray, query_ids: np.ndarray, codes: np.ndarray, ids: np.ndarray,
                 k: int, block_rows: int = BLOCK_ROWS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` best rows of one group for each query: its index, scores and ids."""
    starts = np.arange(0, len(codes), block_rows)
    highest = np.maximum.reduceat(codes, starts)
    lowest = np.minimum.reduceat(codes, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    for q, query in enumerate(queries):
        scores, found, kth = np.zeros(0), np.zeros(0, dtype=np.int64), -np.inf
        for b in order[q]:
            if bounds[q, b] < kth:
                break
            block = slice(starts[b], starts[b] + block_rows)
            new = codes[block] @ query
            good = (new >= kth) & (ids[block] != query_ids[q])
            if not good.any():
                continue
            scores = np.concatenate([scores, new[good]])
            found = np.concatenate([found, ids[block][good]])
            best = np.lexsort((found, -scores))[:k]
            scores, found = scores[best], found[best]
            if len(scores) == k:
                kth = scores[-1]
        yield q, scores, found


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP, scale: int = SCALE,
                vec_id: str = "vec_id", vector: str = "embedding", near: str | None = None,
                group_rows: int = GROUP_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows of ``vectors`` for each query.

    Scores are exact while they stay below 2^53.
    """
    ids = F.col(vec_id).cast("long")
    layout = [near, vec_id] if near else [vec_id]
    stored = (vectors.where(usable(F.col(vector)) & ids.isNotNull())
              .select(ids.alias("_id"), F.col(vector).alias("_v"), *layout)
              .repartitionByRange(*layout).sortWithinPartitions(*layout).select("_id", "_v"))
    groups = stored.mapInArrow(_packer(group_rows, scale), PACKED).select(
        "width", F.col("ids").alias("g_ids"), F.col("codes").alias("g_codes"))
    asked = (queries.where(usable(F.col(vector)) & ids.isNotNull())
             .select(ids.alias("_id"), F.col(vector).alias("_v")).distinct())
    chunks = asked.mapInArrow(_packer(CHUNK_QUERIES, scale), PACKED)

    # Every chunk of queries has to meet every group: groups are dealt to
    # lanes, and each chunk is sent to all lanes.
    lanes = max(1, -(-vectors.count() // group_rows))
    groups = groups.withColumn("lane", F.pmod(F.xxhash64("g_ids"), F.lit(lanes)))
    chunks = chunks.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                query_ids = np.frombuffer(row["ids"], dtype=np.int64)
                asked_codes = np.frombuffer(row["codes"]).reshape(len(query_ids), width)
                ids = np.frombuffer(row["g_ids"], dtype=np.int64)
                codes = np.frombuffer(row["g_codes"]).reshape(len(ids), width)
                for q, scores, found in search_group(asked_codes, query_ids, codes, ids, k):
                    n = len(found)
                    yield pa.RecordBatch.from_pydict({
                        "query_id": pa.array(np.full(n, query_ids[q])),
                        "query": pa.array([zlib.crc32(asked_codes[q].tobytes())] * n, pa.int64()),
                        "vec_id": pa.array(found), "score": pa.array(scores.astype(np.int64))})

    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (chunks.join(groups, ["lane", "width"])
            .mapInArrow(search, "query_id long, query long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
