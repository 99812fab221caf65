"""Texts as chunks of numbered words, for statistics that need every word's place.

``write_word_chunks`` splits each text into words once and stores the result
in two kinds of rows, told apart by ``tokens``:

* a chunk's **token row** holds its documents' ids, where each document ends,
  and the words in order, each as its place in the chunk's own word list
  (``read_tokens`` unpacks them), with a 40-bit hash of each listed word if
  asked for (``read_hashes``);
* a **word row** names one distinct word of a chunk, its place in that list
  and how often the chunk has it.

Word rows are a small share of all words, so counts and other facts about
words are found by ordinary groupings and joins on them.
``translate_chunks`` then brings a value per word back to the tokens. A chunk
holds about ``CHUNK_BYTES`` of text of one group (a language, say), so
memory doesn't depend on the size of the table or of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.llm.pretokens import slices
from quillstat.session import new_work_dir

CHUNK_BYTES = 12 << 20
HASH_BYTES = 5
SCHEMA = ("chunk long, part string, place int, word string, n long, "
          "doc_ids array<long>, ends array<int>, tokens binary, hashes binary")


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(ends, tokens, words)``: texts split at ASCII white space."""
    found = pc.ascii_split_whitespace(texts)
    values = found.values
    real = np.asarray(pc.binary_length(values)) > 0  # white space at an end gives an empty word
    ends = np.concatenate([[0], np.cumsum(real)])[found.offsets.to_numpy()[1:]]
    coded = values.filter(pa.array(real)).dictionary_encode()
    return ends.astype(np.int32), coded.indices.to_numpy().astype(np.int32), coded.dictionary


def write_word_chunks(docs: DataFrame, doc_id: str, text: str, part: Column,
                      prepare: Callable[[pa.Array], pa.Array], with_hashes: bool = False) -> DataFrame:
    """The chunks of all documents, stored in the session's shared work folder.

    ``prepare`` turns texts (null counts as empty) into texts whose words are
    separated by ASCII white space. ``part`` is the group of each document;
    groups never share a chunk.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal number
            table = pa.Table.from_batches(held).combine_chunks()
            for name in pc.unique(table["part"]).to_pylist():
                rows = table.filter(pc.equal(table["part"], name))
                ends, tokens, words = _split(prepare(pc.fill_null(
                    rows["text"].combine_chunks(), "")))
                n = len(words)
                counts = np.bincount(tokens, minlength=n)
                for start in range(0, n, 50_000):
                    some = words.slice(start, 50_000)
                    yield _rows(len(some), chunk=number, part=name, word=some,
                                place=np.arange(start, start + len(some), dtype=np.int32),
                                n=counts[start:start + len(some)])
                yield _rows(1, chunk=number, part=name, doc_ids=[rows["doc_id"].to_pylist()],
                            ends=[ends], tokens=[_pack_tokens(tokens)],
                            hashes=[_hashes(words) if with_hashes else None])
                number += 1

        size = 0
        for batch in batches:
            at = 0
            for run in slices(batch.column("text"), CHUNK_BYTES):
                held.append(batch.slice(at, len(run)))
                at += len(run)
                size += run.nbytes
                if size >= CHUNK_BYTES:
                    yield from close()
                    held, size = [], 0
        if held:
            yield from close()

    spark = docs.sparkSession
    path = new_work_dir(spark, "word-chunks")
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                 part.cast("string").alias("part"))
     .mapInArrow(chunks, SCHEMA).write.option("compression", "zstd").parquet(path))
    return spark.read.schema(SCHEMA).parquet(path)


_ARROW = pa.schema([
    ("chunk", pa.int64()), ("part", pa.string()), ("place", pa.int32()), ("word", pa.string()),
    ("n", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())),
    ("tokens", pa.binary()), ("hashes", pa.binary())])


def _pack_tokens(tokens: np.ndarray) -> bytes:
    """Places in the word list, all lowest bytes first: the upper ones are mostly 0 and compress well."""
    return tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def read_tokens(data: bytes) -> np.ndarray:
    """The words of a token row as places in the chunk's word list."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _hashes(words: pa.Array) -> bytes:
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def read_hashes(data: bytes) -> np.ndarray:
    """The hash of each word in a chunk's list."""
    given = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    whole = np.zeros((len(given), 8), dtype=np.uint8)
    whole[:, :HASH_BYTES] = given
    return whole.view("<u8").ravel()


def _rows(count: int, **given) -> pa.RecordBatch:
    columns = []
    for field in _ARROW:
        value = given.get(field.name)
        if value is None or isinstance(value, (int, str)):
            columns.append(pa.repeat(pa.scalar(value, field.type), count))
        else:
            columns.append(value if isinstance(value, pa.Array) else pa.array(value, field.type))
    return pa.RecordBatch.from_arrays(columns, schema=_ARROW)


def chunk_words(chunks: DataFrame) -> DataFrame:
    """``chunk, part, place, word, n``: every distinct word of every chunk."""
    return chunks.where("tokens is null").select("chunk", "part", "place", "word", "n")


def translate_chunks(chunks: DataFrame, values: DataFrame, schema: str,
                     apply: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Call ``apply(token row, its values)`` for every chunk.

    ``values`` has ``chunk``, ``place`` and any columns per word; words
    without a value may be missing. The second table is empty if all are.
    """
    tokens = (chunks.where("tokens is not null")
              .select("chunk", "part", "doc_ids", "ends", "tokens", "hashes"))
    # Both sides come from one table, so the key needs a name of its own.
    return (tokens.groupBy("chunk").cogroup(values.withColumnRenamed("chunk", "_chunk").groupBy("_chunk"))
            .applyInArrow(apply, schema))


def spread(values: pa.Table, column: str, size: int, dtype, missing=0) -> np.ndarray:
    """A column of a chunk's values as an array by place in the word list."""
    out = np.full(size, missing, dtype=dtype)
    if values.num_rows:
        out[values["place"].to_numpy()] = values[column].to_numpy()
    return out
