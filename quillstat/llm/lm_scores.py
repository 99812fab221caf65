"""How probable texts are under an n-gram model learned from part of them.

The model's n-gram counts lie in log-frequency Bloom filters (Talbot and
Osborne, "Randomised language modelling for statistical machine translation").
A count is rounded to one of a few levels, evenly spaced by logarithm, and the
n-gram is entered once for each level up to its own. Asking for one level
after the other until one is missing gives the rounded count back, from about
12 bits per entry and without storing any n-gram. The bits of an entry lie in
two 64-bit words, so a question costs two memory accesses at most. Single words
keep exact counts.

The filters are cut into slices by n-gram, each built by one task, so their
number grows with the training texts. All slices together are broadcast to the
workers if the number of training words proves that they stay within
``broadcast_bytes``. Otherwise the n-grams of all texts travel to the slices
once: a task builds its slice from those of the training texts and asks it for
all of them. Both ways give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.llm.word_chunks import (
    chunk_words, read_hashes, read_tokens, spread, translate_chunks, write_word_chunks)
from quillstat.session import checkpoint_root, new_work_dir, shuffle_cleanup

#: The word behind each text. Words are in lower case, so none is like it.
END = "END"
#: Words of 64 bits that an entry touches, and bits it sets in each.
PROBES, PROBE_BITS = 2, 4
BITS_PER_ENTRY = 12
LEVEL_BASE = 1.5
MAX_LEVEL = 80
SLICE_NGRAMS = 1 << 21

#: Mean of the counts that share a level; level 0 is an n-gram never seen.
LEVEL_COUNTS = np.array([0.0] + [
    (np.ceil(LEVEL_BASE ** q) + np.ceil(LEVEL_BASE ** (q + 1)) - 1) / 2 for q in range(MAX_LEVEL)])


def levels_of(counts: np.ndarray) -> np.ndarray:
    """The level of each count of 1 or more."""
    bounds = np.ceil(LEVEL_BASE ** np.arange(MAX_LEVEL))
    return np.searchsorted(bounds, counts, side="right")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class CountFilter:
    """Slices of a log-frequency Bloom filter, each given as the bytes of its bits.

    The upper 32 bits of an n-gram's code name its slice; ``n_slices`` from ``first`` on are known.
    """

    def __init__(self, slices: dict[int, bytes], n_slices: int, first: int = 0):
        self.first = first
        self.words = np.frombuffer(b"".join(slices.values()), dtype="<u8")
        self.sizes = np.zeros(n_slices, dtype=np.uint64)
        self.starts = np.zeros(n_slices, dtype=np.uint64)
        at = 0
        for name, data in slices.items():
            self.sizes[name - first], self.starts[name - first] = len(data) // 8, at
            at += len(data) // 8

    def levels(self, codes: np.ndarray) -> np.ndarray:
        """The level stored for each n-gram, 0 if none."""
        out = np.zeros(len(codes), dtype=np.uint8)
        which = (codes >> np.uint64(32)).astype(np.int64) - self.first
        sizes, starts = self.sizes[which], self.starts[which]
        left = np.flatnonzero(sizes > 0)
        codes, sizes, starts = codes[left], sizes[left], starts[left]
        for level in range(1, MAX_LEVEL + 1):
            for probe in range(PROBES):
                word, bits = place_bits(codes, level, probe, sizes)
                mask = np.bitwise_or.reduce([np.uint64(1) << bit for bit in bits])
                found = np.flatnonzero(self.words[(starts + word).astype(np.int64)] & mask == mask)
                left, codes, sizes, starts = (x[found] for x in (left, codes, sizes, starts))
            if not len(left):
                return out
            out[left] = level
        return out


def place_bits(codes: np.ndarray, level: int, probe: int,
               size: np.ndarray | np.uint64) -> tuple[np.ndarray, list[np.ndarray]]:
    """The word below ``size`` that one probe of a level looks at, and its bits there."""
    salt = np.uint64((level * PROBES + probe + 1) * 0xA0761D6478BD642F & 0xFFFFFFFFFFFFFFFF)
    mixed = mix(codes + salt)
    bits = [(mixed >> np.uint64(6 * i)) & np.uint64(63) for i in range(PROBE_BITS)]
    return ((mixed >> np.uint64(32)) * size) >> np.uint64(32), bits


def build_slice(codes: np.ndarray, counts: np.ndarray) -> bytes:
    """The bits of a slice from its distinct n-grams and their counts."""
    levels = levels_of(counts)
    size = np.uint64(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1)
    bits = np.zeros(64 * int(size), dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        entered = codes[levels >= level]
        for probe in range(PROBES):
            word, places = place_bits(entered, level, probe, size)
            for place in places:
                bits[(word * np.uint64(64) + place).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


class CodedTexts:
    """The words of one chunk of texts as hashes, and the codes of their n-grams."""

    def __init__(self, row: dict, order: int, slice_bits: int):
        self.tokens = read_tokens(row["tokens"])
        self.order, self.slice_bits, self.ends = order, slice_bits, np.asarray(row["ends"], dtype=np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        hashes = read_hashes(row["hashes"])
        self.n_listed, self.words = len(hashes), hashes[self.tokens]
        self.place = np.arange(len(self.tokens)) - np.repeat(self.starts, self.ends - self.starts)

    def ngrams(self) -> list[np.ndarray]:
        """Codes of the n-grams that end at each word, for every order from 2.

        Texts are taken to follow any number of end marks. A code is a slice
        and 32 bits: n-grams of a slice share these less often than the filter errs.
        """
        out, mixed, end = [], self.words, self.words[-1]
        for back in range(1, self.order):
            earlier = np.concatenate([np.full(back, end), self.words])[:len(self.words)]
            mixed = mix(mixed * np.uint64(3) + np.where(self.place >= back, earlier, end))
            own = mixed >> np.uint64(64 - self.slice_bits) if self.slice_bits else np.uint64(0)
            out.append((own << np.uint64(32)) | (mixed & np.uint64(0xFFFFFFFF)))
        return out

    def distinct_ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """All codes, ascending, and how often each occurs."""
        return np.unique(np.concatenate(self.ngrams()), return_counts=True)

    def score(self, counts: np.ndarray, levels: list[np.ndarray], n: int, n_words: int,
              n_texts: int, strength: float) -> dict[str, np.ndarray]:
        """Sums per text; see ``score_texts``.

        ``counts`` has the training count of each listed word, ``levels`` those of ``ngrams``.
        """
        seen = counts[self.tokens].astype(np.float64)
        chance = (seen + 0.5) / (n + 0.5 * (n_words + 1))
        sums = {"n_tokens": self.ends - self.starts,
                "n_known": np.add.reduceat((seen > 0).astype(np.int64), self.starts),
                "base_score": np.add.reduceat(np.log10(chance), self.starts)}
        for level in levels:
            before = np.where(self.place > 0, np.concatenate([[0.0], seen[:-1]]), n_texts)
            # Rounded counts may pass that of the words before them.
            seen = np.minimum(LEVEL_COUNTS[level], before)
            chance = (seen + strength * chance) / (before + strength)
        return sums | {"score": np.add.reduceat(np.log10(chance), self.starts)}


SCORES = "doc_id long, trained_on boolean, n_tokens long, n_known long, base_score double, score double"


def _by_slice(codes: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each slice that ascending codes fall in, and where."""
    which = (codes >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.append(True, which[1:] != which[:-1])) if len(which) else []
    for a, b in zip(cuts, [*cuts[1:], len(which)], strict=True):
        yield int(which[a]), slice(a, b)


def _whole_codes(name: int, codes: bytes) -> np.ndarray:
    return np.frombuffer(codes, dtype=np.uint32).astype(np.uint64) | np.uint64(name << 32)


def _coded_chunks(chunks: DataFrame, order: int, slice_bits: int) -> DataFrame:
    """``chunk, slice, codes, counts``: each chunk's distinct n-grams, ascending; only training texts count them."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, counts = CodedTexts(row, order, slice_bits).distinct_ngrams()
                for name, at in _by_slice(codes):
                    counted = counts[at].astype(np.uint32).tobytes() if row["part"] == "true" else None
                    yield pa.RecordBatch.from_pydict({
                        "chunk": pa.array([row["chunk"]]), "slice": pa.array([name], pa.int32()),
                        "codes": pa.array([codes[at].astype(np.uint32).tobytes()]),
                        "counts": pa.array([counted], pa.binary())})

    return (chunks.where("tokens is not null").select("chunk", "part", "ends", "tokens", "hashes")
            .mapInArrow(collect, "chunk long, slice int, codes binary, counts binary"))


def _slice_of(group: pa.Table) -> bytes:
    """The filter slice of the counted n-grams that one group of rows holds."""
    counted = group.filter(pc.is_valid(group["counts"]))
    if not counted.num_rows:
        return b""
    codes = _whole_codes(group["slice"][0].as_py(), b"".join(counted["codes"].to_pylist()))
    counts = np.frombuffer(b"".join(counted["counts"].to_pylist()), dtype=np.uint32).astype(np.int64)
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return build_slice(codes[first], np.add.reduceat(counts, first))


def count_ngrams(chunks: DataFrame, order: int, slice_bits: int) -> DataFrame:
    """``slice, bits``: the filter slices of all n-grams in the training texts."""
    def build(group: pa.Table) -> pa.Table:
        return pa.table({"slice": group["slice"][:1], "bits": pa.array([_slice_of(group)], pa.binary())})

    return (_coded_chunks(chunks.where("part = 'true'"), order, slice_bits)
            .groupBy("slice").applyInArrow(build, "slice int, bits binary"))


def look_up(chunks: DataFrame, order: int, slice_bits: int) -> DataFrame:
    """``chunk, slice, levels``: levels of each chunk's distinct n-grams, in ascending order."""
    def answer(group: pa.Table) -> pa.Table:
        name = group["slice"][0].as_py()
        known = CountFilter({name: _slice_of(group)}, 1, first=name)
        found = [known.levels(_whole_codes(name, codes.as_py())).tobytes() for codes in group["codes"]]
        return pa.table({"chunk": group["chunk"], "slice": group["slice"], "levels": pa.array(found, pa.binary())})

    return (_coded_chunks(chunks, order, slice_bits).groupBy("slice")
            .applyInArrow(answer, "chunk long, slice int, levels binary"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared work folder and read again."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                order: int = 3, strength: float = 50.0, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Log10 probabilities of all texts under a model of those where ``training`` holds.

    Texts are lower-cased (A-Z) and split at ASCII white space; an end mark
    counts as one more word. Returns ``doc_id, trained_on, n_tokens, n_known``
    (words that training texts have), ``train_tokens``, ``base_score`` (each
    word by its own frequency, half an occurrence added to every word and to
    one unknown) and ``score``. For the latter, the counts of longer n-grams
    are mixed with the estimate from shorter ones, which weighs as much as
    ``strength`` occurrences.

    Null and empty texts hold only the end mark. A null ``training`` counts as
    false. Rows that share an id are scored each by itself. Without training
    texts nothing is known and every word has the same probability.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    with shuffle_cleanup(spark):
        chunks = write_word_chunks(
            docs, doc_id, text, F.coalesce(training, F.lit(False)),
            lambda texts: pc.binary_join_element_wise(pc.ascii_lower(texts), END, " "), with_hashes=True)
        counts = chunk_words(chunks).where("part = 'true'").groupBy("word").agg(F.sum("n").alias("c"))
        counts = _stored(counts, "word-counts")
        total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("c").alias("n_words"),
                           F.coalesce(F.sum(F.when(F.col("word") == END, F.col("c"))), F.lit(0)).alias("n_texts")
                           ).first()
        slice_bits = (max(0, order - 1) * total.n // SLICE_NGRAMS).bit_length()
        # An n-gram has no more entries than occurrences, and each word ends one n-gram of each order.
        small = (order - 1) * total.n * BITS_PER_ENTRY // 8 <= broadcast_bytes
        if small:
            slices = _stored(count_ngrams(chunks, order, slice_bits), "count-filter")
        else:
            answers = _stored(look_up(chunks, order, slice_bits), "ngram-levels")
        known = _stored(chunk_words(chunks).join(counts, "word").select("chunk", "place", "c"), "known-words")
    model = None
    known = known.select("*", F.lit(None).cast("int").alias("slice"), F.lit(None).cast("binary").alias("levels"))
    if small:
        model = spark.sparkContext.broadcast({r["slice"]: bytes(r.bits) for r in slices.toLocalIterator()})
    else:
        known = known.unionByName(answers, allowMissingColumns=True)

    def score(tokens: pa.Table, values: pa.Table) -> pa.Table:
        row = tokens.to_pylist()[0]
        texts = CodedTexts(row, order, slice_bits)
        own = spread(values.filter(pc.is_valid(values["place"])), "c", texts.n_listed, np.int64)
        ngrams = texts.ngrams()
        if model is not None:
            known = CountFilter(model.value, 1 << slice_bits)
            levels = [known.levels(codes) for codes in ngrams]
        else:
            # Answers are in the order of the distinct codes that were asked for.
            _, place = np.unique(np.concatenate(ngrams), return_inverse=True)
            answers = values.filter(pc.is_valid(values["slice"])).sort_by("slice")["levels"]
            found = np.frombuffer(b"".join(answers.to_pylist()), dtype=np.uint8)
            levels = list(found[place].reshape(len(ngrams), len(texts.tokens)))

        sums = texts.score(own, levels, total.n, total.n_words, total.n_texts, strength)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()),
                         "trained_on": pa.array([row["part"] == "true"] * len(row["ends"])), **sums})

    return translate_chunks(chunks, known, SCORES, score).withColumn("train_tokens", F.lit(total.n).cast("long"))
