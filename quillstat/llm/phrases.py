"""Phrases whose words stand together more often than chance, per language.

Phrases of two and three words are counted with counting quotient filters.
Every frequent word has a number; the numbers of a phrase are packed into one
key, which an invertible permutation spreads evenly. The key's upper bits (the
quotient) are kept as a position in a bitmap, only its lower bits (the
remainder) are stored, so a counter takes a few bytes and nothing is lost: the
phrase can be read back from its place and remainder. Each chunk of text fills
its own filters, one per range of keys, and filters of the same range merge in
key order.

A phrase's words occur at least as often as the phrase, so words rarer than
``min_count`` get no number and phrases with them are never counted.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstat.llm.word_chunks import (
    chunk_words, read_tokens, spread, translate_chunks, write_word_chunks)
from quillstat.operators.ranking import top_k_per_group
from quillstat.session import checkpoint_root

PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
#: Stands for every end of a piece; no word holds it.
PIECE_END = "."
NUMBER_GROUPS = 4096
#: Counters that one merging task takes in, on average.
RANGE_COUNTERS = 1 << 21

# Any odd numbers do: multiplying by them is invertible.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def permute(keys: np.ndarray, width: int) -> np.ndarray:
    """Spread keys of ``width`` bits evenly; ``restore`` undoes it."""
    mask, half = np.uint64((1 << width) - 1), np.uint64((width + 1) // 2)
    for m in MULTIPLIERS:
        keys = (keys * np.uint64(m)) & mask
        keys = keys ^ (keys >> half)
    return keys


def restore(keys: np.ndarray, width: int) -> np.ndarray:
    mask, half = np.uint64((1 << width) - 1), np.uint64((width + 1) // 2)
    for m in reversed(MULTIPLIERS):
        keys = keys ^ (keys >> half)
        keys = (keys * np.uint64(pow(m, -1, 1 << 64))) & mask
    return keys


def pack_filter(keys: np.ndarray, counts: np.ndarray, width: int) -> bytes:
    """A counting quotient filter of ascending distinct keys of ``width`` bits."""
    quotient_bits = min(width, len(keys).bit_length())
    rest = width - quotient_bits
    quotients = (keys >> np.uint64(rest)).astype(np.int64) if rest < 64 else np.zeros(len(keys), int)
    occupied = np.zeros(1 << quotient_bits, dtype=bool)
    occupied[quotients] = True
    run_ends = np.append(quotients[1:] != quotients[:-1], True)
    remainders = (keys & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)
    large = counts >= 255
    return b"".join([
        struct.pack("<QBBQ", len(keys), width, quotient_bits, int(large.sum())),
        np.packbits(occupied).tobytes(), np.packbits(run_ends).tobytes(),
        remainders[:, :-(-rest // 8)].T.tobytes(),
        np.where(large, 255, counts).astype(np.uint8).tobytes(),
        counts[large].astype("<u8").tobytes()])


def unpack_filter(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, counts)`` of a filter, ascending by key."""
    size, width, quotient_bits, n_large = struct.unpack_from("<QBBQ", data)
    at, rest = struct.calcsize("<QBBQ"), width - quotient_bits

    def take(n: int) -> np.ndarray:
        nonlocal at
        at += n
        return np.frombuffer(data, np.uint8, n, at - n)

    occupied = np.unpackbits(take(-(-(1 << quotient_bits) // 8)))[:1 << quotient_bits]
    run_ends = np.unpackbits(take(-(-size // 8)))[:size].astype(np.int64)
    remainders = np.zeros((size, 8), dtype=np.uint8)
    n_bytes = -(-rest // 8)
    remainders[:, :n_bytes] = take(size * n_bytes).reshape(n_bytes, size).T
    runs = np.cumsum(run_ends) - run_ends
    quotients = np.flatnonzero(occupied)[runs].astype(np.uint64)
    counts = take(size).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<u8", n_large, at)
    keys = remainders.view("<u8").ravel().astype(np.uint64)
    return (keys | (quotients << np.uint64(rest)) if rest < 64 else keys), counts


def merge_filters(filters: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and summed counts of filters over the same range of keys."""
    parts = [unpack_filter(f) for f in filters]
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def separate_pieces(texts: pa.Array) -> pa.Array:
    """Texts in lower case (A-Z) with ``PIECE_END`` as a word of its own behind each piece."""
    marked = pc.replace_substring_regex(pc.ascii_lower(texts), PIECE_ENDS, f" {PIECE_END} ")
    return pc.binary_join_element_wise(marked, PIECE_END, " ")


class PhraseKeys:
    """How the word numbers of a phrase, of ``bits`` bits each, become a key.

    A key has at most 64 bits. Where three numbers need more, the lowest bits
    of the first one name a ``section`` of their own instead.
    """

    def __init__(self, bits: int, n_words: int):
        self.bits = bits
        self.section_bits = max(0, 3 * bits - 64)
        self.width = 3 * bits - self.section_bits
        wanted = max(0, (2 * n_words // RANGE_COUNTERS).bit_length() - self.section_bits)
        self.range_bits = min(wanted, self.width - 1)

    def filters(self, ids: np.ndarray) -> list[tuple[int, int, bytes]]:
        """``(section, range, filter)`` for all phrases of two and three words in ``ids``.

        A number 0 stands for a word or sign that no phrase holds.
        """
        ids = np.concatenate([ids, [0, 0]]).astype(np.uint64)
        first, second, third = ids[:-2], ids[1:-1], ids[2:]
        pair = (first > 0) & (second > 0)
        triple = pair & (third > 0)
        zeros = np.zeros(int(pair.sum()), dtype=np.uint64)
        top = np.concatenate([zeros, first[triple]])
        b, s = np.uint64(self.bits), np.uint64(self.section_bits)
        keys = ((top >> s) << (b + b)) | (np.concatenate([first[pair], second[triple]]) << b) \
            | np.concatenate([second[pair], third[triple]])
        sections = top & np.uint64((1 << self.section_bits) - 1)
        out = []
        for section in np.unique(sections).tolist():
            own = keys if self.section_bits == 0 else keys[sections == section]
            found, counts = np.unique(permute(own, self.width), return_counts=True)
            rest = self.width - self.range_bits
            ranges = (found >> np.uint64(rest)).astype(np.int64) if self.range_bits else np.zeros(len(found), int)
            starts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])) if len(found) else []
            for a, z in zip(starts, [*starts[1:], len(found)], strict=True):
                low = found[a:z] & np.uint64((1 << rest) - 1)
                out.append((section, int(ranges[a]), pack_filter(low, counts[a:z], rest)))
        return out

    def words(self, keys: np.ndarray, section: int, key_range: int) -> list[np.ndarray]:
        """The word numbers of keys in a range; the first is 0 in phrases of two words."""
        whole = keys | (np.uint64(key_range) << np.uint64(self.width - self.range_bits)
                        if self.range_bits else np.uint64(0))
        whole = restore(whole, self.width)
        b, mask = np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        first = ((whole >> (b + b)) << np.uint64(self.section_bits)) | np.uint64(section)
        return [first.astype(np.int64), ((whole >> b) & mask).astype(np.int64),
                (whole & mask).astype(np.int64)]


def count_phrases(chunks: DataFrame, ids: DataFrame, keys: PhraseKeys, min_count: int) -> DataFrame:
    """``first, second, third, a`` of phrases that occur at least ``min_count`` times.

    ``ids`` holds the number of each chunk's frequent words. ``first`` is 0
    where the phrase has two words.
    """
    def fill(tokens: pa.Table, numbers: pa.Table) -> pa.Table:
        found = []
        for row in tokens["tokens"]:
            local = read_tokens(row.as_py())
            known = spread(numbers, "id", int(local.max(initial=-1)) + 1, np.int64)
            found += keys.filters(known[local])
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"section": pa.array(columns[0], pa.int64()),
                         "key_range": pa.array(columns[1], pa.int64()),
                         "filter": pa.array(columns[2], pa.binary())})

    def merge(group: pa.Table) -> pa.Table:
        found, counts = merge_filters(group["filter"].to_pylist())
        often = counts >= min_count
        words = keys.words(found[often], group["section"][0].as_py(), group["key_range"][0].as_py())
        return pa.table([*words, counts[often]], names=["first", "second", "third", "a"])

    filters = translate_chunks(chunks, ids, "section long, key_range long, filter binary", fill)
    return (filters.groupBy("section", "key_range")
            .applyInArrow(merge, "first long, second long, third long, a long"))


def cut_score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a² / (left · right)), exact also where products pass 64 bits."""
    def wide(c: str) -> str:
        return f"cast({c} as decimal(15,0))"
    return F.expr(f"({wide(a)} * {wide(a)} * 1000000) div ({wide(left)} * {wide(right)})")


def score_phrases(pairs: DataFrame, triples: DataFrame, words: DataFrame) -> DataFrame:
    """``first, second, third, a, l, r, score`` of every phrase's weakest cut.

    ``words`` has ``id, f``. Phrases that a longer one explains, having at
    least half their occurrences, are left out.
    """
    def count_of(id_col: str, f: str) -> DataFrame:
        return words.select(F.col("id").alias(id_col), F.col("f").alias(f))

    def pair_count(x: str, y: str, f: str) -> DataFrame:
        return pairs.select(F.col("second").alias(x), F.col("third").alias(y), F.col("a").alias(f))

    around = (triples.select(F.col("first").alias("second"), F.col("second").alias("third"), "a")
              .unionByName(triples.select("second", "third", "a"))
              .groupBy("second", "third").agg(F.max("a").alias("longer")))
    two = (pairs.join(around, ["second", "third"], "left")
           .where("longer is null or 100 * longer < 50 * a")
           .join(count_of("second", "l"), "second").join(count_of("third", "r"), "third")
           .select("first", "second", "third", "a", "l", "r", cut_score("a", "l", "r").alias("score")))
    three = (triples.join(count_of("first", "l1"), "first")
             .join(pair_count("second", "third", "r1"), ["second", "third"])
             .join(pair_count("first", "second", "l2"), ["first", "second"])
             .join(count_of("third", "r2"), "third")
             .withColumn("s1", cut_score("a", "l1", "r1")).withColumn("s2", cut_score("a", "l2", "r2")))
    early = F.col("s1") <= F.col("s2")
    three = three.select("first", "second", "third", "a",
                         F.when(early, F.col("l1")).otherwise(F.col("l2")).alias("l"),
                         F.when(early, F.col("r1")).otherwise(F.col("r2")).alias("r"),
                         F.least("s1", "s2").alias("score"))
    return two.unionByName(three)


def top_phrases(docs: DataFrame, k: int = 2000, min_count: int = 10, text: str = "text",
                lang: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``k`` strongest phrases.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    ends; a phrase never crosses a piece. ``a`` counts its occurrences,
    overlapping ones too, and at least ``min_count`` are needed. It is cut in
    two where its parts, occurring ``l`` and ``r`` times, explain it best:
    ``score`` is floor(1,000,000 a² / (l r)), the lowest over all cuts. ``n``
    counts all words of the language. Null languages are ``und``; null and
    empty texts hold no words; repeated rows count each time.
    """
    checkpoint_root(docs.sparkSession)
    part = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    chunks = write_word_chunks(docs.select(F.lit(None).cast("long").alias("_id"), F.col(text), F.col(lang)),
                               "_id", text, part, separate_pieces)
    words = chunk_words(chunks).where(F.col("word") != PIECE_END)
    totals = words.groupBy("part").agg(F.sum("n").alias("n")).checkpoint()
    frequent = (words.groupBy("part", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)
                .withColumn("_g", F.pmod(F.xxhash64("part", "word"), F.lit(NUMBER_GROUPS))))
    # Numbers from 1, nearly without gaps, dealt without one task that sees every word.
    place = F.row_number().over(Window.partitionBy("_g").orderBy("part", "word")) - 1
    frequent = (frequent.withColumn("id", place.cast("long") * NUMBER_GROUPS + F.col("_g") + 1)
                .drop("_g").checkpoint())
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    top_id = frequent.agg(F.max("id")).first()[0] or 1
    ids = (words.select("chunk", "place", "part", "word").join(frequent, ["part", "word"])
           .select("chunk", "place", "id"))
    counted = count_phrases(chunks, ids, PhraseKeys(top_id.bit_length(), n_words), min_count).checkpoint()
    scored = score_phrases(counted.where("first = 0"), counted.where("first > 0"),
                           frequent.select("id", "f"))

    def word_of(column: str) -> DataFrame:
        return frequent.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word"))

    named = (scored.join(word_of("first"), "first", "left").join(word_of("second"), "second")
             .join(frequent.select(F.col("id").alias("third"), F.col("word").alias("third_word"), "part"),
                   "third")
             .select("part", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"),
                     "a", "l", "r", "score"))
    ranked = top_k_per_group(named, ["part"], ["score", "a"], k, ["phrase"], rank_col="rank")
    return (ranked.join(totals, "part")
            .select(F.col("part").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase",
                    "a", "l", "r", "n", "score"))

