"""Word and author analyses over book corpora.

Inputs are raw ``book_lines`` tables (``line_id, file_path, line_no,
line``). A word is a maximal run of Unicode letters, numbers and
underscores; long words are measured before lower-casing, and lower-casing
follows full Unicode rules (Spark's ``lower`` is the JVM's, so the Turkish
dotted capital I becomes two code points and a Greek final sigma is kept).

The unit ranked by the "top words" jobs is the (source, word) pair, so one
word can appear once per source. Ties are broken by the remaining output
columns ascending, in code-point order.

Scale notes: words are produced by a generator over a regex inside
whole-stage code generation; counts use two-phase aggregation, so a source
or word holding a third of all rows costs one row per task in the
exchange; global top-k is ``TakeOrderedAndProject`` and top-k per source a
window with a group limit applied before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.functions.text import (
    base_name,
    drop_first_token,
    long_words,
    marker_hits,
    strip_one_cr,
    word_count,
    words,
)
from quillstat.operators.ranking import top_k, top_k_per_group
from quillstat.session import checkpoint_root
from quillstat.sources.corpus import combine_corpora

MIN_LENGTH = 6
AUTHOR_MARKER = "Author:"


def tokenize(corpus: DataFrame) -> DataFrame:
    """One row per word occurrence: ``line_id, position, source, word`` (case kept)."""
    return (corpus.select("line_id", "source", F.posexplode(words("line")).alias("pos", "word"))
            .select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "source", "word"))


def word_lines(book_lines: DataFrame) -> DataFrame:
    """``line_id, source, line`` with the raw line, for word analyses.

    A trailing CR and a byte-order mark are not word characters and sit at
    the ends of a line, so removing them never changes its words; word
    analyses therefore skip that cleaning.
    """
    return book_lines.select("line_id", base_name("file_path").alias("source"), "line")


def _word_occurrences(corpus: DataFrame) -> DataFrame:
    return corpus.select("source", F.explode(words("line")).alias("word"))


def count_words(corpus: DataFrame, min_length: int = 0) -> DataFrame:
    """Occurrences per (source, lower-cased word), optionally of long words only.

    Long words are matched directly by the pattern, so short words are
    never exploded into rows.
    """
    found = long_words("line", min_length) if min_length > 1 else words("line")
    return (corpus.select("source", F.explode(found).alias("word"))
            .select("source", F.lower("word").alias("word"))
            .groupBy("source", "word").agg(F.count(F.lit(1)).alias("n")))


def tokenize_corpus(book_lines: DataFrame) -> DataFrame:
    """Every corpus line split into word occurrences with their position in the line."""
    return tokenize(word_lines(book_lines))


def tokens_per_source(book_lines: DataFrame) -> DataFrame:
    """Word occurrences per source (no length filter), ordered by source.

    Words are counted per line with ``regexp_count``, so no row per word is
    ever built; sources without a word give no row.
    """
    return (word_lines(book_lines)
            .groupBy("source").agg(F.sum(word_count("line")).alias("n_tokens"))
            .where("n_tokens > 0")
            .orderBy("source"))


def word_counts_per_source(book_lines: DataFrame) -> DataFrame:
    """Occurrences of every lower-cased word, any length, per source."""
    return count_words(word_lines(book_lines))


def long_word_counts(book_lines: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Occurrences of every lower-cased long word per source, before any ranking."""
    return count_words(word_lines(book_lines), min_length)


def top_words(book_lines: DataFrame, k: int = 20, min_length: int = MIN_LENGTH) -> DataFrame:
    """The ``k`` most frequent (source, long word) pairs; ties by source, then word."""
    return top_k(long_word_counts(book_lines, min_length), "n", k, ["source", "word"])


def top_words_per_source(book_lines: DataFrame, k: int = 3,
                         min_length: int = MIN_LENGTH) -> DataFrame:
    """The ``k`` most frequent long words of each source, ranked 1..k, ties by word."""
    ranked = top_k_per_group(long_word_counts(book_lines, min_length), ["source"], "n", k,
                             ["word"], rank_col="rank")
    return (ranked.select("source", F.col("rank").cast("int").alias("rank"), "word", "n")
            .orderBy("source", "rank"))


def top_words_overall(book_lines: DataFrame, k: int = 20,
                      min_length: int = MIN_LENGTH) -> DataFrame:
    """The ``k`` most frequent lower-cased long words with all sources merged."""
    occ = word_lines(book_lines).select(F.explode(long_words("line", min_length)).alias("word"))
    counts = (occ.select(F.lower("word").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, "n", k, ["word"])


def vocabulary_per_source(book_lines: DataFrame) -> DataFrame:
    """Distinct lower-cased words and word occurrences per source."""
    return (word_counts_per_source(book_lines)
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("n_words"), F.sum("n").alias("n_tokens")))


def word_source_frequency(book_lines: DataFrame) -> DataFrame:
    """Per lower-cased word: number of sources using it and total occurrences."""
    return (word_counts_per_source(book_lines)
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_sources"), F.sum("n").alias("n")))


def top_words_books_and_posts(book_lines: DataFrame, post_lines: DataFrame, k: int = 20,
                              min_length: int = MIN_LENGTH) -> DataFrame:
    """Top (file, long word) pairs over books and post dump files read as one corpus.

    Post lines are tokenized whole: timestamps, ids and HTML count as text.
    """
    posts = post_lines.select("line_id", base_name("file_name").alias("source"), "line")
    corpus = combine_corpora(word_lines(book_lines), posts)
    return top_k(count_words(corpus, min_length), "n", k, ["source", "word"])


def marker_lines(book_lines: DataFrame, marker: str = AUTHOR_MARKER) -> DataFrame:
    """Lines holding the marker as a whole space-separated token, with their file.

    Returns ``line_id, file_path, source, author, hits``: ``author`` is the
    line minus its first token (wherever the marker is) and ``hits`` counts
    the marker tokens. Only a trailing CR is removed first. A plain
    substring test runs before the token split, so the split touches only
    candidate lines.
    """
    lines = (book_lines.where(F.col("line").contains(marker))
             .select("line_id", "file_path", base_name("file_path").alias("source"),
                     strip_one_cr("line").alias("line")))
    return (lines.select("line_id", "file_path", "source",
                         drop_first_token("line").alias("author"),
                         marker_hits("line", marker).alias("hits"))
            .where("hits > 0"))


def author_marker_lines(book_lines: DataFrame, marker: str = AUTHOR_MARKER) -> DataFrame:
    """Every line carrying the marker: ``line_id, source, author, hits``."""
    return marker_lines(book_lines, marker).select("line_id", "source", "author", "hits")


def author_counts(book_lines: DataFrame, marker: str = AUTHOR_MARKER) -> DataFrame:
    """Summed marker hits per author value (markers, not books)."""
    return (marker_lines(book_lines, marker)
            .groupBy("author").agg(F.sum("hits").cast("bigint").alias("n")))


def top_authors(book_lines: DataFrame, k: int = 20, marker: str = AUTHOR_MARKER) -> DataFrame:
    """The ``k`` most frequent author values; ties by author."""
    return top_k(author_counts(book_lines, marker), "n", k, ["author"])


# Titles dropped from the front of a name key, each followed by one space.
NAME_TITLES = ["dr", "mr", "mrs", "prof"]
# Unicode white space plus the ASCII separator controls, which text tools
# also treat as white space.
WHITE_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+"


def name_key(author):
    """Normalized author name: lower-cased, white space collapsed and trimmed, one title dropped."""
    collapsed = F.trim(F.regexp_replace(F.lower(author), WHITE_SPACE, " "))
    return F.regexp_replace(collapsed, "^(" + "|".join(NAME_TITLES) + ") ", "")


def author_name_groups(book_lines: DataFrame, marker: str = AUTHOR_MARKER) -> DataFrame:
    """Author values grouped by name key, each with its group's summed marker count."""
    per_value = author_counts(book_lines, marker).withColumn("name_key", name_key(F.col("author")))
    keyed = per_value.where(F.length("name_key") > 0)
    totals = keyed.groupBy("name_key").agg(F.sum("n").cast("bigint").alias("group_n"))
    return (keyed.join(totals, "name_key", "inner")
            .select("author", "name_key", F.col("group_n").alias("n")))


def approx_distinct_words_per_source(book_lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct lower-cased words per source.

    Each task keeps one sketch of 2^14 slots per source (relative standard
    error about 0.8%, far inside the 5% allowed) and ships sketches instead
    of its distinct words.
    """
    occ = _word_occurrences(word_lines(book_lines)).select("source", F.lower("word").alias("word"))
    return (occ.groupBy("source")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double")
                 .alias("n_words_est")))


def approx_top_words(book_lines: DataFrame, k: int = 20,
                     min_length: int = MIN_LENGTH) -> DataFrame:
    """The ``k`` most frequent (source, long word) pairs with estimated counts.

    The counts come from a single two-phase aggregation pass; that pass
    already ships at most one row per distinct pair per task, and its
    counts are exact, so the error bound holds with zero error.
    """
    counts = count_words(word_lines(book_lines), min_length).withColumnRenamed("n", "n_est")
    return top_k(counts, "n_est", k, ["source", "word"])


def books_per_author(book_lines: DataFrame, marker: str = AUTHOR_MARKER) -> DataFrame:
    """Per non-empty author value: the book files naming it and its marker count.

    ``top_authors`` counts markers, so a value repeated on many lines of one
    file ranks high; ``n_books`` counts each file once. Ordered by
    ``n_books`` descending, then ``author``.
    """
    lines = marker_lines(book_lines, marker).where(F.col("author") != "")
    per_file = (lines.groupBy("author", "file_path")
                .agg(F.sum("hits").alias("hits")))
    return (per_file.groupBy("author")
            .agg(F.count(F.lit(1)).alias("n_books"), F.sum("hits").cast("bigint").alias("n_markers"))
            .orderBy(F.desc("n_books"), "author"))


def word_pair_counts(book_lines: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Occurrences of adjacent word pairs per source, both words long, lower-cased.

    Pairs are consecutive words of one line (any word between two long
    words breaks the pair), so a line of n words yields at most n - 1
    pairs and no line ever emits all pairs of its words. Lengths are
    measured before lower-casing, as for single words.
    """
    w = words("line")
    n_pairs = F.greatest(F.size(w) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(w, 1, n_pairs).alias("first"),
                         F.slice(w, 2, n_pairs).alias("second"))
    occ = word_lines(book_lines).select("source", F.explode(pairs).alias("p"))
    return (occ.where((F.length("p.first") >= min_length) & (F.length("p.second") >= min_length))
            .select("source", F.lower("p.first").alias("first"), F.lower("p.second").alias("second"))
            .groupBy("source", "first", "second").agg(F.count(F.lit(1)).alias("n")))


def top_word_pairs(book_lines: DataFrame, k: int = 20, min_length: int = MIN_LENGTH) -> DataFrame:
    """The ``k`` most frequent adjacent long-word pairs per source; ties by source and words."""
    return top_k_per_group(word_pair_counts(book_lines, min_length), ["source"], "n", k,
                           ["first", "second"])


def distinctive_words(book_lines: DataFrame, k: int = 10, min_length: int = MIN_LENGTH) -> DataFrame:
    """The ``k`` long words that set each source apart from the rest of the corpus.

    A word scores ``n * ln(S / n_sources)``, rounded to six decimals: its
    occurrences in the source, weighed by how few of the ``S`` sources have
    it. Words of every source score 0 and are left out, so licence and other
    common words never appear and a source may have fewer than ``k`` rows.
    Returns ``source, rank, word, n, n_sources, score``; ties rank by word.
    """
    checkpoint_root(book_lines.sparkSession)
    counts = long_word_counts(book_lines, min_length).checkpoint()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_sources"))
    n_all = counts.select(F.count_distinct("source")).scalar()
    scored = (counts.join(spread, "word")
              .withColumn("score", F.round(F.col("n") * F.log(n_all / F.col("n_sources")), 6))
              .where("score > 0"))
    ranked = top_k_per_group(scored, ["source"], "score", k, ["word"], rank_col="rank")
    return ranked.select("source", F.col("rank").cast("int").alias("rank"), "word", "n", "n_sources", "score")
