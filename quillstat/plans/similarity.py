"""Book files that resemble each other, and authors linked through shared files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.functions.text import fold_accents, words
from quillstat.operators.components import component_sizes, connected_components, star_edges
from quillstat.operators.minhash import signatures, similar_pairs
from quillstat.plans.corpus import AUTHOR_MARKER, marker_lines

SHINGLE_WORDS = 5
NEAR_DUPLICATE_THRESHOLD = 0.65


def coauthor_components(book_lines: DataFrame, marker: str = AUTHOR_MARKER) -> DataFrame:
    """Author values grouped by shared book files, links chaining across files.

    Returns ``author, component, component_size``: the component is the
    smallest value of the group. Each file links its values to the file's
    smallest value (a star), never all pairs.
    """
    values = (marker_lines(book_lines, marker).where(F.col("author") != "")
              .select("file_path", "author").distinct())
    edges = star_edges(values, "file_path", "author")
    nodes = values.select(F.col("author").alias("node"))
    labels = connected_components(nodes, edges)
    return (component_sizes(labels)
            .select(F.col("node").alias("author"), "component", "component_size"))


def shingles(book_lines: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """``doc, shingle``: hashes of every run of ``n`` lower-cased words within a line.

    A trailing CR or byte-order mark is not a word character, and accents
    are folded first, so copies that differ only in line endings,
    encoding marks or the composed/decomposed spelling of accented letters
    share every shingle; a line shorter than ``n`` words is one shingle.
    """
    lines = book_lines.select(
        F.col("file_path").alias("doc"),
        F.transform(words(fold_accents("line")), F.lower).alias("w"))
    count = F.greatest(F.size("w") - n + 1, F.lit(1))
    starts = F.sequence(F.lit(0), count - 1)
    grams = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice("w", i + 1, n), " ")))
    return (lines.where(F.size("w") > 0)
            .select("doc", F.explode(grams).alias("shingle")))


def near_duplicate_books(book_lines: DataFrame,
                         threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Groups of book files with nearly the same text.

    Similarity is the estimated share of the shorter file's word 5-grams
    that the other file has too: a mirror cut to a third of its length
    scores about 1, as do copies that differ only in line endings. Files linked by a verified pair
    with similarity >= ``threshold`` form a group, chaining through shared
    members. Returns ``file_path, group_path, group_size,
    max_similarity`` for files in groups of two or more, where
    ``group_path`` is the smallest path of the group and
    ``max_similarity`` the best verified similarity of the file to another.
    """
    sigs = signatures(shingles(book_lines))
    pairs = similar_pairs(sigs, threshold).checkpoint()
    nodes = pairs.select(F.col("src").alias("node")).unionByName(
        pairs.select(F.col("dst").alias("node")))
    labels = component_sizes(connected_components(nodes, pairs.select("src", "dst")))
    best = (pairs.select(F.col("src").alias("node"), "similarity")
            .unionByName(pairs.select(F.col("dst").alias("node"), "similarity"))
            .groupBy("node").agg(F.max("similarity").alias("max_similarity")))
    return (labels.join(best, "node", "inner")
            .select(F.col("node").alias("file_path"), F.col("component").alias("group_path"),
                    F.col("component_size").alias("group_size"), "max_similarity"))
