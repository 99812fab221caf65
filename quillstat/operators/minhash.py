"""MinHash signatures and banded locality-sensitive hashing for set similarity.

A document is a set of shingle hashes. Its signature holds ``k`` minimum
hash values; two documents agree on a signature position with probability
close to their Jaccard similarity. Signatures come from one two-phase
aggregation keyed by (document, position), so each task ships at most
``k`` rows per document however large the document is.

Banding groups ``rows`` consecutive positions; documents that agree on a
whole band land in one bucket. Buckets are turned into star edges (each
member linked to the bucket's smallest member), which are then verified
against the full signatures, so no bucket is ever expanded into all of its
pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.operators.components import star_edges

NUM_HASHES = 64
BAND_ROWS = 2
MIN_SHARED = 0.2


def signatures(shingles: DataFrame, num_hashes: int = NUM_HASHES) -> DataFrame:
    """``doc, sig``: one-permutation MinHash signature per document.

    ``shingles`` has columns ``doc`` and ``shingle`` (a BIGINT hash). Each
    shingle is hashed once; the hash picks one of ``num_hashes`` bins and
    the rest of it is the value, and a bin keeps its smallest value (Li,
    Owen and Zhang, "One Permutation Hashing", NIPS 2012). That is one
    aggregation row per shingle instead of one per shingle and hash
    function. A bin no shingle fell into stays NULL.
    """
    h = F.xxhash64(F.col("shingle"), F.lit(NUM_HASHES))
    binned = shingles.select("doc", F.pmod(h, F.lit(num_hashes)).cast("int").alias("pos"),
                             F.shiftrightunsigned(h, 8).alias("h"))
    mins = binned.groupBy("doc", "pos").agg(F.min("h").alias("h"))
    slots = F.transform(F.sequence(F.lit(0), F.lit(num_hashes - 1)),
                        lambda i: F.get(F.filter(F.col("_s"), lambda e: e["pos"] == i), 0)["h"])
    return (mins.groupBy("doc")
            .agg(F.collect_list(F.struct("pos", "h")).alias("_s"))
            .select("doc", slots.alias("sig")))


def estimated_containment(a: Column, b: Column) -> Column:
    """Share of the smaller set's members that the other set has too.

    A bin whose minimum only ``a`` has stands for members that ``b`` lacks,
    and the other way round, so the bins also tell how much each side lacks.
    0 when fewer than ``MIN_SHARED`` of the bins agree: a set of a few
    members then looks contained by chance.
    """
    def bins(test) -> Column:
        return F.size(F.filter(F.zip_with(a, b, test), lambda hit: hit))

    both = bins(lambda x, y: x == y)
    only_a = bins(lambda x, y: x.isNotNull() & (y.isNull() | (x < y)))
    only_b = bins(lambda x, y: y.isNotNull() & (x.isNull() | (y < x)))
    return (F.when(both > (both + only_a + only_b) * F.lit(MIN_SHARED),
                   both / (both + F.least(only_a, only_b))).otherwise(F.lit(0.0)))


def candidate_edges(sigs: DataFrame, rows: int = BAND_ROWS) -> DataFrame:
    """Star edges ``src, dst`` between documents sharing at least one band."""
    size = F.size("sig")
    bands = sigs.select(
        "doc",
        F.posexplode(F.transform(F.sequence(F.lit(0), (size / rows).cast("int") - 1),
                                 # Short files leave bins empty, which says nothing of their text.
                                 lambda b: F.when(F.exists(F.slice("sig", b * rows + 1, rows), F.isnotnull),
                                                  F.xxhash64(b, F.slice("sig", b * rows + 1, rows)))))
        .alias("band", "bucket"))
    members = bands.where("bucket is not null").select("doc", F.struct("band", "bucket").alias("_key"))
    return star_edges(members, "_key", "doc").distinct()


def similar_pairs(sigs: DataFrame, threshold: float, rows: int = BAND_ROWS) -> DataFrame:
    """Verified edges ``src, dst, similarity`` with estimated containment >= ``threshold``."""
    edges = candidate_edges(sigs, rows)
    left = sigs.select(F.col("doc").alias("src"), F.col("sig").alias("s1"))
    right = sigs.select(F.col("doc").alias("dst"), F.col("sig").alias("s2"))
    return (edges.join(left, "src").join(right, "dst")
            .select("src", "dst", estimated_containment(F.col("s1"), F.col("s2")).alias("similarity"))
            .where(F.col("similarity") >= threshold))
