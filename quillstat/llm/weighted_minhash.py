"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A document is the bag of its five-word shingles (the whole text, if it has
fewer words), each weighted by how often it occurs and how rare it is in
the corpus. Improved consistent weighted sampling (Ioffe, ICDM 2010) draws
samples that two documents share with a probability equal to their weighted
Jaccard similarity. Samples are banded: documents that agree on a whole
band become candidates, and the exact weighted Jaccard similarity of their
texts decides.

Within a band's bucket every member is compared with the smallest one, which
joins most groups at little cost. Buckets that still hold several groups get an
exact search among all their members. Two similar texts share so much that
the first shingle they have in common, going from rare to frequent ones, comes
early in both. So each text is looked up by its rarest shingles only, and pairs
of different groups are compared if what comes before a common shingle is
little enough for them to be similar. Before that, every text is compared with
the one that leads each of its rare shingles, which joins a text with its edited
copies even where those are unlike each other. A passage that many unlike documents
share is frequent, so it doesn't bring them together.

Document frequencies are kept in a table of fixed size, shared by shingles
that hash alike. A share of the corpus is all that the weights need, and
clashes add the same small share at any corpus size.

Texts without words and rows without an id are like nothing else. Rows that
share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.llm.pretokens import slices
from quillstat.llm.word_windows import WordTable, mix, span_hashes, text_bytes
from quillstat.operators.components import connected_components
from quillstat.session import checkpoint_root, shuffle_cleanup

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 10, 4
# Room for rounding in sums of weights.
SLACK = 1e-3

CELLS = 1 << 20
CHUNK = 1 << 14
ID_BITS = np.uint64(44)
ID_MASK = np.uint64((1 << 44) - 1)

# Random draws of consistent weighted sampling, looked up by parts of a
# shingle's hash: r and c follow Gamma(2, 1), beta is uniform.
_draw = np.random.default_rng(10)
R = _draw.gamma(2.0, 1.0, 1 << 16).astype(np.float32)
LOG_C = np.log(_draw.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)
BETA = _draw.random(1 << 16, dtype=np.float32)


class Shingles:
    """Distinct shingles of some texts: the text each belongs to, its hash and its count."""

    def __init__(self, texts: pa.Array):
        words = WordTable(*text_bytes(texts))
        starts, hashes = words.windows(SHINGLE)
        doc = words.text_of_words()[starts]
        short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
        self.text_keys = np.zeros((len(words.counts), 2), dtype=np.int64)
        if len(words.hashes):
            whole = span_hashes(words.hashes, words.bounds[:-1], words.bounds[1:])
            self.text_keys[:, 0] = whole.view(np.int64)
            self.text_keys[:, 1] = words.counts
            doc, hashes = np.concatenate([doc, short]), np.concatenate([hashes, whole[short]])
        keys = np.sort((doc.astype(np.uint64) << ID_BITS) | (hashes >> np.uint64(20)))
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        self.keys = keys[new]
        self.doc = (self.keys >> ID_BITS).astype(np.int64)
        self.ids = self.keys & ID_MASK
        self.counts = np.diff(np.concatenate([new, [len(keys)]]))
        self.word_counts = words.counts

    def cells(self) -> np.ndarray:
        return (self.ids % np.uint64(CELLS)).astype(np.int64)


def shingle_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The IDF weight of every cell of hashed shingles, counted over all documents.

    Weights run from 1, for shingles in every document, to 2, for those in one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, docs_seen = np.zeros(CELLS, dtype=np.int64), 0
        for batch in batches:
            docs_seen += batch.num_rows
            for run in slices(batch.column(0), 1 << 20):
                table += np.bincount(Shingles(run).cells(), minlength=CELLS)
        if docs_seen:
            chunks = table.reshape(-1, CHUNK)
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array(np.arange(len(chunks), dtype=np.int32)),
                "docs": pa.array(np.full(len(chunks), docs_seen)),
                "counts": pa.array([c.astype("<i8").tobytes() for c in chunks], pa.binary())})

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, "<i8") for c in parts.column("counts").to_pylist())
        return pa.table({"chunk": parts.column("chunk")[:1],
                         "docs": pa.array([sum(parts.column("docs").to_pylist())], pa.int64()),
                         "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "chunk int, docs long, counts binary"
    # The collected table has CELLS numbers, however large the corpus is.
    rows = docs.select(text).mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema).collect()
    frequency, n = np.zeros(CELLS), 1
    for row in rows:
        frequency[row["chunk"] * CHUNK:][:CHUNK] = np.frombuffer(row["counts"], "<i8")
        n = row["docs"]
    rare = np.log((n + 1) / (np.minimum(frequency, n) + 1)) / np.log(n + 1)
    return (1 + rare).astype(np.float32)


def band_keys(shingles: Shingles, weights: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One key per text with words and band: texts with equal keys agree on all its samples."""
    log_weight = np.log(shingles.counts * weights[shingles.cells()]).astype(np.float32)
    first = np.flatnonzero(np.concatenate([[True], shingles.doc[1:] != shingles.doc[:-1]])[:len(shingles.doc)])
    out = np.zeros((len(first), bands), dtype=np.uint64)
    low = np.uint64(0xFFFF)
    for k in range(bands * rows):
        h = (shingles.ids + np.uint64(k + 1)) * np.uint64((0x9E3779B97F4A7C15 + 2 * k * 0x2545F4914F6CDD1D) % (1 << 64))
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        r, beta = R[h >> np.uint64(48)], BETA[(h >> np.uint64(32)) & low]
        step = np.floor(log_weight / r + beta)
        log_a = LOG_C[(h >> np.uint64(16)) & low] - r * (step - beta) - r
        # The smallest value wins; its bits, put in order, lead the number
        # whose tail names the winning shingle and step.
        bits = log_a.view(np.int32)
        ordered = (bits ^ ((bits >> 31) & np.int32(0x7FFFFFFF))).astype(np.int64) + (1 << 31)
        name = (h ^ (step.astype(np.int64).astype(np.uint64) * np.uint64(0x94D049BB133111EB))) >> np.uint64(32)
        sample = np.minimum.reduceat((ordered.astype(np.uint64) << np.uint64(32)) | name, first)
        out[:, k // rows] = mix(out[:, k // rows] ^ (sample & np.uint64(0xFFFFFFFF)) + np.uint64(k))
    return out


def weighted_jaccard(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Exact weighted Jaccard similarity of the texts at each position."""
    a, b = Shingles(left), Shingles(right)
    wa, wb = (s.counts * weights[s.cells()].astype(np.float64) for s in (a, b))
    n = len(left)
    at = np.minimum(np.searchsorted(a.keys, b.keys), max(0, len(a.keys) - 1))
    both = a.keys[at] == b.keys if len(a.keys) else np.zeros(len(b.keys), dtype=bool)
    shared = np.bincount(b.doc[both], np.minimum(wa[at[both]], wb[both]), minlength=n)
    total = np.bincount(a.doc, wa, minlength=n) + np.bincount(b.doc, wb, minlength=n) - shared
    return np.divide(shared, total, out=np.zeros(n), where=total > 0)


def rare_shingles(texts: pa.Array, weights: np.ndarray, similarity: float) -> dict[str, np.ndarray]:
    """The rarest shingles of each text, among them the first that it shares with any similar text.

    ``before`` is the weight of the text's rarer shingles, ``total`` that of all.
    Similar texts share at least ``similarity`` times the weight of either.
    """
    shingles = Shingles(texts)
    weight = weights[shingles.cells()].astype(np.float64)
    order = np.lexsort((shingles.ids, -weight, shingles.doc))
    doc, mass = shingles.doc[order], (shingles.counts * weight)[order]
    total = np.bincount(doc, mass, minlength=len(texts))
    before = np.cumsum(mass) - mass - (np.cumsum(total) - total)[doc]
    early = before <= (1 - similarity) * total[doc] + SLACK
    return {"text": doc[early], "shingle": shingles.ids[order][early].astype(np.int64),
            "before": before[early], "total": total[doc[early]]}


def possible_pairs(rare: DataFrame, similarity: float) -> DataFrame:
    """``node, hub``: nodes of different groups whose rare shingles allow them to be similar.

    Texts of weights a and b that are similar share s / (1 + s) * (a + b) at least, and
    nothing of what comes before their first common shingle.
    """
    def fits(one: str, other: str) -> Column:
        return F.expr(f"{one}.before * {1 + similarity} <= {one}.total - {similarity} * {other}.total + {SLACK}")

    return (rare.alias("a").join(rare.alias("b"), (F.col("a.shingle") == F.col("b.shingle"))
                                 & (F.col("a.node") > F.col("b.node")) & (F.col("a.label") != F.col("b.label"))
                                 & fits("a", "b") & fits("b", "a"))
            .select("a.node", F.col("b.node").alias("hub")).distinct())


def leading_pairs(rare: DataFrame) -> DataFrame:
    """``node, hub``: every node with the text that has the least of its own before a shingle they share.

    Edited copies have shingles of their own, which are rarer than those of the
    text that they come from. So that text leads, and most copies meet it here.
    """
    leader = F.min_by("node", F.struct(F.col("before") / F.col("total"), "node"))
    leaders = rare.groupBy("shingle").agg(leader.alias("hub"), F.min("label").alias("low"), F.max("label").alias("high"))
    return (rare.join(leaders.where("low != high").select("shingle", "hub"), "shingle")
            .where("node != hub").select("node", "hub").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, component_id, kept``, one row per document.

    ``component_id`` is the smallest id of the documents reachable over
    similar ones; that document is kept.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    weights = spark.sparkContext.broadcast(shingle_weights(plain))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run in slices(batch.column("text"), 1 << 20):
                shingles = Shingles(run)
                keys = np.zeros((len(run), BANDS), dtype=np.uint64)
                if len(shingles.keys):
                    keys[np.unique(shingles.doc)] = band_keys(shingles, weights.value)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(at, len(run)),
                    "words": pa.array(shingles.word_counts.astype(np.int64)),
                    "text_key": pa.array(shingles.text_keys[:, 0]),
                    "bands": pa.FixedSizeListArray.from_arrays(
                        pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))})
                at += len(run)

    signed = plain.mapInArrow(sign, "doc_id long, words long, text_key long, bands array<long>").checkpoint()
    usable = signed.where("doc_id is not null and words > 0")
    classes = usable.groupBy("text_key", "words").agg(F.min("doc_id").alias("node"), F.min("bands").alias("bands"))
    banded = classes.select("node", F.posexplode("bands").alias("band", "value")).select(
        "node", F.xxhash64("band", "value").alias("key"))
    hubs = banded.groupBy("key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = banded.join(hubs, "key").select("key", "node", "hub").checkpoint()
    nodes = members.select("node").distinct()
    texts = plain.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id").checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run in slices(batch.column("a"), 1 << 20):
                similar = weighted_jaccard(run, batch.column("b").slice(at, len(run)), weights.value)
                yield pa.RecordBatch.from_pydict({
                    "node": batch.column("node").slice(at, len(run)),
                    "hub": batch.column("hub").slice(at, len(run)), "similar": pa.array(similar >= similarity)})
                at += len(run)

    def similar(pairs: DataFrame) -> DataFrame:
        return (pairs.join(texts.select(F.col("doc_id").alias("node"), F.col("text").alias("a")), "node")
                .join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("b")), "hub")
                .select("node", "hub", "a", "b")
                .mapInArrow(compare, "node long, hub long, similar boolean").where("similar")
                .select(F.col("node").alias("src"), F.col("hub").alias("dst")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run in slices(batch.column("text"), 1 << 20):
                rare = rare_shingles(run, weights.value, similarity)
                own = pa.array(at + rare.pop("text"))
                yield pa.RecordBatch.from_pydict({
                    "node": batch.column("doc_id").take(own), "label": batch.column("label").take(own),
                    **{name: pa.array(values) for name, values in rare.items()}})
                at += len(run)

    def grouped(links: DataFrame) -> DataFrame:
        ends = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
        return connected_components(ends, links)

    copies = usable.join(classes.select("text_key", "words", "node"), ["text_key", "words"]).select(
        F.col("doc_id").alias("src"), F.col("node").alias("dst")).where("src != dst")
    with shuffle_cleanup(spark):
        links = copies.unionByName(similar(members.where("node != hub").select("node", "hub").distinct())).checkpoint()
        labelled = members.join(grouped(links), "node", "left").select(
            "key", "node", F.coalesce("component", "node").alias("label")).checkpoint()
        mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
        unsettled = labelled.join(mixed.where("low != high"), "key").select(
            F.col("node").alias("doc_id"), "label").distinct()
        rare = texts.join(unsettled, "doc_id").select("doc_id", "label", "text").mapInArrow(
            look_up, "node long, label long, shingle long, before double, total double").checkpoint()
        links = links.unionByName(similar(leading_pairs(rare))).checkpoint()
        relabelled = rare.drop("label").join(grouped(links), "node", "left").withColumn(
            "label", F.coalesce("component", "node"))
        pairs = possible_pairs(relabelled, similarity).checkpoint()
        components = grouped(links.unionByName(similar(pairs)).checkpoint())
    return (signed.select("doc_id").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
