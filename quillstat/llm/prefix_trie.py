"""The tree of shared beginnings of conversations, and what sharing them saves.

Conversations that start with the same turns share a path from the root. The
tree is built by the recursion of van Emde Boas layouts. Sequences of at most R
turns are cut at half depth. Each distinct upper half gets a name, and the lower
halves go on as sequences below the name they were cut from. Upper and lower
halves of all trees are then cut again in one step, so a tree of depth D takes
log2(D) steps. Equal sequences are merged before each step, and only their
number goes on: a beginning that a third of all conversations share is one row.

Sums over subtrees are put together the other way round. Each range of depths
first has sums of its own; when two ranges are joined, what lies below a node at
the cut is added to the nodes above it.

Turns are compared by 128 bits of their SHA-256. The digests of one conversation,
about 40 bytes a turn, are held in one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.session import checkpoint_root

ROOT = "root"


def turn_symbol(role: str, text: str) -> Column:
    """A turn as ``digest:bytes``, the size being that of its text in UTF-8."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.left(digest, F.lit(32)), F.lit(":"), F.octet_length(text).cast("string"))


def _name(tree: Column, symbols: Column) -> Column:
    return F.left(F.sha2(F.concat(tree, F.lit(" "), F.array_join(symbols, " ")), 256), F.lit(32))


def _merge(rows: DataFrame) -> DataFrame:
    """Equal sequences of a tree as one row.

    ``conv_id`` is the smallest conversation with it, ``n`` their number, and
    ``ending`` the smallest conversation that has no turn after it.
    """
    return (rows.groupBy("tree", "above", "symbols")
            .agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"), F.min("ending").alias("ending")))


def _cut(rows: DataFrame, half: int) -> DataFrame:
    """Cut all sequences of up to ``2 * half`` turns below their first ``half``."""
    longer = F.size("symbols") > half
    upper = rows.select("tree", "above", F.slice("symbols", 1, half).alias("symbols"), "conv_id", "n",
                        F.when(~longer, F.col("ending")).alias("ending"))
    lower = rows.where(longer).select(
        _name(F.col("tree"), F.slice("symbols", 1, half)).alias("tree"), (F.col("above") + half).alias("above"),
        F.slice("symbols", half + 1, half).alias("symbols"), "conv_id", "n", "ending")
    return _merge(upper.unionByName(lower)).checkpoint()


def _build(sequences: DataFrame, height: int) -> DataFrame:
    """``depth, conv_id, parent_conv_id, n, ending, symbol`` of every node but the root."""
    rows = _merge(sequences.where(F.size("symbols") > 0)
                  .select(F.lit(ROOT).alias("tree"), F.lit(0).alias("above"), "symbols", "conv_id",
                          F.lit(1).cast("long").alias("n"), F.col("conv_id").alias("ending"))).checkpoint()
    names = sequences.agg(F.min("conv_id").alias("parent_conv_id")).select(F.lit(ROOT).alias("tree"),
                                                                           "parent_conv_id")
    while height > 1:
        half = height // 2
        rows = _cut(rows, half)
        cut_here = (F.col("above") % height == 0) & (F.size("symbols") == half)
        names = names.unionByName(rows.where(cut_here).select(
            _name(F.col("tree"), F.col("symbols")).alias("tree"), F.col("conv_id").alias("parent_conv_id")))
        height = half
    return (rows.join(names, "tree")
            .select((F.col("above") + 1).alias("depth"), "conv_id", "parent_conv_id", "n", "ending",
                    F.col("symbols")[0].alias("symbol")))


def _sums_below(totals: DataFrame) -> DataFrame:
    """Sums of each node's children, by the node."""
    return (totals.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))
            .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))


def _graft(nodes: DataFrame, height: int) -> DataFrame:
    """``nodes`` with ``n_leaves`` and ``saved_tokens`` summed over their subtrees."""
    totals = nodes
    # The nodes from a range's top to each node at its bottom, and the one above them.
    paths = nodes.select("depth", "conv_id", F.col("parent_conv_id").alias("root"),
                         F.array("conv_id").alias("path"))
    half = 1
    while half < height:
        at_cut = F.col("depth") % (2 * half) == half
        below = _sums_below(totals.where((F.col("depth") - 1) % (2 * half) == half))
        upper = paths.where(at_cut)
        added = (below.join(upper, ["depth", "conv_id"])
                 .select((F.col("depth") - half + 1).alias("top"), F.posexplode("path").alias("at", "conv_id"),
                         "n_leaves", "saved_tokens")
                 .select((F.col("top") + F.col("at")).alias("depth"), "conv_id",
                         F.lit(None).cast("long").alias("parent_conv_id"), "n_leaves", "saved_tokens"))
        totals = (totals.select("depth", "conv_id", "parent_conv_id", "n_leaves", "saved_tokens")
                  .unionByName(added).groupBy("depth", "conv_id")
                  .agg(F.max("parent_conv_id").alias("parent_conv_id"), F.sum("n_leaves").alias("n_leaves"),
                       F.sum("saved_tokens").alias("saved_tokens")).checkpoint())
        first = upper.select((F.col("depth") + half).alias("depth"), F.col("conv_id").alias("root"),
                             F.col("root").alias("_root"), F.col("path").alias("_path"))
        paths = (paths.where(F.col("depth") % (2 * half) == 0).join(first, ["depth", "root"])
                 .select("depth", "conv_id", F.col("_root").alias("root"), F.concat("_path", "path").alias("path"))
                 .checkpoint())
        half *= 2
    return totals


def _digests(sequences: DataFrame) -> DataFrame:
    """``ending, ends_sha256`` for each distinct sequence.

    Ids of equal sequences follow each other in order, so they are hashed as
    they come, however many there are.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, digest = None, None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"ending": pa.array([first], pa.int64()),
                                               "ends_sha256": pa.array([digest.hexdigest()])})

        for batch in batches:
            for name, conv in zip(batch["sequence"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if digest is not None and name == key:
                    digest.update(b",%d" % conv)
                    continue
                if digest is not None:
                    yield row()
                key, first, digest = name, conv, hashlib.sha256(b"%d" % conv)
        if digest is not None:
            yield row()

    return (sequences.select(_name(F.lit(ROOT), F.col("symbols")).alias("sequence"), "conv_id")
            .repartition("sequence").sortWithinPartitions("sequence", "conv_id")
            .mapInArrow(hashed, "ending long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, the empty one included.

    ``conversations`` has one row per ``conv_id``, also for those without
    turns; ``turns`` has ``conv_id, place, role, text`` with places that order
    a conversation's turns. Null roles and texts count as empty.

    Each row is a node, known by its ``depth`` (how many turns it holds) and
    ``conv_id``, the smallest conversation that starts so. ``parent_conv_id``
    is that of the node one turn shorter (null at the root), ``n_convs`` the
    number of conversations that start so, ``n_children`` that of the nodes one
    turn longer. ``n_leaves`` counts childless nodes in its subtree, itself
    included. ``saved_tokens`` is what a shared cache saves in its subtree:
    the UTF-8 bytes of each node's last text for every conversation but one.
    ``ends_sha256`` is the SHA-256 of the comma-joined ids, ascending, of
    conversations that end there. No conversations give no rows.
    """
    checkpoint_root(conversations.sparkSession)
    order = F.array_sort(F.collect_list(F.struct("place", turn_symbol("role", "text").alias("symbol"))))
    sequences = (conversations.select("conv_id")
                 .join(turns.groupBy("conv_id").agg(order["symbol"].alias("symbols")), "conv_id", "left")
                 .select("conv_id", F.coalesce("symbols", F.array().cast("array<string>")).alias("symbols"))
                 .checkpoint())
    longest = sequences.agg(F.max(F.size("symbols"))).first()[0] or 0
    height = 1 << max(0, longest - 1).bit_length()

    nodes = _build(sequences, height)
    children = (nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    n_bytes = F.substring_index("symbol", ":", -1).cast("long")
    nodes = (nodes.join(children, ["depth", "conv_id"], "left")
             .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
             .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
             .withColumn("saved_tokens", (F.col("n") - 1) * n_bytes)
             .drop("symbol").checkpoint())
    sums = _graft(nodes, height).select("depth", "conv_id", "parent_conv_id", "n_leaves", "saved_tokens")

    parts = sequences.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"),
                          F.min(F.when(F.size("symbols") == 0, F.col("conv_id"))).alias("ending"))
    top = sums.where("depth = 1").agg(
        F.count(F.lit(1)).alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    both = parts.unionByName(top, allowMissingColumns=True)
    root = both.agg(*[F.max(c).alias(c) for c in both.columns]).where("n > 0")
    columns = ["conv_id", "depth", "parent_conv_id", F.col("n").alias("n_convs"), "n_children", "n_leaves",
               "saved_tokens", "ending"]
    every = (nodes.drop("parent_conv_id", "n_leaves", "saved_tokens").join(sums, ["depth", "conv_id"])
             .select(*columns)
             .unionByName(root.withColumn("depth", F.lit(0))
                          .withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)))
    return (every.join(_digests(sequences), "ending", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
