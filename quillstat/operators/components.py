"""Connected components of a large undirected graph, as iterated DataFrame joins.

Every node starts labelled with itself. Each round

1. propagates the smallest label across every edge (one join and one
   two-phase aggregation), and
2. short-cuts labels: a node takes the label of its label, so label chains
   halve every round instead of advancing one hop.

Rounds repeat until no label changes; each component ends labelled with its
smallest node. The edges are materialized once, and each round's labels
are checkpointed to the shared checkpoint folder, which cuts the lineage
so a lost executor recomputes at most one round and the plan that built
the edges never runs again.

Groups are joined by star edges (every member linked to one hub), never
by all pairs, so a group of a million members costs a million edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.session import checkpoint_root


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Link every member of each group to the group's smallest member: ``src, dst``."""
    hubs = members.groupBy(group).agg(F.min(node).alias("_hub"))
    return (members.join(hubs, group, "inner")
            .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
            .where(F.col("src") != F.col("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component: ``node, component``.

    ``nodes`` has one column ``node``; ``edges`` has ``src, dst`` of the
    same type and is treated as undirected.
    """
    checkpoint_root(nodes.sparkSession)
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct()
            .checkpoint())
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label"))
    labels = labels.checkpoint()
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "src"), "src", "inner")
                   .select(F.col("dst").alias("node"), "label"))
        best = (offered.unionByName(labels).groupBy("node")
                .agg(F.min("label").alias("label")))
        parent = best.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (best.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("grand", "label")).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node", "inner")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``component_size``, the number of nodes sharing each component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component", "inner")
