"""Near-duplicate vectors with small-world graphs.

Vectors with one label are dealt to shards. Each shard builds a
hierarchical navigable small-world graph (Malkov and Yashunin, 2018): sparse
upper layers for long jumps, a dense lowest layer for the neighbourhood.
Vectors within the linking distance of a graph node join that node instead
of becoming one, so a crowd of near copies doesn't clog the graph.

Every shard is then searched for the neighbours of every other. A search
returns nodes; since a vector lies within one linking angle of its node,
two linked vectors have nodes at most three such angles apart. The cosines
of the vectors behind all nodes found are computed in double precision, and
only those count. Some nodes are also compared with the whole shard: while
the beam has missed any neighbour of theirs, it is doubled and the search
repeated.

Vectors that are null, zero or hold null or non-finite components link with
nothing, nor do rows without a label or id. Equal vectors are handled once
and counted as often as they occur.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.topk import usable
from quillstat.operators.components import connected_components

COSINE = 0.98
SHARD_ROWS = 2048
NEIGHBOURS = 12
BEAM = 24
AUDITED = 50


class SmallWorld:
    """A navigable small-world graph over unit vectors, searched by cosine."""

    def __init__(self, vectors: np.ndarray, neighbours: int = NEIGHBOURS):
        self.vectors, self.neighbours = vectors, neighbours
        self.layers: list[dict[int, list[int]]] = []
        self.entry = -1
        self.levels = np.random.default_rng(3)

    def _layer_search(self, query: np.ndarray, start: list[int], beam: int, layer: int) -> list[tuple[float, int]]:
        """The ``beam`` best nodes that a walk from ``start`` meets, best first."""
        links, seen = self.layers[layer], set(start)
        scores = (self.vectors[start] @ query).tolist()
        ahead = [(-s, n) for s, n in zip(scores, start, strict=True)]
        best = [(-s, n) for s, n in ahead]
        heapq.heapify(ahead)
        heapq.heapify(best)
        while ahead:
            score, node = heapq.heappop(ahead)
            if len(best) >= beam and -score < best[0][0]:
                break
            new = [n for n in links[node] if n not in seen]
            if not new:
                continue
            seen.update(new)
            for s, n in zip((self.vectors[new] @ query).tolist(), new, strict=True):
                if len(best) < beam:
                    heapq.heappush(best, (s, n))
                    heapq.heappush(ahead, (-s, n))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, n))
                    heapq.heappush(ahead, (-s, n))
        return sorted(best, reverse=True)

    def search(self, query: np.ndarray, beam: int = BEAM) -> list[tuple[float, int]]:
        """The best nodes for a unit vector, as (cosine, node), best first."""
        if self.entry < 0:
            return []
        at = [self.entry]
        for layer in range(len(self.layers) - 1, 0, -1):
            at = [self._layer_search(query, at, 1, layer)[0][1]]
        return self._layer_search(query, at, beam, 0)

    def _spread(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Nearest nodes in different directions: one is passed over if it is
        closer to a chosen node than to the new one. Others fill what is left."""
        chosen: list[int] = []
        rest: list[int] = []
        for score, node in near:
            if len(chosen) == most:
                break
            closer = chosen and (self.vectors[chosen] @ self.vectors[node]).max() > score
            (rest if closer else chosen).append(node)
        return (chosen + rest)[:most]

    def add(self, node: int) -> None:
        level = int(-math.log(1 - self.levels.random()) / math.log(self.neighbours))
        query, at = self.vectors[node], [self.entry]
        for layer in range(len(self.layers) - 1, -1, -1):
            near = self._layer_search(query, at, BEAM if layer <= level else 1, layer)
            at = [n for _, n in near]
            if layer <= level:
                most = self.neighbours * (2 if layer == 0 else 1)
                links = self.layers[layer]
                links[node] = self._spread(near, self.neighbours)
                for other in links[node]:
                    links[other].append(node)
                    if len(links[other]) > most:
                        back = links[other]
                        scores = (self.vectors[back] @ self.vectors[other]).tolist()
                        links[other] = self._spread(sorted(zip(scores, back, strict=True), reverse=True), most)
        if level >= len(self.layers):
            self.layers += [{node: []} for _ in range(level + 1 - len(self.layers))]
            self.entry = node


def build_graph(vectors: np.ndarray, cosine: float = COSINE) -> tuple[SmallWorld, np.ndarray]:
    """The graph of some unit vectors, and for each vector the node it belongs to."""
    graph, owner = SmallWorld(vectors), np.arange(len(vectors))
    for i in range(len(vectors)):
        found = graph.search(vectors[i])
        if found and found[0][0] >= cosine:
            owner[i] = found[0][1]
        else:
            graph.add(i)
    return graph, owner


def close_nodes(graph: SmallWorld, nodes: np.ndarray, queries: np.ndarray, cosine: float) -> list[list[int]]:
    """For each query the graph nodes of at least ``cosine``, with an audited beam."""
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    truth = [set(nodes[row >= cosine].tolist()) for row in queries[audited] @ graph.vectors[nodes].T]
    beam = BEAM
    while beam < len(nodes) and not all(
            near <= {n for _, n in graph.search(queries[i], beam)}
            for i, near in zip(audited, truth, strict=True)):
        beam *= 2
    out = []
    for query in queries:
        found, wide = graph.search(query, beam), beam
        # A beam full of close nodes may hide more behind them.
        while found and found[-1][0] >= cosine and wide < len(nodes):
            wide *= 2
            found = graph.search(query, wide)
        out.append([n for s, n in found if s >= cosine])
    return out


def local_components(linked: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches over the links of a matrix."""
    rows, columns = row_ids.copy(), column_ids.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_columns = np.minimum(columns, np.where(linked, rows[:, None], top).min(axis=0))
        new_rows = np.minimum(rows, np.where(linked, new_columns, top).min(axis=1))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def link_shards(a: dict, b: dict, same: bool, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links between two shards: ids, how many vectors each links with, and an id they share a component with."""
    apart = math.cos(min(math.pi, 3 * math.acos(cosine)))
    groups = []
    for side in (a, b):
        order = np.argsort(side["owner"], kind="stable")
        nodes, first = np.unique(side["owner"][order], return_index=True)
        groups.append(dict(zip(nodes.tolist(), np.split(order, first[1:]), strict=True)))
    nodes_a, nodes_b = (np.array(list(g), dtype=np.int64) for g in groups)
    found = close_nodes(b["graph"], nodes_b, a["vectors"][nodes_a], apart - 1e-9)
    for node, close in zip(nodes_a.tolist(), found, strict=True):
        rows = groups[0][node]
        if not close:
            continue
        columns = np.concatenate([groups[1][n] for n in close])
        for start in range(0, len(rows), 512):
            part = rows[start:start + 512]
            linked = a["vectors"][part] @ b["vectors"][columns].T >= cosine
            if same:
                linked &= a["ids"][part][:, None] != b["ids"][columns]
            if not linked.any():
                continue
            low_rows, low_columns = local_components(linked, a["ids"][part], b["ids"][columns])
            yield a["ids"][part], linked @ b["copies"][columns], low_rows
            yield b["ids"][columns], (a["copies"][part] @ linked) * (not same), low_columns


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id",
                           vector: str = "embedding", label: str = "label",
                           shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row per vector.

    ``n_links`` counts the other vectors of the same label with at least
    this cosine; ``component_id`` is the smallest id reachable over links.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    links = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    # Vectors that can't link keep a null here and so match no class below.
    rows = rows.withColumn("vector", F.when(links & F.col("vec_id").isNotNull(), F.col("vector")))
    classes = (rows.where("vector is not null and label is not null").groupBy("label", "vector")
               .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))).checkpoint()
    sizes = classes.groupBy("label", F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    dealt = (classes.withColumn("width", F.size("vector")).join(sizes, ["label", "width"])
             .withColumn("shard", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / shard_rows)))
             .select("label", "width", "shard", "id", "copies", "vector"))

    def build(rows: pa.Table) -> pa.Table:
        table = rows.sort_by("id")
        width = table.column("width")[0].as_py()
        values = np.concatenate([np.asarray(v.values) for v in table.column("vector")]).reshape(-1, width)
        values = values / np.abs(values).max(axis=1, keepdims=True)
        unit = values / np.linalg.norm(values, axis=1, keepdims=True)
        graph, owner = build_graph(unit, cosine)
        shard = {"ids": np.asarray(table.column("id")), "copies": np.asarray(table.column("copies")),
                 "vectors": unit, "graph": graph, "owner": owner}
        return pa.table({"label": rows.column("label")[:1], "width": rows.column("width")[:1],
                         "shard": rows.column("shard")[:1], "data": pa.array([pickle.dumps(shard)], pa.binary())})

    kind = vectors.schema[label].dataType.simpleString()
    shards = dealt.groupBy("label", "width", "shard").applyInArrow(
        build, f"label {kind}, width int, shard long, data binary").checkpoint()
    others = shards.select("label", "width", F.col("shard").alias("other"), F.col("data").alias("other_data"))
    pairs = shards.join(others, ["label", "width"]).where("shard <= other")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, b = (pickle.loads(batch.column(c)[i].as_py()) for c in ("data", "other_data"))
                same = batch.column("shard")[i] == batch.column("other")[i]
                for ids, counts, low in link_shards(a, b, same, cosine):
                    linked = (counts > 0) | (low < ids)
                    yield pa.RecordBatch.from_pydict({
                        "id": pa.array(ids[linked]), "n": pa.array(counts[linked].astype(np.int64)),
                        "low": pa.array(low[linked])})

    found = pairs.select("shard", "other", "data", "other_data").mapInArrow(
        search, "id long, n long, low long").checkpoint()
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    edges = found.where("id != low").select(F.col("id").alias("src"), F.col("low").alias("dst")).distinct()
    components = connected_components(found.select(F.col("id").alias("node")), edges)
    known = (classes.join(counts, "id", "left")
             .join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(known, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
