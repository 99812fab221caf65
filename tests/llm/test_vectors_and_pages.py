"""Operators on vectors and web pages against brute-force versions, with made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from quillstat.llm import topk, vector_graph

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(12, 16))
    values = np.concatenate([centres[draw.integers(0, 12, 150)] + 0.1 * draw.normal(size=(150, 16)),
                             draw.normal(size=(60, 16))]).astype(np.float32)
    rows = [(i, v.tolist(), i % 3, "clash") for i, v in enumerate(values)]
    rows += [(300, rows[5][1], rows[5][2], None), (301, None, 1, None), (302, [0.0] * 16, 1, None),
             (303, [float("nan")] * 16, 1, None), (304, [None] * 16, 1, None), (305, rows[5][1], None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def usable(rows, zero=False):
    return {r["vec_id"]: np.array(r["embedding"], dtype=float) for r in rows
            if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all()
            and (zero or any(r["embedding"]))}


def test_links_equal_all_pairs(vectors):
    rows = vectors.collect()
    unit = {i: v / np.linalg.norm(v) for i, v in usable(rows).items()}
    label = {r["vec_id"]: r["label"] for r in rows}
    near = {r["vec_id"]: {j for j in unit if r["vec_id"] in unit and j != r["vec_id"] and label[j] is not None
                          and label[j] == label[r["vec_id"]] and unit[j] @ unit[r["vec_id"]] >= 0.98} for r in rows}
    low = {i: i for i in near}
    for _ in near:
        low = {i: min([low[i], *(low[j] for j in near[i])]) for i in near}
    got = vector_graph.near_duplicate_vectors(vectors, shard_rows=40).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {i: (len(near[i]), low[i]) for i in near}
    assert sum(map(len, near.values())) > 50 and len(got) == len(rows)
    assert vector_graph.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_top_k_equals_all_scores(vectors):
    codes = {i: np.floor(64 * v) for i, v in usable(vectors.collect(), zero=True).items()}
    want = []
    for q in (i for i in codes if i % 20 == 0):
        scores = sorted((-int(codes[q] @ v), i) for i, v in codes.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, start=1)]
    got = topk.exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=5, group_rows=50, near="label")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert topk.exact_top_k(vectors.limit(0), vectors.limit(0)).count() == 0
