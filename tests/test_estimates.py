"""Estimates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quillstat import analyses
from tests.conftest import data_root

FOLDERS = ["sf0.01", "sf0.1", "odd"]


def folder(name):
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_posts_within_two_percent(spark, name):
    est = analyses.approx_distinct_posts(spark, folder(name)).first().n_posts_est
    exact = analyses.distinct_posts(spark, folder(name)).first().n_posts
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_words_within_five_percent(spark, name):
    est = {r.source: r.n_words_est
           for r in analyses.approx_distinct_words_per_source(spark, folder(name)).collect()}
    exact = {r.source: r.n_words
             for r in analyses.vocabulary_per_source(spark, folder(name)).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


@pytest.mark.parametrize("name", FOLDERS)
def test_length_quantiles_within_rank_bounds(spark, name):
    lines = analyses._posts(spark, folder(name))
    kept = lines.select(F.split("line", ";", -1).alias("f")).where(F.size("f") >= 4)
    lengths = sorted(r.n for r in kept.select(F.length(F.get("f", 2)).alias("n")).collect())
    m = len(lengths)
    got = analyses.approx_post_length_quantiles(spark, folder(name)).collect()
    assert [r.q for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        at_most = sum(1 for v in lengths if v <= r.length)
        below = sum(1 for v in lengths if v < r.length)
        assert r.length in lengths
        assert at_most >= (r.q - 0.01) * m and below <= (r.q + 0.01) * m


@pytest.mark.parametrize("name", FOLDERS)
def test_top_word_estimates_within_bounds(spark, name):
    exact = {(r.source, r.word): r.n
             for r in analyses.long_word_counts(spark, folder(name)).collect()}
    got = analyses.approx_top_words(spark, folder(name)).collect()
    total = sum(exact.values())
    e = 0.001 * total
    ranked = sorted(exact.values(), reverse=True)
    t = ranked[min(20, len(ranked)) - 1]
    assert len(got) == min(20, len(exact)) == len({(r.source, r.word) for r in got})
    returned = {(r.source, r.word) for r in got}
    for r in got:
        assert exact[(r.source, r.word)] >= t - e
        assert abs(r.n_est - exact[(r.source, r.word)]) <= e
    assert all(pair in returned for pair, n in exact.items() if n > t + e)


def test_stage_preview_rows_are_loader_rows(spark):
    d = folder("sf0.01")
    preview = analyses.stage_preview(spark, d).collect()
    loaded = {r.line_id: r for r in analyses.load_quotes(spark, d).collect()}
    assert len(preview) == min(5, len(loaded)) == len({r.line_id for r in preview})
    assert all(loaded[r.line_id] == r for r in preview)
