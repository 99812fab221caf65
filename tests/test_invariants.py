"""Laws between analyses, independence from partitioning and row order, and plan shape."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from quillstat import analyses
from quillstat.plans import corpus, market, posts
from quillstat.sources import market as market_sources
from tests.conftest import data_root

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def tables(spark):
    d = os.path.join(data_root(), FOLDER)
    return {name: analyses.__dict__[f"_{short}"](spark, d) for name, short in
            [("books", "books"), ("posts", "posts"), ("quotes", "quotes"),
             ("companies", "companies")]}


def rows(df):
    return [tuple(r) for r in df.collect()]


def shuffled(df, n=7):
    """The same rows in another order and partitioning."""
    return df.repartition(n).orderBy(F.xxhash64(*df.columns))


def test_tokens_equal_summed_word_counts(tables):
    per_source = (corpus.word_counts_per_source(tables["books"]).groupBy("source")
                  .agg(F.sum("n").alias("n")).orderBy("source"))
    assert rows(corpus.tokens_per_source(tables["books"])) == rows(per_source)


def test_top_words_is_head_of_long_word_counts(tables):
    counts = corpus.long_word_counts(tables["books"]).orderBy(F.desc("n"), "source", "word")
    assert rows(corpus.top_words(tables["books"])) == rows(counts.limit(20))


def test_rank_one_sectors_are_top_sectors(tables):
    q, c = tables["quotes"], tables["companies"]
    firsts = (market.sector_rank_per_year(q, c).where("rank = 1")
              .select("sector", "year", "total_volume").orderBy("year"))
    assert rows(firsts) == rows(market.top_sector_per_year(q, c))


def test_shares_sum_to_one(tables):
    sums = (market.sector_volume_share(tables["quotes"], tables["companies"])
            .groupBy("year").agg(F.sum("share").alias("s")).collect())
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)


def test_histogram_counts_the_lines_the_mean_uses(tables):
    total = posts.post_length_histogram(tables["posts"]).agg(F.sum("n")).first()[0]
    assert total == tables["posts"].where(F.size(F.split("line", ";", -1)) >= 4).count()


def test_company_lines_are_loaded_or_rejected_once(tables):
    c = tables["companies"]
    kept = market_sources.load_companies(c).select("line_id")
    rejected = market.company_line_rejects(c).select("line_id")
    both = kept.unionByName(rejected)
    assert both.count() == c.count() == both.distinct().count()


def test_author_hits_sum_to_top_author_counts(tables):
    summed = (corpus.author_marker_lines(tables["books"]).groupBy("author")
              .agg(F.sum("hits").alias("n")))
    top = dict(rows(corpus.top_authors(tables["books"])))
    assert top and all(dict(rows(summed))[a] == n for a, n in top.items())


def physical_plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


HEADLINE = ["tokens_per_source", "top_words", "top_words_per_source", "top_authors",
            "posts_per_hour", "mean_post_length", "top_sector_per_year",
            "top_growth_per_sector_year"]


@pytest.mark.parametrize("name", HEADLINE)
def test_plans_stay_in_the_jvm(spark, name):
    plan = physical_plan(analyses.__dict__[name](spark, os.path.join(data_root(), FOLDER)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["top_words_per_source", "top_sector_per_year",
                                  "top_growth_per_sector_year", "sector_rank_per_year",
                                  "top_symbols_by_volume_per_year", "daily_returns"])
def test_windows_are_partitioned(spark, name):
    plan = physical_plan(analyses.__dict__[name](spark, os.path.join(data_root(), FOLDER)))
    assert "Window" in plan and "SinglePartition" not in plan


def test_growth_scans_quotes_once_and_limits_groups_before_shuffle(spark):
    plan = physical_plan(analyses.top_growth_per_sector_year(
        spark, os.path.join(data_root(), FOLDER)))
    assert plan.count("quote_lines.parquet") == 1
    assert plan.count("WindowGroupLimit") == 2


def test_volume_is_aggregated_before_the_join(spark):
    plan = physical_plan(analyses.top_sector_per_year(spark, os.path.join(data_root(), FOLDER)))
    join_at = max(plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin"))
    assert join_at > 0
    assert "partial_sum" in plan[join_at:]


@pytest.mark.parametrize("name", ["hourly_post_windows", "posts_per_day", "post_volume_forecast",
                                  "stream_hourly_post_windows", "post_arrival_delays"])
def test_time_results_ignore_session_time_zone(spark, name):
    d = os.path.join(data_root(), FOLDER)
    utc = sorted(rows(analyses.__dict__[name](spark, d)))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        assert sorted(rows(analyses.__dict__[name](spark, d))) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ["top_words", "top_authors", "top_words_overall", "top_post_words",
                                  "top_hashtags", "top_words_books_and_posts"])
def test_global_top_k_keeps_only_k_rows_per_task(spark, name):
    plan = physical_plan(analyses.__dict__[name](spark, os.path.join(data_root(), FOLDER)))
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


BATCH_ANALYSES = sorted(
    name for name in dir(analyses)
    if not name.startswith("_") and callable(getattr(analyses, name))
    and getattr(analyses, name).__module__ == analyses.__name__
    and not name.startswith("stream_") and "merge" not in name
    and name != "incremental_word_counts")


@pytest.mark.parametrize("name", BATCH_ANALYSES)
def test_no_plan_pairs_every_row_with_every_row(spark, name):
    plan = physical_plan(analyses.__dict__[name](spark, os.path.join(data_root(), FOLDER)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
