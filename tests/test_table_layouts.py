"""Tables stored as folders of part files, and folders that must not be overwritten."""

from __future__ import annotations

import os
import uuid

import pytest

from quillstat import analyses, cli
from quillstat.plans import posts
from quillstat.sources import sinks
from quillstat.sources.corpus import read_text_corpus
from quillstat.sources.market import load_quotes
from tests.conftest import data_root
from tests.lines import line_table

SMALL = "sf0.001"
STREAMS = {
    "stream_posts_per_hour": "posts_per_hour", "stream_mean_post_length": "mean_post_length",
    "stream_hourly_post_windows": "hourly_post_windows", "stream_quote_ingest": "load_quotes",
    "stream_book_word_counts": "long_word_counts", "stream_sector_year_volume": "sector_year_volume",
}


@pytest.fixture(scope="module")
def split_tables(spark, scratch_dir):
    """The small data folder again, with every table as a folder of three part files."""
    folder = os.path.join(scratch_dir, uuid.uuid4().hex)
    for table in ("book_lines", "post_lines", "quote_lines", "company_lines"):
        rows = spark.read.parquet(os.path.join(data_root(), SMALL, f"{table}.parquet"))
        rows.repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_streams_read_tables_of_several_files(spark, split_tables, name):
    def rows(df):
        return sorted(map(repr, df.select(sorted(df.columns)).collect()))

    got = rows(getattr(analyses, name)(spark, split_tables))
    assert got and got == rows(getattr(analyses, STREAMS[name])(spark, split_tables))


@pytest.mark.parametrize("name", ["stream_dedup_posts", "stream_top_sector_per_year"])
def test_other_streams_read_tables_of_several_files(spark, split_tables, name):
    whole = getattr(analyses, name)(spark, os.path.join(data_root(), SMALL)).count()
    assert whole and getattr(analyses, name)(spark, split_tables).count() == whole


def test_reports_never_replace_an_input(spark, split_tables):
    for out in ("company_lines.parquet", "quote_lines.parquet", "."):
        for path in (f"{split_tables}/{out}", f"file://{split_tables}/{out}",
                     os.path.relpath(f"{split_tables}/{out}")):
            with pytest.raises(ValueError, match="holds input"):
                cli.run(spark, "top_sector_per_year", split_tables, path)
    assert spark.read.parquet(f"{split_tables}/company_lines.parquet").count() > 0


def test_rankings_of_sectors_refuse_empty_inputs(spark, split_tables, scratch_dir):
    folder = os.path.join(scratch_dir, uuid.uuid4().hex)
    for table in ("quote_lines", "company_lines"):
        spark.read.parquet(f"{split_tables}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    for name in ("top_sector_per_year", "top_growth_per_sector_year"):
        with pytest.raises(ValueError, match="no lines"):
            getattr(analyses, name)(spark, folder)


def test_prices_are_decimal_numbers(spark):
    # Made-up price fields, some of them numbers in other notations.
    fields = {"12.5": 12.5, "1e3": 1000.0, "-3.5": -3.5, "12.5d": None, "12.5f": None, "0x1p3": None}
    lines = [f"X,S{i},2001-01-02,0,0,0,0,10,{text}" for i, text in enumerate(fields)]
    quotes = load_quotes(line_table(spark, "quote_lines", {"q.csv": lines}))
    prices = {r["symbol"]: r["adj_close"] for r in quotes.collect()}
    assert [prices[f"S{i}"] for i in range(len(fields))] == list(fields.values())


def test_times_far_ahead_have_a_window(spark):
    rows = posts.hourly_post_windows(line_table(spark, "post_lines", {"p.txt": ["14701836204980;1;t;c"]}))
    assert str(rows.first()["window_start"]).startswith("2435-")


def test_saved_sources_keep_their_names(spark, scratch_dir):
    folder = os.path.join(scratch_dir, uuid.uuid4().hex)
    made = [("pg1.txt", 1, "one"), ("pg1.txt", 2, "two"), ("get?id=7&x=a b", 1, "three")]
    corpus = spark.createDataFrame(made, "source string, line_no int, line string")
    sinks.write_corpus_files(corpus, folder)
    again = spark.createDataFrame([("pg1.txt", 1, "new")], corpus.schema)
    sinks.write_corpus_files(again, folder)
    got = sorted(map(tuple, read_text_corpus(spark, folder).collect()))
    assert got == [("get?id=7&x=a b", "three"), ("pg1.txt", "new")]


