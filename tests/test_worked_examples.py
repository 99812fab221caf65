"""Analyses against small inputs whose answers were worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from quillstat.plans import corpus, market, posts
from tests.lines import line_table


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def books(spark):
    return line_table(spark, "book_lines", {
        "a/one.txt": ["﻿Harbour lights, harbour\r", "don't"],
        "b/one.txt": ["LIGHTS"],
        "b/two.txt": ["harbour"]})


@pytest.fixture(scope="module")
def quotes(spark):
    return line_table(spark, "quote_lines", {"q.csv": [
        "exchange,stock_symbol,date,open,high,low,close,volume,adj_close",
        "N,AA,2001-01-02,1,1,1,1,10,5",
        "N,AA,2001-01-02,1,1,1,1,10,6",
        "N,AA,2001-12-30,1,1,1,1,+5,9",
        "N,AA,2001-12-31,1,1,1,1,2.5,x",
        "N,aa,2001-01-02,1,1,1,1,7",
        "N,BB,2002-01-02,1,1,1,1,40,4"]})


def test_word_source_frequency_merges_folders(books):
    assert rows(corpus.word_source_frequency(books), "word", "n_sources", "n") == [
        ("don", 1, 1), ("harbour", 2, 3), ("lights", 1, 2), ("t", 1, 1)]


def test_top_words_overall_ranks_long_words(books):
    got = [tuple(r) for r in corpus.top_words_overall(books).collect()]
    assert got == [("harbour", 3), ("lights", 2)]


def test_posts_per_day_counts_every_line_with_a_time(spark):
    lines = line_table(spark, "post_lines", {"p": [
        "0;1;first;web", "86399999;2;same day;web", "86400000", "-5;3;no time;web", "86400000;4;x;y"]})
    assert rows(posts.posts_per_day(lines), "day", "n") == [
        (date(1970, 1, 1), 2), (date(1970, 1, 2), 2)]


def test_symbol_year_volume_keeps_whole_volumes(quotes):
    assert rows(market.symbol_year_volume(quotes), "symbol", "year", "total_volume", "n_quotes") == [
        ("AA", "2001", 25, 3), ("BB", "2002", 40, 1), ("aa", "2001", 7, 1)]


def test_top_symbols_rank_within_their_year(quotes):
    got = [tuple(r) for r in market.top_symbols_by_volume_per_year(quotes)
           .select("year", "rank", "symbol", "total_volume").collect()]
    assert got == [("2001", 1, "AA", 25), ("2001", 2, "aa", 7), ("2002", 1, "BB", 40)]


def test_endpoints_take_the_highest_price_of_a_repeated_day(quotes):
    assert rows(market.symbol_year_endpoints(quotes), "symbol", "year", "first_date", "first_price",
                "last_date", "last_price") == [
        ("AA", "2001", "2001-01-02", 6.0, "2001-12-30", 9.0),
        ("BB", "2002", "2002-01-02", 4.0, "2002-01-02", 4.0)]
