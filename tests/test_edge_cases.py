"""Hand-made inputs for the exact rules of the corpus, post and market analyses."""

from __future__ import annotations

import pytest

from quillstat.plans import corpus, market, posts
from quillstat.sources.market import require_rows
from tests.lines import line_table

BOM = "\ufeff"

# All books, posts, quotes and company lists below are made up for the tests.
BOOKS = {
    # Written as a CRLF file with a byte-order mark.
    "in/a.txt": [BOM + "Harbour harbour HARBOUR lights\r", "Author: Ada Quill\r",
                 "Señora d'Alembert kept under_score expo2031 seven\r"],
    "in/b.txt": ["Author: Ada Quill", "Author: Dr Ada Quill", "The Author: Ben",
                 "Author: Cy Author: Di", "author: Eve", "Author:", "harbour lights lights"],
    "in/c.txt": ["--- !!!"],
}


@pytest.fixture(scope="module")
def books(spark):
    return line_table(spark, "book_lines", BOOKS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_tokens_per_source(books):
    assert rows(corpus.tokens_per_source(books)) == [("a.txt", 14), ("b.txt", 20)]


def test_top_words_tie_at_cut(books):
    assert rows(corpus.top_words(books, k=4)) == [
        ("b.txt", "author", 7), ("a.txt", "harbour", 3), ("b.txt", "lights", 2),
        ("a.txt", "alembert", 1)]


def test_top_words_per_source_exactly_k(books):
    assert rows(corpus.top_words_per_source(books)) == [
        ("a.txt", 1, "harbour", 3), ("a.txt", 2, "alembert", 1), ("a.txt", 3, "author", 1),
        ("b.txt", 1, "author", 7), ("b.txt", 2, "lights", 2), ("b.txt", 3, "harbour", 1)]


def test_top_authors_marker_rules(books):
    assert rows(corpus.top_authors(books)) == [
        ("Ada Quill", 2), ("Cy Author: Di", 2), ("", 1), ("Author: Ben", 1),
        ("Dr Ada Quill", 1)]


def test_same_base_name_in_two_folders_is_one_source(spark):
    lines = line_table(spark, "book_lines", {"x/same.txt": ["alpha beta"],
                                             "y/same.txt": ["gamma"]})
    assert rows(corpus.tokens_per_source(lines)) == [("same.txt", 3)]


def test_length_measured_before_lower_casing(spark):
    # 'İstanb' has six code points; lower-cased it has seven.
    lines = line_table(spark, "book_lines", {"t.txt": ["İstanb İstan"]})
    got = rows(corpus.long_word_counts(lines))
    assert got == [("t.txt", "i̇stanb", 1)]


def test_greek_final_sigma_and_apostrophes(spark):
    lines = line_table(spark, "book_lines", {"g.txt": ["ΟΔΥΣΣΕΥΣ l'homme’s"]})
    words = sorted(r.word for r in corpus.word_counts_per_source(lines).collect())
    assert words == ["homme", "l", "s", "οδυσσευς"]


def test_tokenize_positions_and_law(books):
    toks = corpus.tokenize_corpus(books)
    first = toks.where("line_id = 0").orderBy("position").collect()
    assert [(r.position, r.word) for r in first] == [
        (1, "Harbour"), (2, "harbour"), (3, "HARBOUR"), (4, "lights")]
    per_source = {r.source: r["count"] for r in toks.groupBy("source").count().collect()}
    assert per_source == {r.source: r.n_tokens
                          for r in corpus.tokens_per_source(books).collect()}


def test_author_name_groups(spark):
    lines = line_table(spark, "book_lines", {"a.txt": [
        "Author: Ada Quill", "Author: ADA  QUILL ", "Author: Dr Ada Quill", "Author: Bo",
        "Author:"]})
    got = sorted(rows(corpus.author_name_groups(lines)))
    assert got == [("ADA  QUILL ", "ada quill", 3), ("Ada Quill", "ada quill", 3),
                   ("Bo", "bo", 1), ("Dr Ada Quill", "ada quill", 3)]


# Made-up post dump: a header, hour boundaries, a cut text, a negative time.
POSTS = {
    "p/stream-1.txt": ["epoch_ms;id;text;client", "0;1;hello;web", "3599999;2;a😀;web",
                       "3600000;3;x &amp; y;web", "90000000;4;cut", "short;web", "-5;5;neg;web",
                       "86399999;6;;"],
}


def test_posts_per_hour_and_mean(spark):
    lines = line_table(spark, "post_lines", POSTS)
    assert rows(posts.posts_per_hour(lines)) == [(0, 2), (1, 2), (23, 1)]
    assert rows(posts.mean_post_length(lines)) == [(3.3333333333333335,)]


def test_posts_per_hour_ignores_session_time_zone(spark):
    lines = line_table(spark, "post_lines", POSTS)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows(posts.posts_per_hour(lines)) == [(0, 2), (1, 2), (23, 1)]
        assert [str(r.window_start) for r in
                posts.hourly_post_windows(lines).orderBy("window_start").collect()][0] == \
            "1970-01-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_mean_of_empty_input_gives_no_row(spark):
    lines = line_table(spark, "post_lines", {"p.txt": ["only;three;fields"]})
    assert rows(posts.mean_post_length(lines)) == []


def test_digits_with_trailing_cr_are_not_a_time(spark):
    lines = line_table(spark, "post_lines", {"p.txt": ["5\r;1;x;y", "1234567890123456789012;1;x;y"]})
    assert rows(posts.posts_per_hour(lines)) == []


# Made-up price file: a sum above 2^31, a repeated date, bad volumes and prices.
QUOTES = {
    "NASDAQ/q.csv": [
        "exchange,stock_symbol,date,open,high,low,close,volume,adj_close",
        "X,AAA,2001-12-28,0,0,0,0,2000000000,12",
        "X,AAA,2001-01-02,0,0,0,0,2000000000,10",
        "X,BBB,2001-01-02,0,0,0,0,100,100",
        "X,BBB,2001-12-28,0,0,0,0,100,120.9",
        "X,CCC,2001-01-02,0,0,0,0,5,100",
        "X,CCC,2001-12-28,0,0,0,0,1.5,94.1",
        "X,CCC,2001-12-31,0,0,0,0,5,nan",
        "X,DDD,2002-01-02,0,0,0,0,30,0",
        "X,DDD,2002-06-03,0,0,0,0,30,7",
        "X,BBB,2002-03-01,0,0,0,0,50,4",
        "X,BBB,2002-03-01,0,0,0,0,50,8",
        "X,EEE,2002-03-01,0,0,0,0,999,1",
        "X,ZZZ,2002-03-01,0,0,0,0,999,1",
        "X,AAA,2003-03-03,0,0,0,0,70",
        "X,AAA,2004",
    ]
}
COMPANIES = {
    "companies/list.tsv": [
        "Symbol\tName\tListed\tSector", "AAA\tAlpha\t1990\tTech", "BBB\tBeta\t1991\tTech",
        "CCC\tGamma\tn/a\tn/a", "DDD\tDelta\t1992\tEnergy", "DDD\tDelta\t1992\tEnergy",
        "EEE\tSymbolic Inc\t1993\tRetail", "ZZZ\tToo short",
    ]
}


@pytest.fixture(scope="module")
def market_lines(spark):
    return line_table(spark, "quote_lines", QUOTES), line_table(spark, "company_lines", COMPANIES)


def test_top_sector_per_year(market_lines):
    quotes, companies = market_lines
    assert rows(market.top_sector_per_year(quotes, companies)) == [
        ("Tech", "2001", 4000000200), ("Energy", "2002", 120), ("Tech", "2003", 70)]


def test_top_growth_per_sector_year(market_lines):
    quotes, companies = market_lines
    assert rows(market.top_growth_per_sector_year(quotes, companies)) == [
        ("Energy", "2002", "DDD", 0), ("Tech", "2001", "AAA", 20), ("Tech", "2002", "BBB", 0),
        ("n/a", "2001", "CCC", -5)]


def test_growth_order_of_operations(spark):
    quotes = line_table(spark, "quote_lines", {"q.csv": [
        "X,S,2001-01-02,0,0,0,0,1,1", "X,S,2001-12-31,0,0,0,0,1,1.15"]})
    companies = line_table(spark, "company_lines", {"c.tsv": ["S\tS\t1\tTech"]})
    # In doubles (1.15 - 1) * 100 / 1 is just under 15.
    assert rows(market.symbol_year_growth(quotes, companies)) == [("S", "2001", "Tech", 14)]


def test_symbol_in_two_sectors(spark):
    quotes = line_table(spark, "quote_lines", {"q.csv": ["X,S,2001-01-02,0,0,0,0,10,1",
                                                         "X,S,2001-06-01,0,0,0,0,10,2"]})
    companies = line_table(spark, "company_lines", {"c.tsv": ["S\tS\t1\tTech",
                                                              "S\tS\t1\tEnergy"]})
    volume = sorted(rows(market.sector_year_volume(quotes, companies)))
    assert volume == [("2001", "Energy", 20, 2), ("2001", "Tech", 20, 2)]
    assert rows(market.top_growth_per_sector_year(quotes, companies)) == [
        ("Energy", "2001", "S", 100)]


def test_quote_reject_reasons(market_lines):
    quotes, _ = market_lines
    got = {r.line_id: r.reason for r in market.quote_line_rejects(quotes).collect()}
    assert got == {0: "header", 6: "bad_volume", 7: "bad_price", 14: "no_price", 15: "short"}


def test_require_rows_raises_on_empty(spark):
    empty = line_table(spark, "quote_lines", {})
    with pytest.raises(ValueError, match="quotes"):
        require_rows(empty, "quotes")
    with pytest.raises(ValueError, match="quotes"):
        market.input_presence_check(empty, line_table(spark, "company_lines", COMPANIES))


def test_word_pairs_are_adjacent_long_words(spark):
    lines = line_table(spark, "book_lines", {"t.txt": [
        "Harbour lights shining", "harbour LIGHTS", "harbour of lights", "single"]})
    got = sorted(rows(corpus.word_pair_counts(lines)))
    assert got == [("t.txt", "harbour", "lights", 2), ("t.txt", "lights", "shining", 1)]
