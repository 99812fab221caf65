"""Exact rules of the smaller post and market analyses, on made-up lines."""

from __future__ import annotations

from quillstat.plans import market, posts
from tests.lines import line_table

# Made-up post dump lines.
POSTS = {"p/stream-2016-08-03T01.txt": [
    "timestamp;id;text;source",
    "3600000;11;Go #Rio #rio ##Ολυμπία;<a href=\"x\">App One</a>",
    "3600000;11;Go #Rio #rio ##Ολυμπία;<a href=\"x\">App One</a>",
    "7200000;11;edited text;<a href=\"x\">App One</a>",
    "7200000;12;x &amp; y;<a>broken link",
    "7200000;13;no client",
    "bad;14;text #tag;<a>App Two</a>",
    "7200000;1.5;decimal id;<a>App Two</a>",
]}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_client_groups(spark):
    lines = line_table(spark, "post_lines", POSTS)
    got = {r.client: r.n for r in posts.posts_by_client(lines).collect()}
    # Four-field lines: the header (no '>' link), three App One, the broken link, two App Two.
    assert got == {None: 2, "App One": 3, "App Two": 2}


def test_duplicate_and_distinct_posts(spark):
    lines = line_table(spark, "post_lines", POSTS)
    assert rows(posts.duplicate_posts(lines)) == [("11", 3, 2)]
    assert rows(posts.distinct_posts(lines)) == [(6, 4)]


def test_hashtags_fold_case_and_need_a_word(spark):
    lines = line_table(spark, "post_lines", POSTS)
    got = dict(rows(posts.top_hashtags(lines)))
    assert got == {"rio": 4, "ολυμπία": 2, "tag": 1}


QUOTES = {"NASDAQ/q.csv": [
    "X,AAA,2001-01-02,0,0,0,0,10,0",
    "X,AAA,2001-01-03,0,0,0,0,10,5",
    "X,AAA,2001-01-03,0,0,0,0,10,6",
    "X,AAA,2002-01-02,0,0,0,0,10,9",
    "X,AAA,2002-01-02,0,0,0,0,10,9",
    "X,aaa,2002-01-02,0,0,0,0,10,9",
    "X,BBB,2001-01-02,0,0,0,0,10,inf",
]}
COMPANIES = {"c.tsv": ["AAA\tA\t1\tTech", "AAA\tA\t1\tTech ", "CCC\tC\t1\tn/a", "CCC\tC2\t1\tn/a"]}


def test_daily_returns_and_conflicts(spark):
    q = line_table(spark, "quote_lines", QUOTES)
    got = rows(market.daily_returns(q).where("symbol = 'AAA'"))
    assert got == [("AAA", "2001-01-02", 0.0, None, None),
                   ("AAA", "2001-01-03", 6.0, "2001-01-02", None),
                   ("AAA", "2002-01-02", 9.0, "2001-01-03", 0.5)]
    assert rows(market.conflicting_quotes(q)) == [("AAA", "2001-01-03", 2, 5.0, 6.0)]


def test_listing_reconciliation(spark):
    q = line_table(spark, "quote_lines", QUOTES)
    c = line_table(spark, "company_lines", COMPANIES, first_id=100)
    assert rows(market.unlisted_symbols(q, c)) == [("BBB", 1), ("aaa", 1)]
    assert rows(market.companies_without_quotes(q, c)) == [("CCC", 2)]
    assert rows(market.multi_sector_symbols(c)) == [("AAA", 2, ["Tech", "Tech "])]
    assert rows(market.company_master(c)) == [("AAA", "Tech", "A", 2), ("CCC", "n/a", "C", 2)]


def test_monthly_bars_take_the_ends_of_the_month(spark):
    lines = line_table(spark, "quote_lines", {"prices.csv": [
        "exchange,stock_symbol,date,open,high,low,close,volume,adj_close",
        "N,AA,2001-03-05,10,14,9,12,100,1",
        "N,AA,2001-03-05,11,13,8,12.5,100,1",     # the same day again
        "N,AA,2001-03-28,12,12,12,7,50,1",
        "N,AA,2001-03-30,x,99,1,99,50,1",         # no open: not used
        "N,AA,2001-04-02,5,6,4,5,1,1"]})
    got = sorted(tuple(r) for r in market.monthly_price_bars(lines).collect())
    assert got == [("AA", "2001-03", 11.0, 14.0, 8.0, 7.0, 250, 2),
                   ("AA", "2001-04", 5.0, 6.0, 4.0, 5.0, 1, 1)]
