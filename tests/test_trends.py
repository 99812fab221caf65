"""Distinctive words, trending hashtags, market comparisons and topics, worked out by hand."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from quillstat import analyses
from quillstat.plans import corpus, learning, market, posts
from quillstat.sources.tables import BOOK_LINES, COMPANY_LINES, POST_LINES, QUOTE_LINES
from tests.lines import line_table

DAY_MS = 86_400_000


def test_distinctive_words_leave_out_common_ones(spark):
    books = line_table(spark, BOOK_LINES, {
        "a/one.txt": ["licence licence whales whales", "Whales harbour"],
        "a/two.txt": ["licence harbour"], "b/two.txt": ["harbour"], "a/three.txt": ["licence short"]})
    rows = [tuple(r) for r in corpus.distinctive_words(books).orderBy("source", "rank").collect()]
    assert rows == [("one.txt", 1, "whales", 3, 1, round(3 * math.log(3), 6)),
                    ("one.txt", 2, "harbour", 1, 2, round(math.log(1.5), 6)),
                    ("two.txt", 1, "harbour", 2, 2, round(2 * math.log(1.5), 6))]


def test_trending_hashtags_tell_missing_days_from_quiet_ones(spark):
    def day(d, *texts):
        return [f"{d * DAY_MS + i};{i};{t};web" for i, t in enumerate(texts)]

    lines = (day(10, "#A #a", "#b") + day(12, "nothing") + day(13, "#A #a #a #b #new")
             + day(20, "#a #b") + day(40, "#a") + ["99999999999999999;1;#late;x", f"{20 * DAY_MS};1", ";2;#c;x"])
    rows = [tuple(r) for r in posts.trending_hashtags(
        line_table(spark, POST_LINES, {"f": lines})).orderBy("day", "rank").collect()]

    def date(d):
        return datetime.date(1970, 1, 1) + datetime.timedelta(d)
    # Day 10 has no day before it. Before day 13 lie days 10 and 12, before day 20 only day 13.
    assert rows == [(date(13), 1, "a", 3, 1.0, 2.0), (date(13), 2, "new", 1, 0.0, 1.0),
                    (date(13), 3, "b", 1, 0.5, 0.5)]


def test_trending_hashtags_cut_ties_by_name(spark):
    tags = [f"#t{i:02}" for i in range(12)]
    random.Random(1).shuffle(tags)
    lines = ["0;1;hello;x", f"{DAY_MS};2;{' '.join(tags)};x"]
    rows = posts.trending_hashtags(line_table(spark, POST_LINES, {"f": lines})).orderBy("rank").collect()
    assert [(r["rank"], r.hashtag) for r in rows] == [(i + 1, f"t{i:02}") for i in range(10)]


def quotes(spark, prices):
    lines = [f"X,{symbol},{date},1,1,1,1,5,{price}" for symbol, date, price in prices]
    return line_table(spark, QUOTE_LINES, {"q.csv": lines})


def series(symbol, *prices):
    return [(symbol, f"2001-01-{i + 1:02}", p) for i, p in enumerate(prices)]


def test_beta_of_stocks_that_follow_the_market(spark):
    # The market's returns are 0.3 and -0.15: one stock moves twice as much as the other.
    found = {r.symbol: r for r in market.market_beta(quotes(
        spark, series("CALM", 100, 120, 108) + series("WILD", 100, 140, 112) + series("ONCE", 5, 5))).collect()}
    # ONCE stands still on the first day only, so the market's first return is 0.2.
    assert set(found) == {"CALM", "WILD"}
    assert found["CALM"].beta == pytest.approx(0.3 / 0.35)
    assert found["WILD"].beta == pytest.approx(0.6 / 0.35)
    assert found["WILD"].correlation == pytest.approx(1.0)
    assert found["WILD"].n_days == 2


def test_beta_is_null_without_movement(spark):
    same = {r.symbol: tuple(r)[1:] for r in market.market_beta(quotes(
        spark, series("UP", 100, 110, 121, 133.1) + series("TOO", 3, 3.3, 3.63, 3.993))).collect()}
    assert same == {"UP": (3, None, None), "TOO": (3, None, None)}
    flat = {r.symbol: r for r in market.market_beta(quotes(
        spark, series("FLAT", 7, 7, 7) + series("MOVES", 100, 110, 100))).collect()}
    assert flat["FLAT"].beta == pytest.approx(0) and flat["FLAT"].correlation is None
    assert flat["MOVES"].beta == pytest.approx(2)


def test_winners_in_their_next_year(spark):
    def grown(symbol, year, pct):
        return [(symbol, f"{year}-01-02", 100), (symbol, f"{year}-12-30", 100 + pct)]

    given = (grown("AA", 1999, 50) + grown("BB", 1999, 50) + grown("BB", 2000, 10) + grown("AA", 2000, -20)
             + grown("NEW", 2000, 5) + grown("NEW", 2001, 1) + grown("AA", "99", 900) + grown("CC", 1999, 3))
    companies = line_table(spark, COMPANY_LINES, {"c.tsv": [
        f"{s}\tname\t1990\t{sector}" for s, sector in
        [("AA", "Tech"), ("BB", "Tech"), ("NEW", "Tech"), ("CC", "Food")]]})
    rows = sorted(map(tuple, market.sector_winner_next_year(quotes(spark, given), companies).collect()))
    assert rows == [("Food", "1999", "CC", 3, None, None), ("Tech", "1999", "AA", 50, -20, 5.0),
                    ("Tech", "2000", "BB", 10, None, 1.0), ("Tech", "2001", "NEW", 1, None, None)]


def test_topics_part_books_of_different_subjects(spark):
    draw = random.Random(2)
    subjects = [[f"{stem}{c}" for c in "abcdefghijkl"] for stem in ("sailing", "cooking")]
    books = {f"b/{s}-{i}.txt": ["*** START OF x", *[" ".join(draw.choices(subjects[s], k=30)) for _ in range(8)],
                                "*** END OF x"] for s in (0, 1) for i in range(6)}
    books["b/empty.txt"] = ["*** START OF x", "*** END OF x"]
    rows = learning.book_topics(line_table(spark, BOOK_LINES, books), k=2).collect()
    assert len(rows) == 12
    main = {r.file_path: r.topic for r in rows}
    assert len({main[f"b/0-{i}.txt"] for i in range(6)}) == len({main[f"b/1-{i}.txt"] for i in range(6)}) == 1
    assert main["b/0-0.txt"] != main["b/1-0.txt"]
    for r in rows:
        assert r.weight > 0.5 and len(r.topic_words) == 10
        assert all(w.startswith("sailing" if "/0-" in r.file_path else "cooking") for w in r.topic_words)
    assert learning.book_topics(line_table(spark, BOOK_LINES, {"a": ["no body"]})).count() == 0


def test_stream_and_batch_top_sectors_have_the_same_columns(spark, data_dir="sf0.001"):
    import os

    from tests.conftest import data_root
    folder = os.path.join(data_root(), data_dir)
    batch = analyses.top_sector_per_year(spark, folder)
    stream = analyses.stream_top_sector_per_year(spark, folder)
    assert stream.columns == batch.columns == ["sector", "year", "total_volume"]
    assert [tuple(r) for r in stream.collect()] == [tuple(r) for r in batch.collect()]


def test_stream_and_batch_windows_agree_on_times_out_of_range(spark, tmp_path):
    lines = line_table(spark, POST_LINES, {"f": [
        "9223372036854775807;1;x;y", "9223372036854775;2;x;y", "0;3;x;y", "0;3;x;y", "92233720368547758080;4;x;y"]})
    lines.write.parquet(str(tmp_path / "post_lines.parquet"))
    batch, stream = (sorted((str(r.window_start), r.n) for r in query(spark, str(tmp_path)).select(
        F.col("window_start").cast("string").alias("window_start"), "n").collect())
        for query in (analyses.hourly_post_windows, analyses.stream_hourly_post_windows))
    assert batch == stream and len(batch) == 2
