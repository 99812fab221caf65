"""Graph and model analyses, checked by brute force, held-out accuracy or planted copies."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quillstat import analyses
from quillstat.operators import naive_bayes
from quillstat.plans import learning, similarity
from quillstat.plans.corpus import marker_lines
from tests.conftest import data_root
from tests.lines import line_table


def brute_force_components(pairs):
    """Components of (file, author) memberships by repeated merging, smallest author wins."""
    group = {}
    for _, author in pairs:
        group.setdefault(author, {author})
    by_file = {}
    for f, a in pairs:
        by_file.setdefault(f, set()).add(a)
    for members in by_file.values():
        merged = set().union(*(group[a] for a in members))
        for a in merged:
            group[a] = merged
    return {a: (min(g), len(g)) for a, g in group.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coauthor_components_match_brute_force(spark, folder):
    books = analyses._books(spark, os.path.join(data_root(), folder))
    pairs = [(r.file_path, r.author) for r in marker_lines(books)
             .where(F.col("author") != "").select("file_path", "author").distinct().collect()]
    got = {r.author: (r.component, r.component_size)
           for r in similarity.coauthor_components(books).collect()}
    assert got == brute_force_components(pairs)


def test_coauthor_chains_across_files(spark):
    # Made-up author lines: A-B share f1, B-C share f2, D is alone.
    lines = line_table(spark, "book_lines", {
        "f1.txt": ["Author: A", "Author: B"], "f2.txt": ["Author: C", "Author: B"],
        "f3.txt": ["Author: D", "Author:"]})
    got = sorted(tuple(r) for r in similarity.coauthor_components(lines).collect())
    assert got == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]


def test_near_duplicates_find_truncated_and_reencoded_copies(spark):
    body = [f"line {i} of the harbour story with words w{i} x{i % 7} y{i % 5}" for i in range(60)]
    other = [f"completely different text number {i} about mountains m{i}" for i in range(60)]
    lines = line_table(spark, "book_lines", {
        "in/a.txt": body,
        "mirror/a.txt": [line + "\r" for line in body],   # CRLF copy
        "cut/a.txt": body[:20],                          # mirror cut to a third
        "in/b.txt": other})
    got = {r.file_path: r.group_path for r in similarity.near_duplicate_books(lines).collect()}
    assert got == {"in/a.txt": "cut/a.txt", "mirror/a.txt": "cut/a.txt", "cut/a.txt": "cut/a.txt"}


def test_language_detector_held_out_accuracy(spark):
    books = analyses._books(spark, os.path.join(data_root(), "sf0.1"))
    labels = learning.stated_languages(books)
    held_out = F.pmod(F.xxhash64("file_path"), F.lit(4)) == 0
    body = learning.body_lines(books).withColumnRenamed("file_path", "doc")
    terms = learning._term_counts(body, "line")
    train_labels = labels.where(~held_out).select(F.col("file_path").alias("doc"),
                                                  F.col("language").alias("label"))
    test_docs = labels.where(held_out).select(F.col("file_path").alias("doc"), "language")
    model = naive_bayes.train(terms, train_labels)
    predicted = naive_bayes.predict(model, terms, test_docs).join(test_docs, "doc")
    rows = predicted.collect()
    assert len(rows) >= 5
    accuracy = sum(r.label == r.language for r in rows) / len(rows)
    assert accuracy >= 0.95


def test_language_detector_covers_files_with_a_body(spark):
    books = analyses._books(spark, os.path.join(data_root(), "sf0.1"))
    got = learning.book_language_detector(books)
    seen = {r.language for r in learning.stated_languages(books).collect()}
    rows = got.collect()
    assert rows and {r.language for r in rows} <= seen
    assert len({r.file_path for r in rows}) == len(rows)


def test_sector_suggestion_uses_name_words(spark):
    # Made-up company list: 'Petroleum' and 'Bank' names carry their sectors.
    lines = line_table(spark, "company_lines", {"c.tsv": [
        "AAA\tAlpha Petroleum\t1\tEnergy", "BBB\tBeta Petroleum Corp\t1\tEnergy",
        "CCC\tGamma Bank\t1\tFinance", "DDD\tDelta Bank Holdings\t1\tFinance",
        "EEE\tEpsilon Petroleum\tn/a\tn/a", "FFF\tZeta Bank\tn/a\tn/a"]})
    got = {r.symbol: r.suggested_sector
           for r in learning.sector_from_name_classifier(lines).collect()}
    assert got == {"EEE": "Energy", "FFF": "Finance"}


def test_forecast_is_mean_of_days_with_posts(spark):
    hour = 3_600_000
    day = 24 * hour
    # Made-up posts: hour 5 has 7 posts a day for a week, hour 6 one post on the last day.
    lines = [f"{d * day + 5 * hour + i};{d}{i};t;c" for d in range(10, 17) for i in range(7)]
    lines.append(f"{16 * day + 6 * hour};99;t;c")
    posts = line_table(spark, "post_lines", {"p.txt": lines})
    rows = {r.hour: r for r in learning.post_volume_forecast(posts).collect()}
    assert len(rows) == 24
    assert rows[5].forecast_n == 7.0 and abs(rows[6].forecast_n - 1 / 7) < 1e-12
    assert str(rows[0].window_start) == "1970-01-18 00:00:00"


def test_clusters_cover_every_listed_symbol(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    got = analyses.stock_return_clusters(spark, data_dir).collect()
    growth = analyses.symbol_year_growth(spark, data_dir).select("symbol").distinct().count()
    assert len(got) == growth and all(0 <= r.cluster < 4 for r in got)


def test_clusters_separate_opposite_movers(spark):
    # Made-up price files: group U rises in odd years and falls in even
    # years, group D does the opposite, each symbol with its own amplitude.
    quotes, companies = [], []
    for group, sign in (("U", 1), ("D", -1)):
        for i in range(4):
            symbol = f"{group}{i}"
            companies.append(f"{symbol}\t{symbol} Corp\t2000\tTech")
            for year in range(2001, 2009):
                up = (year % 2 == 1) == (sign == 1)
                end = 100 * (1.5 + 0.1 * i) if up else 100 * (0.5 - 0.05 * i)
                quotes.append(f"X,{symbol},{year}-01-02,0,0,0,0,10,100")
                quotes.append(f"X,{symbol},{year}-12-28,0,0,0,0,10,{end:.2f}")
    got = learning.stock_return_clusters(line_table(spark, "quote_lines", {"q.csv": quotes}),
                                         line_table(spark, "company_lines", {"c.tsv": companies}),
                                         k=2).collect()
    clusters = {r.symbol: r.cluster for r in got}
    assert len(clusters) == 8
    assert len({clusters[f"U{i}"] for i in range(4)}) == 1
    assert len({clusters[f"D{i}"] for i in range(4)}) == 1
    assert clusters["U0"] != clusters["D0"]


def test_near_duplicates_see_through_accent_encodings(spark):
    import unicodedata
    body = [f"línea {i} de la historia del puerto con palabras ñandú{i} canción{i % 3}"
            for i in range(40)]
    # Made-up copies: the same text in decomposed (NFD) form with CRLF endings.
    nfd = [unicodedata.normalize("NFD", line) + "\r" for line in body]
    other = [f"texto distinto número {i} sobre montañas m{i}" for i in range(40)]
    lines = line_table(spark, "book_lines", {"in/a.txt": body, "nfd/a.txt": nfd,
                                             "in/b.txt": other})
    got = {r.file_path: r.group_path for r in similarity.near_duplicate_books(lines).collect()}
    assert got == {"in/a.txt": "in/a.txt", "nfd/a.txt": "in/a.txt"}


def test_accent_folding(spark):
    import unicodedata
    from quillstat.functions.text import fold_accents
    words = ["canción", "Ὀδυσσεύς", "Straße", "naïve"]
    df = spark.createDataFrame([(w, unicodedata.normalize("NFD", w)) for w in words],
                               "nfc STRING, nfd STRING")
    got = df.select(fold_accents("nfc").alias("a"), fold_accents("nfd").alias("b")).collect()
    assert [r.a for r in got] == [r.b for r in got] == ["cancion", "Οδυσσευς", "Straße", "naive"]
