"""Exact rules of the per-file book analyses and the fetch log, on made-up lines."""

from __future__ import annotations

import datetime
from quillstat.sources.corpus import corpus_from_fetches

T = datetime.datetime


def fetches(spark, rows):
    return spark.createDataFrame(rows, "fetch_id BIGINT, url STRING, status INT, "
                                       "fetched_at TIMESTAMP_NTZ, body STRING")


def test_corpus_from_fetches_lines(spark):
    # Made-up fetched bodies.
    log = fetches(spark, [
        (1, "https://h/cache/pg1.txt", 200, T(2025, 1, 1), "old\n"),
        (2, "https://h/mirror/pg1.txt", 404, T(2025, 1, 2), "\ufeffnew\r\nsecond\r\n\r\n"),
        (3, "https://h/pg2.txt?x=1", 200, T(2025, 1, 1), "a\n\nb"),
        (4, "https://h/pg3.txt", 200, T(2025, 1, 1), ""),
        (5, "https://h/pg4.txt", None, T(2025, 1, 1), None),
        (6, "https://h/pg5.txt", 200, T(2025, 1, 1), "\n"),
    ])
    got = sorted(tuple(r) for r in corpus_from_fetches(log).collect())
    assert got == [("pg1.txt", 1, "new"), ("pg1.txt", 2, "second"), ("pg1.txt", 3, ""),
                   ("pg2.txt?x=1", 1, "a"), ("pg2.txt?x=1", 2, ""), ("pg2.txt?x=1", 3, "b"),
                   ("pg5.txt", 1, "")]


BOOKS = {
    # Made-up book files.
    "in/a.txt": ["\ufeffTitle: First\r", "Author: Ann \r", "Author:\r", "Language: English\r",
                 "*** START OF THE BOOK\r", "one two", "Title: Not a header", "three",
                 "*** END OF THE BOOK", "licence words here"],
    "in/b.txt": ["Author: Bo", "*** END OF nothing", "*** START OF it", "x y z"],
    "in/c.txt": ["<html>", "Title: error page", "</html>"],
    "in/d.txt": ["*** START OF empty", "*** END OF empty"],
}
