"""Word index, corpus refresh and book library on small made-up books."""

from __future__ import annotations

import datetime
import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from quillstat.plans import corpus, upkeep, word_index
from quillstat.session import new_work_dir
from quillstat.sources.tables import BOOK_LINES, PAGE_FETCHES, SCHEMAS
from tests.lines import line_table

BOOKS = {
    "a/one.txt": ["﻿The cat, the CAT\r", "", "no cats\r", "cat"],
    "b/one.txt": ["The cat"],
    "a/two.txt": ["Straße_1 ÉTÉ"],
}


def plan_of(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def index(spark):
    path = new_work_dir(spark, "test-index")
    word_index.write_word_index(line_table(spark, BOOK_LINES, BOOKS), path)
    return path


def test_index_lists_lines_and_counts(spark, index):
    rows = {(r.word, r.file_path): (r.line_nos, r.n) for r in word_index.read_word_index(spark, index).collect()}
    assert rows == {
        ("the", "a/one.txt"): ([1], 2), ("cat", "a/one.txt"): ([1, 4], 3),
        ("no", "a/one.txt"): ([3], 1), ("cats", "a/one.txt"): ([3], 1),
        ("the", "b/one.txt"): ([1], 1), ("cat", "b/one.txt"): ([1], 1),
        ("straße_1", "a/two.txt"): ([1], 1), ("été", "a/two.txt"): ([1], 1)}


def test_one_word_is_found_in_one_folder(spark, index):
    found = word_index.find_word(spark, index, "CaT")
    assert sorted(map(tuple, found.collect())) == [("a/one.txt", [1, 4], 3), ("b/one.txt", [1], 1)]
    plan = plan_of(found)
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,cat)" in plan
    every = spark.read.parquet(index).select("bucket").distinct().count()
    # The files that a look-up may open all lie in the word's folder.
    bucket = spark.range(1).select(word_index.word_bucket(F.lit("cat"))).first()[0]
    read = spark.read.schema(word_index.INDEX_SCHEMA).parquet(index).where(F.col("bucket") == bucket)
    assert every > 1 and {f.split("bucket=")[1][:2] for f in read.select(
        F.col("_metadata.file_path")).distinct().toPandas().iloc[:, 0]} == {bucket}
    assert word_index.find_word(spark, index, "dog").count() == 0


def test_passages_of_a_word(spark, index):
    lines = line_table(spark, BOOK_LINES, BOOKS)
    assert sorted(map(tuple, word_index.find_passages(lines, index, "cat").collect())) == [
        ("a/one.txt", 1, "﻿The cat, the CAT\r"), ("a/one.txt", 4, "cat"), ("b/one.txt", 1, "The cat")]


def test_index_agrees_with_word_counts(spark, index):
    per_source = (word_index.read_word_index(spark, index)
                  .groupBy(F.substring_index("file_path", "/", -1).alias("source"), "word").agg(F.sum("n").alias("n")))
    counts = corpus.word_counts_per_source(line_table(spark, BOOK_LINES, BOOKS))
    assert sorted(map(tuple, per_source.collect())) == sorted(map(tuple, counts.collect()))


def fetches(spark, rows):
    start = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, f"https://books.example.org/x/{name}", status, start + datetime.timedelta(hours=hour), body)
         for i, (name, status, hour, body) in enumerate(rows, start=1)], SCHEMAS[PAGE_FETCHES])


def test_refresh_replaces_only_what_changed(spark):
    path = new_work_dir(spark, "test-refresh")
    upkeep.store_corpus(line_table(spark, BOOK_LINES, {
        "in/same.txt": ["﻿one\r", "two\r"], "in/old.txt": ["error page"], "in/kept.txt": ["mine"],
        "in/twice.txt": ["right"], "other/twice.txt": ["wrong"], "in/order.txt": ["a", "b"],
        "in/down.txt": ["a book"]}), path)
    log = fetches(spark, [
        ("same.txt", 200, 1, "one\ntwo\n"), ("old.txt", 200, 1, "too early"), ("old.txt", 200, 2, "now\r\n\r\n"),
        ("old.txt", 404, 3, "error page"), ("new.txt?v=1", 200, 1, "﻿fresh"), ("new.txt?v=1", None, 9, None),
        ("twice.txt", 200, 1, "right"), ("order.txt", 200, 1, "b\na"), ("down.txt", 503, 1, "busy"),
        ("down.txt", 200, 2, "")])
    done = upkeep.refresh_corpus(path, log)
    assert sorted(map(tuple, done.collect())) == [
        ("new.txt?v=1", 5, "new", 1), ("old.txt", 3, "changed", 2), ("order.txt", 8, "changed", 2),
        ("same.txt", 1, "unchanged", 2), ("twice.txt", 7, "changed", 1)]
    stored = upkeep.read_stored_corpus(spark, path)
    assert sorted((r.file_path, r.line_no, r.line) for r in stored.collect()) == [
        ("fetched/new.txt?v=1", 1, "fresh"), ("fetched/old.txt", 1, "now"), ("fetched/old.txt", 2, ""),
        ("fetched/order.txt", 1, "b"), ("fetched/order.txt", 2, "a"), ("fetched/twice.txt", 1, "right"),
        ("in/down.txt", 1, "a book"), ("in/kept.txt", 1, "mine"),
        ("in/same.txt", 1, "﻿one\r"), ("in/same.txt", 2, "two\r")]
    again = upkeep.refresh_corpus(path, log)
    assert {r.action for r in again.collect()} == {"unchanged"} and again.count() == 5


def test_library_keeps_the_best_copy(spark):
    start, end = "*** START OF THIS BOOK", "*** END OF THIS BOOK"
    path = new_work_dir(spark, "test-library")
    kept = upkeep.build_library(line_table(spark, BOOK_LINES, {
        "a/x.txt": [start, "long", "but", "cut", "off"], "b/x.txt": ["﻿" + start + "\r", "whole", end],
        "c/x.txt": [start, "whole", end], "a/y.txt": ["<html>", "404"], "a/z.txt": [end, start, "text"],
        "b/z.txt": ["see *** START OF"], "a/w.txt": [start.lower(), end]}), path)
    assert sorted(map(tuple, kept.collect())) == [("x.txt", "b/x.txt", True, 3, 3), ("z.txt", "a/z.txt", False, 3, 1)]
    assert sorted(map(tuple, spark.read.parquet(f"{path}/left_out").collect())) == [
        ("a/w.txt", "w.txt", "not a book"), ("a/x.txt", "x.txt", "surplus copy"), ("a/y.txt", "y.txt", "not a book"),
        ("b/z.txt", "z.txt", "not a book"), ("c/x.txt", "x.txt", "surplus copy")]
    words = corpus.tokens_per_source(upkeep.read_stored_corpus(spark, f"{path}/books"))
    assert [tuple(r) for r in words.collect()] == [("x.txt", 9), ("z.txt", 9)]
