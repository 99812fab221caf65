"""Column expressions on single values, including the awkward ones."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from quillstat.functions import fields, text


def one(spark, expr, value, kind="STRING"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("value, want", [
    ("5", 5), ("+5", 5), ("-5", -5), ("007", 7), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), (" 5", None), ("5 ", None), ("5\r", None), ("1e3", None),
    ("12.0", None), ("", None), ("-", None), ("N/A", None), (None, None)])
def test_signed_bigint(spark, value, want):
    assert one(spark, fields.parse_signed_bigint, value) == want


@pytest.mark.parametrize("value, want", [("5", 5), ("+5", None), ("-5", None), (" 5", None)])
def test_unsigned_bigint(spark, value, want):
    assert one(spark, fields.parse_unsigned_bigint, value) == want


@pytest.mark.parametrize("value, want", [
    ("12.5", 12.5), ("0", 0.0), ("-3", -3.0), ("nan", None), ("NaN", None), ("inf", None),
    ("-Infinity", None), ("n/a", None), ("", None), (None, None)])
def test_finite_double(spark, value, want):
    assert one(spark, fields.parse_finite_double, value) == want


def test_hour_and_day_are_exact_for_large_times(spark):
    big = 9_000_000_000_000_000  # far beyond 2^53 milliseconds
    assert one(spark, fields.utc_hour, big, "BIGINT") == (big // 3_600_000) % 24
    assert one(spark, fields.utc_hour, 3_599_999, "BIGINT") == 0
    assert one(spark, fields.utc_hour, 86_399_999, "BIGINT") == 23
    assert one(spark, fields.hour_window_start, 7_200_001, "BIGINT") == \
        datetime.datetime(1970, 1, 1, 2, 0)
    assert one(spark, fields.utc_day, 86_400_000 * 3 - 1, "BIGINT") == datetime.date(1970, 1, 3)
    # As text, since Python has no dates beyond the year 9999.
    far = one(spark, lambda ms: fields.hour_window_start(ms).cast("string"), big, "BIGINT")
    assert far.startswith("+287168-")


@pytest.mark.parametrize("first, last, want", [
    (10.0, 12.0, 20), (1.0, 1.15, 14), (100.0, 94.1, -5), (0.0, 7.0, 0), (4.0, 8.0, 100)])
def test_growth_pct(spark, first, last, want):
    df = spark.createDataFrame([(first, last)], "a DOUBLE, b DOUBLE")
    assert df.select(fields.growth_pct("a", "b").alias("g")).first().g == want


def test_line_cleaning_removes_one_cr_and_a_line_one_bom(spark):
    df = spark.createDataFrame([("\ufeffx\r\r", 1), ("\ufeffy\r", 2), ("", 1)], "line STRING, n INT")
    got = [r.c for r in df.select(text.clean_line("line", "n").alias("c")).collect()]
    assert got == ["x\r", "\ufeffy", ""]


def test_words_and_long_words(spark):
    df = spark.createDataFrame([("d'Alembert x²y naïve_42 Ωmega—ok",)], "line STRING")
    row = df.select(text.words("line").alias("w"), text.long_words("line", 6).alias("l"),
                    text.word_count("line").alias("n")).first()
    assert row.w == ["d", "Alembert", "x²y", "naïve_42", "Ωmega", "ok"]
    assert row.l == ["Alembert", "naïve_42"]
    assert row.n == 6


def test_marker_tokens_and_value(spark):
    df = spark.createDataFrame([("The Author: Ben",), ("Author:",), ("Author:x Author: ",),
                                (" Author: Ann",)], "line STRING")
    got = [(r.h, r.v) for r in df.select(text.marker_hits("line", "Author:").alias("h"),
                                          text.drop_first_token("line").alias("v")).collect()]
    assert got == [(1, "Author: Ben"), (1, ""), (1, "Author: "), (1, "Author: Ann")]


def test_base_name_keeps_query_string(spark):
    assert one(spark, text.base_name, "https://h/a/b/pg1.txt?x=1") == "pg1.txt?x=1"
    assert one(spark, text.base_name, "plain.txt") == "plain.txt"


def test_format_row_does_not_quote(spark):
    df = spark.createDataFrame([("a, b", 2001, None)], "s STRING, y INT, z STRING")
    assert df.select(fields.format_row(["s", "y", "z"]).alias("r")).first().r == "a, b,2001,"
