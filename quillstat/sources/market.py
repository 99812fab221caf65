"""Loaders for daily price files and company lists.

Quote lines are ``exchange,stock_symbol,date,open,high,low,close,volume,adj_close``
and company lines ``Symbol\\tName\\tIPOyear\\tSector\\tIndustry\\tMarketCap``.
Both come with header lines, which are dropped by a keyword test that also
drops any data line containing the keyword (a company named "Symbolic
Inc" goes too); the keyword is a parameter.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.functions.fields import (
    field_at,
    parse_finite_double,
    parse_signed_bigint,
    split_fields,
    year_prefix,
)

HEADER_KEYWORD = "symbol"
QUOTE_SEP = ","
COMPANY_SEP = "\t"
QUOTE_MIN_FIELDS = 8
PRICE_MIN_FIELDS = 9
COMPANY_MIN_FIELDS = 4


def is_header_line(line: Column | str = "line", keyword: str = HEADER_KEYWORD) -> Column:
    """True when the lower-cased line contains the keyword anywhere."""
    line = F.col(line) if isinstance(line, str) else line
    return F.lower(line).contains(keyword)


def drop_header_lines(lines: DataFrame, keyword: str = HEADER_KEYWORD) -> DataFrame:
    """Drop every line containing ``keyword`` in any case, at any position."""
    return lines.where(~is_header_line("line", keyword))


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Fail when a raw input has no rows; returns the input unchanged otherwise."""
    if df.isEmpty():
        raise ValueError(f"input '{name}' has no lines")
    return df


def min_fields_pattern(sep: str, n: int) -> str:
    """Anchored pattern for a line with at least ``n`` ``sep``-separated fields."""
    escaped = r"\t" if sep == "\t" else re.escape(sep)
    return "^(?:[^" + escaped + "]*+" + escaped + "){" + str(n - 1) + "}"


def _quote_fields(quote_lines: DataFrame, keyword: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return (drop_header_lines(quote_lines, keyword)
            .select("line_id", *keep, split_fields("line", QUOTE_SEP).alias("_f")))


def load_quotes(quote_lines: DataFrame, keyword: str = HEADER_KEYWORD,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed quotes: ``line_id, symbol, trade_date, year, volume, adj_close`` plus ``keep``.

    Drops header lines and lines under eight fields. Volume and price are
    NULL independently when they do not parse; nothing is deduplicated.
    The field count is checked by a pattern on the raw line, so each line
    is split once, in the projection.
    """
    complete = quote_lines.where(F.col("line").rlike(min_fields_pattern(QUOTE_SEP,
                                                                       QUOTE_MIN_FIELDS)))
    return (_quote_fields(complete, keyword, keep)
            .select(
                "line_id", *keep,
                field_at("_f", 1).alias("symbol"),
                field_at("_f", 2).alias("trade_date"),
                year_prefix(field_at("_f", 2)).alias("year"),
                parse_signed_bigint(field_at("_f", 7)).alias("volume"),
                parse_finite_double(field_at("_f", 8)).alias("adj_close"),
            ))


def quote_volumes(quote_lines: DataFrame, keyword: str = HEADER_KEYWORD) -> DataFrame:
    """Quotes usable for volume analyses: ``line_id, symbol, year, volume`` (price unread)."""
    return (load_quotes(quote_lines, keyword)
            .select("line_id", "symbol", "year", "volume")
            .where(F.col("volume").isNotNull()))


# Lines with at least eight fields whose field 7 is an optionally signed
# integer, and lines with at least nine fields. Possessive quantifiers keep
# the match linear.
VOLUME_LINE_PATTERN = r"^(?:[^,]*+,){7}[+-]?[0-9]++(?:,|\z)"
PRICE_LINE_PATTERN = r"^(?:[^,]*+,){8}"


def volume_rows(quote_lines: DataFrame, keyword: str = HEADER_KEYWORD) -> DataFrame:
    """Volume lines for aggregation: ``line_id, symbol, year, volume``.

    Lines are selected by one anchored pattern on the raw text and split
    once. ``volume`` is NULL only when the integer does not fit BIGINT;
    aggregate it with ``count(volume)`` and ``sum(volume)``, which skip
    NULLs, instead of filtering rows: a row filter on the parsed value
    would be evaluated below the projection and parse every line again.
    """
    f = split_fields("line", QUOTE_SEP)
    return (drop_header_lines(quote_lines, keyword)
            .where(F.col("line").rlike(VOLUME_LINE_PATTERN))
            .select("line_id",
                    F.coalesce(field_at(f, 1), F.lit("")).alias("symbol"),
                    year_prefix(field_at(f, 2)).alias("year"),
                    field_at(f, 7).try_cast("bigint").alias("volume")))


def price_rows(quote_lines: DataFrame, keyword: str = HEADER_KEYWORD) -> DataFrame:
    """Lines with nine or more fields: ``line_id, symbol, trade_date, year, price``.

    ``price`` is NULL when field 8 is not a finite decimal number. As with
    :func:`volume_rows`, consumers aggregate with NULL-skipping functions
    rather than filtering rows, so each line is parsed once.
    """
    f = split_fields("line", QUOTE_SEP)
    return (drop_header_lines(quote_lines, keyword)
            .where(F.col("line").rlike(PRICE_LINE_PATTERN))
            .select("line_id",
                    F.coalesce(field_at(f, 1), F.lit("")).alias("symbol"),
                    F.coalesce(field_at(f, 2), F.lit("")).alias("trade_date"),
                    year_prefix(field_at(f, 2)).alias("year"),
                    parse_finite_double(field_at(f, 8)).alias("price")))


def bar_rows(quote_lines: DataFrame, keyword: str = HEADER_KEYWORD) -> DataFrame:
    """Daily bars: ``symbol, trade_date, bar``, with open, high, low, close and volume in ``bar``.

    ``bar`` is NULL when one of the five does not parse, as in :func:`volume_rows`.
    """
    f = split_fields("line", QUOTE_SEP)
    names = ("open", "high", "low", "close")
    values = [parse_finite_double(field_at(f, i)).alias(n) for i, n in enumerate(names, start=3)]
    typed = (drop_header_lines(quote_lines, keyword)
             .where(F.col("line").rlike(VOLUME_LINE_PATTERN))
             .select(F.coalesce(field_at(f, 1), F.lit("")).alias("symbol"),
                     F.coalesce(field_at(f, 2), F.lit("")).alias("trade_date"),
                     F.struct(*values, field_at(f, 7).try_cast("bigint").alias("volume")).alias("b")))
    whole = F.forall(F.array(*[F.col(f"b.{n}").isNotNull() for n in (*names, "volume")]), lambda ok: ok)
    return typed.select("symbol", "trade_date", F.when(whole, F.col("b")).alias("bar"))


def quote_reject_reason(keyword: str = HEADER_KEYWORD) -> Column:
    """The first failing check of a quote line, NULL when it passes them all."""
    f = split_fields("line", QUOTE_SEP)
    return (F.when(is_header_line("line", keyword), F.lit("header"))
            .when(F.size(f) < QUOTE_MIN_FIELDS, F.lit("short"))
            .when(parse_signed_bigint(field_at(f, 7)).isNull(), F.lit("bad_volume"))
            .when(F.size(f) < PRICE_MIN_FIELDS, F.lit("no_price"))
            .when(parse_finite_double(field_at(f, 8)).isNull(), F.lit("bad_price")))


def load_companies(company_lines: DataFrame, keyword: str = HEADER_KEYWORD,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed company listings: ``line_id, symbol, name, sector`` plus ``keep`` columns.

    Drops header lines and lines under four tab fields; values stay exactly
    as written ('n/a' is an ordinary sector) and repeats are kept.
    """
    complete = company_lines.where(F.col("line").rlike(min_fields_pattern(COMPANY_SEP,
                                                                         COMPANY_MIN_FIELDS)))
    fields = (drop_header_lines(complete, keyword)
              .select("line_id", *keep, split_fields("line", COMPANY_SEP).alias("_f")))
    return (fields
            .select("line_id", *keep,
                    field_at("_f", 0).alias("symbol"),
                    field_at("_f", 1).alias("name"),
                    field_at("_f", 3).alias("sector")))


def company_reject_reason(keyword: str = HEADER_KEYWORD) -> Column:
    """Why the company loader drops a line, NULL when it keeps it."""
    f = split_fields("line", COMPANY_SEP)
    return (F.when(is_header_line("line", keyword), F.lit("header"))
            .when(F.size(f) < COMPANY_MIN_FIELDS, F.lit("short")))
