"""Rendered reports: analysis results as the text lines their report files hold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quillstat.plans.corpus import top_words
from quillstat.plans.market import top_growth_per_sector_year
from quillstat.sources.sinks import delimited_report_lines, keyed_report_lines


def keyed_report_export(book_lines: DataFrame, k: int = 20) -> DataFrame:
    """The top words as ``[source, word] <tab> n`` lines, in rank order."""
    return keyed_report_lines(top_words(book_lines, k), ["source", "word"], "n")


def delimited_report_export(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """The top growth per sector and year as ``sector,year,symbol,growth_pct`` lines."""
    return delimited_report_lines(top_growth_per_sector_year(quote_lines, company_lines),
                                  ["sector", "year", "symbol", "growth_pct"])
