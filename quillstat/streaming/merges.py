"""Merges (upserts) of newly delivered files into stored Parquet tables.

A merge unions the stored table with the new lines, reduces the rows of each
key to one and is written as a new table, so the stored one stays as it was
if the job stops half-way. Merging the same files again changes nothing:

* company lists and restated prices keep the line that comes last in
  (file name, line number) order, whatever order the deliveries arrive in;
* word counts are stored per file, and files that the table already holds
  are skipped. A file without long words has no rows and adds none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.functions.text import base_name
from quillstat.plans.corpus import MIN_LENGTH, count_words
from quillstat.sources.market import PRICE_LINE_PATTERN, load_companies, load_quotes

LINE_ORDER = ["file_name", "line_no"]


def _last_per_key(incoming: DataFrame, stored: DataFrame | None, keys: list[str],
                  values: list[str]) -> DataFrame:
    """Per key, the values of the stored or incoming row that comes last in line order."""
    rows = incoming.select(*keys, *values, *LINE_ORDER)
    if stored is not None:
        rows = stored.unionByName(rows)
    return (rows.groupBy(*keys).agg(F.max(F.struct(*LINE_ORDER, *values)).alias("_last"))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values + LINE_ORDER]))


def merge_company_lists(company_lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The master table of companies after adding company list lines: one row per symbol."""
    incoming = load_companies(company_lines, keep=tuple(LINE_ORDER))
    return _last_per_key(incoming, stored, ["symbol"], ["name", "sector", "line_id"])


def usable_prices(quote_lines: DataFrame) -> DataFrame:
    """Quote lines with nine or more fields, an integer volume and a finite price."""
    return (load_quotes(quote_lines.where(F.col("line").rlike(PRICE_LINE_PATTERN)),
                        keep=tuple(LINE_ORDER))
            .where(F.col("volume").isNotNull() & F.col("adj_close").isNotNull()))


def merge_quote_corrections(quote_lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The table of daily prices after adding quote lines: one row per symbol and date."""
    return _last_per_key(usable_prices(quote_lines), stored, ["symbol", "trade_date"],
                         ["volume", "adj_close", "line_id"])


def merge_word_counts(book_lines: DataFrame, stored: DataFrame | None = None,
                      min_length: int = MIN_LENGTH) -> DataFrame:
    """Long-word counts per file after adding book files: ``file_path, word, n``.

    ``book_lines`` must hold whole files.
    """
    if stored is not None:
        book_lines = book_lines.join(stored.select("file_path").distinct(), "file_path", "left_anti")
    added = (count_words(book_lines.select(F.col("file_path").alias("source"), "line"), min_length)
             .withColumnRenamed("source", "file_path"))
    return added if stored is None else stored.unionByName(added)


def counts_per_source(file_counts: DataFrame) -> DataFrame:
    """``source, word, n``: the stored counts of files added up by file name."""
    return (file_counts.groupBy(base_name("file_path").alias("source"), "word")
            .agg(F.sum("n").alias("n")))


def write_merged(merge: Callable[..., DataFrame], lines: DataFrame, new_table: str,
                 stored_table: str | None = None) -> DataFrame:
    """Merge ``lines`` into the table at ``stored_table``, if any, and write the result.

    ``new_table`` must not exist yet. Returns the table read from there.
    """
    spark = lines.sparkSession
    stored = spark.read.parquet(stored_table) if stored_table else None
    merge(lines, stored).write.parquet(new_table)
    return spark.read.parquet(new_table)
