"""Corpus loaders: book lines, raw text files and fetched pages as tagged lines.

A corpus is a table of ``(line_id, source, line)`` where ``source`` is the
base name of the file the line came from. Files with the same base name
in different folders form one source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.functions.text import base_name, clean_line, strip_bom, strip_one_cr


def read_corpus(book_lines: DataFrame) -> DataFrame:
    """Book lines tagged with their source, line endings and line-1 BOM removed.

    Returns ``line_id, source, line``. Every input row is kept, empty lines
    included; nothing else about the text changes.
    """
    return book_lines.select(
        "line_id",
        base_name("file_path").alias("source"),
        clean_line("line", "line_no").alias("line"),
    )


def read_corpus_with_paths(book_lines: DataFrame) -> DataFrame:
    """Like :func:`read_corpus`, also keeping ``file_path`` and ``line_no``."""
    return book_lines.select(
        "line_id", "file_path", "line_no",
        base_name("file_path").alias("source"),
        clean_line("line", "line_no").alias("line"),
    )


def combine_corpora(*corpora: DataFrame) -> DataFrame:
    """Bag union of corpora with the same columns (``UNION ALL``)."""
    out = corpora[0]
    for other in corpora[1:]:
        out = out.unionByName(other)
    return out


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan raw text files (file list, folder or glob, any file system Spark can read).

    Returns ``file_path, line``. Line mode strips CR/LF endings and a BOM,
    as a file read line by line does.
    """
    return (spark.read.text(paths)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")))


def read_text_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw text files as a corpus of ``source, line``.

    A source is named by its file, or by its folder where the files were
    written per source (``source=NAME/``). The path comes from the scan's
    metadata, which percent-encodes it; '+' is protected before decoding so
    it survives as itself. Folder names carry the writer's own escapes below
    those.
    """
    lines = read_text_lines(spark, paths)

    def decoded(name):
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    folder = F.regexp_extract("file_path", r"/source=([^/]+)/[^/]*$", 1)
    source = F.when(folder != "", decoded(decoded(folder))).otherwise(decoded(base_name("file_path")))
    return lines.select(source.alias("source"), "line")


def corpus_from_fetches(page_fetches: DataFrame) -> DataFrame:
    """Fetched response bodies as corpus files named by the last URL segment.

    Every fetch with a body counts, error pages included, as a downloader
    that never checks the status would save them. When several fetches
    give one name, the latest (by ``fetched_at``, then ``fetch_id``)
    replaces the others. Returns ``source, line_no, line``.

    Picking the latest body is one shuffle of ``(source, fetch)`` keys;
    the body is carried along only for the winning row, so one popular name
    never collects its bodies in a single task.
    """
    fetches = (page_fetches.where(F.col("body").isNotNull())
               .select(base_name("url").alias("source"), "fetched_at", "fetch_id"))
    latest = (fetches.groupBy("source")
              .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("latest"))
              .select("source", F.col("latest.fetch_id").alias("fetch_id")))
    bodies = page_fetches.select("fetch_id", "body").join(latest, "fetch_id", "inner")
    lines = (bodies.where(F.length("body") > 0)
             .select("source",
                     F.posexplode(F.split(F.regexp_replace("body", r"\n\z", ""), "\n", -1))))
    return lines.select(
        "source",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        strip_bom(strip_one_cr("col"), F.col("pos") + 1).alias("line"),
    )



def read_text_line_table(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw text files as a ``book_lines``-shaped table: ``line_id, file_path, line_no, line``.

    Each file is read whole (one row per file, so a task holds one file at
    a time, bounded by the largest book) and split at '\\n'; a final '\\n'
    ends the last line, and carriage returns and a byte-order mark stay in
    the lines, exactly as the line tables deliver them. ``line_id`` is a
    64-bit hash of (file path, line number): stable across runs and
    partitionings, and unique unless two of those pairs collide.
    """
    files = (spark.read.text(paths, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("value"))
             .where(F.length("value") > 0))
    lines = files.select(
        "file_path",
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("pos", "line"))
    return lines.select(
        F.xxhash64("file_path", "pos").alias("line_id"), "file_path",
        (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_text_rows(spark: SparkSession, paths: str | list[str],
                   path_col: str = "file_name") -> DataFrame:
    """Raw delimited text files (post dumps, price files, company lists) as a line table.

    Returns ``line_id, <path_col>, line_no, line``. These files can be far
    larger than a book, so they are read in line mode and split across
    tasks like any text file. ``line_id`` increases with the position in
    the input (files in listing order, lines in file order); ``line_no``
    is NULL, as line mode does not number lines.
    """
    return (spark.read.text(paths)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_path").alias(path_col),
                    F.lit(None).cast("int").alias("line_no"),
                    F.col("value").alias("line")))
