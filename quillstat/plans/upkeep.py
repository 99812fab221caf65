"""Keeping a stored book corpus current and free of unusable files.

A stored corpus is a table of book lines with one folder per source (the name
of a book file), so replacing a book rewrites its own lines and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.functions.text import base_name, clean_line, strip_bom, strip_one_cr
from quillstat.plans.books import END_MARKER, START_MARKER
from quillstat.session import checkpoint_root
from quillstat.sources.sinks import check_replaceable
from quillstat.sources.tables import BOOK_LINES, SCHEMAS

LAYOUT = "source_key"


# ------------------------------------------------------------- stored corpora

def store_corpus(book_lines: DataFrame, path: str) -> None:
    """Write book lines as a corpus whose sources can be replaced one by one.

    Only the folders of sources in ``book_lines`` are replaced. Folders are
    named by a digest, as names of sources can be long or hold any character.
    """
    check_replaceable(book_lines.sparkSession, path, partition_col=LAYOUT)
    lines = (book_lines.select("line_id", "file_path", "line_no", "line")
             .withColumn(LAYOUT, F.sha2(base_name("file_path"), 256)))
    # Ranges split a file of any length over tasks.
    (lines.repartitionByRange(LAYOUT, "file_path", "line_no")
     .sortWithinPartitions(LAYOUT, "file_path", "line_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LAYOUT).parquet(path))


def read_stored_corpus(spark: SparkSession, path: str) -> DataFrame:
    """A stored corpus as book lines."""
    return spark.read.schema(f"{SCHEMAS[BOOK_LINES]}, {LAYOUT} STRING").parquet(path).drop(LAYOUT)


# --------------------------------------------------------------------- refresh

def usable_fetches(page_fetches: DataFrame) -> DataFrame:
    """``source, fetch_id``: each source's latest fetch with status 200 and a body."""
    good = page_fetches.where((F.col("status") == 200) & (F.length("body") > 0))
    return (good.groupBy(base_name("url").alias("source"))
            .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_l"))
            .select("source", F.col("_l.fetch_id").alias("fetch_id")))


def fetched_lines(page_fetches: DataFrame, fetches: DataFrame) -> DataFrame:
    """``source, fetch_id, line_no, line``: the bodies of ``fetches``, cleaned and numbered."""
    bodies = page_fetches.select("fetch_id", "body").join(fetches, "fetch_id")
    split = F.split(F.regexp_replace("body", r"\n\z", ""), "\n", -1)
    lines = bodies.select("source", "fetch_id", F.posexplode(split).alias("_p", "_l"))
    return lines.select("source", "fetch_id", (F.col("_p") + 1).cast("int").alias("line_no"),
                        strip_bom(strip_one_cr("_l"), F.col("_p") + 1).alias("line"))


def _content(lines: DataFrame, *keys: str) -> DataFrame:
    """Number of lines and an order-aware digest of each text, without gathering it.

    Two differently seeded hashes of each line with its number are added up.
    """
    def total(*seed: Column) -> Column:
        return F.sum(F.xxhash64(*seed, "line_no", "line").cast("decimal(20,0)"))
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"), total().alias("_a"),
                                    total(F.lit("second")).alias("_b"))


def refresh_actions(book_lines: DataFrame, page_fetches: DataFrame) -> DataFrame:
    """What the latest good fetch of each source means for a corpus.

    Returns ``source, fetch_id, action, n_lines``. ``action`` is ``new`` when
    no file of the corpus has the source's name, ``unchanged`` when every such
    file has exactly the fetched lines, else ``changed``. Carriage returns at
    line ends and a byte-order mark don't count. Error pages and empty bodies
    are no books, so they never replace one; sources without a good fetch give
    no row.
    """
    fetches = usable_fetches(page_fetches)
    wanted = _content(fetched_lines(page_fetches, fetches), "source", "fetch_id")
    files = book_lines.select(base_name("file_path").alias("source"), "file_path", "line_no",
                              clean_line("line", "line_no").alias("line"))
    stored = _content(files.join(fetches, "source", "left_semi"), "source", "file_path")
    same = ((F.col("f.n_lines") == F.col("w.n_lines")) & (F.col("f._a") == F.col("w._a"))
            & (F.col("f._b") == F.col("w._b")))
    compared = wanted.alias("w").join(stored.alias("f"), F.col("w.source") == F.col("f.source"), "left")
    return (compared.groupBy("w.source", "w.fetch_id", "w.n_lines")
            .agg(F.count("f.file_path").alias("_files"), F.count_if(same).alias("_same"))
            .select("source", "fetch_id",
                    F.when(F.col("_files") == 0, "new").when(F.col("_files") == F.col("_same"), "unchanged")
                    .otherwise("changed").alias("action"), "n_lines"))


def refresh_corpus(path: str, page_fetches: DataFrame) -> DataFrame:
    """Bring the stored corpus at ``path`` up to date; returns what was done.

    New and changed texts become the only file of their source; all other
    sources are neither read again nor rewritten. The actions are decided and
    kept before anything is written. A refresh that was cut short can be run
    again: it finds replaced sources unchanged.
    """
    spark = page_fetches.sparkSession
    checkpoint_root(spark)
    actions = refresh_actions(read_stored_corpus(spark, path), page_fetches).checkpoint()
    replaced = actions.where("action <> 'unchanged'").select("source", "fetch_id")
    if not replaced.isEmpty():
        lines = fetched_lines(page_fetches, replaced)
        file_path = F.concat(F.lit("fetched/"), F.col("source"))
        store_corpus(lines.select(F.xxhash64(file_path, "line_no").alias("line_id"), file_path.alias("file_path"),
                                  "line_no", "line"), path)
    return actions


# --------------------------------------------------------------------- library

def _file_states(book_lines: DataFrame) -> DataFrame:
    """``file_path, source, n_lines, is_book, complete`` of every file, from one pass."""
    line = clean_line("line", "line_no")
    files = book_lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(F.when(line.startswith(START_MARKER), F.col("line_no"))).alias("_start"),
        F.max(F.when(line.startswith(END_MARKER), F.col("line_no"))).alias("_end"))
    return files.select("file_path", base_name("file_path").alias("source"), "n_lines",
                        F.col("_start").isNotNull().alias("is_book"),
                        F.coalesce(F.col("_end") > F.col("_start"), F.lit(False)).alias("complete"))


def _kept_books(files: DataFrame) -> DataFrame:
    best = F.min(F.struct((~F.col("complete")).alias("cut"), (-F.col("n_lines")).alias("size"), "file_path"))
    return (files.where("is_book").groupBy("source").agg(best.alias("b"), F.count(F.lit(1)).alias("n_copies"))
            .select("source", F.col("b.file_path").alias("file_path"), (~F.col("b.cut")).alias("complete"),
                    (-F.col("b.size")).alias("n_lines"), "n_copies"))


def kept_books(book_lines: DataFrame) -> DataFrame:
    """The best copy of each book: ``source, file_path, complete, n_lines, n_copies``.

    A file is a book when a line starts with the start marker, and complete
    when a later one starts with the end marker. Among books of one name a
    complete one comes first, then the one with most lines, then the smallest
    path. Names without a book give no row.
    """
    return _kept_books(_file_states(book_lines))


def build_library(book_lines: DataFrame, path: str) -> DataFrame:
    """Write the usable books to ``path``; returns the kept files as ``kept_books`` does.

    ``path/books`` is a corpus of the kept files' lines. ``path/left_out`` lists every other file with its
    ``reason``: ``not a book`` or ``surplus copy``.
    """
    spark = book_lines.sparkSession
    checkpoint_root(spark)
    files = _file_states(book_lines).checkpoint()
    kept = _kept_books(files).checkpoint()
    store_corpus(book_lines.join(kept, "file_path", "left_semi"), f"{path}/books")
    reason = F.when(F.col("is_book"), "surplus copy").otherwise("not a book")
    (files.join(kept, "file_path", "left_anti").select("file_path", "source", reason.alias("reason"))
     .write.mode("overwrite").parquet(f"{path}/left_out"))
    return kept
