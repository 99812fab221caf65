"""An index from words to the book lines that hold them, stored for single look-ups.

The index is a Parquet table in 256 folders by a hash of the word. Within a
folder, files cover separate ranges of words and are sorted by word. Looking a
word up lists one folder, and of its files reads the row groups whose
range of words can hold it, so the cost of a look-up doesn't grow with the
vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.functions.text import words
from quillstat.sources.sinks import check_replaceable

INDEX_SCHEMA = "word STRING, file_path STRING, line_nos ARRAY<INT>, n BIGINT, bucket STRING"


def word_bucket(word: Column) -> Column:
    """The folder of a word: the last two hexadecimal digits of its hash."""
    return F.right(F.concat(F.lit("0"), F.hex(F.xxhash64(word))), F.lit(2))


def word_lines_index(book_lines: DataFrame) -> DataFrame:
    """Where each lower-cased word occurs: ``word, file_path, line_nos, n``.

    ``line_nos`` lists every line of the file that holds the word once,
    ascending; ``n`` counts occurrences, several on one line included. Files
    of equal name in different folders stay apart. Occurrences are counted
    per line before a file's lines are listed.
    """
    found = book_lines.select("file_path", "line_no", F.explode(words("line")).alias("word"))
    per_line = (found.groupBy(F.lower("word").alias("word"), "file_path", "line_no")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_line.groupBy("word", "file_path")
            .agg(F.sort_array(F.collect_list("line_no")).alias("line_nos"), F.sum("n").alias("n")))


def write_word_index(book_lines: DataFrame, path: str) -> None:
    """Write the index of ``book_lines`` to ``path``, replacing an earlier one."""
    check_replaceable(book_lines.sparkSession, path, partition_col="bucket")
    (word_lines_index(book_lines).withColumn("bucket", word_bucket(F.col("word")))
     .repartitionByRange("bucket", "word", "file_path")
     .sortWithinPartitions("bucket", "word", "file_path")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index: ``word, file_path, line_nos, n``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path).drop("bucket")


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """``file_path, line_nos, n`` of one word, in any case, reading its folder only."""
    wanted = F.lower(F.lit(word))
    return (spark.read.schema(INDEX_SCHEMA).parquet(path)
            .where((F.col("bucket") == word_bucket(wanted)) & (F.col("word") == wanted))
            .select("file_path", "line_nos", "n"))


def find_passages(book_lines: DataFrame, path: str, word: str) -> DataFrame:
    """``file_path, line_no, line`` of every line that holds the word."""
    places = (find_word(book_lines.sparkSession, path, word)
              .select("file_path", F.explode("line_nos").alias("line_no")))
    return book_lines.join(places, ["file_path", "line_no"]).select("file_path", "line_no", "line")
