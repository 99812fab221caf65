"""Streaming long-word counts per source as book files arrive.

Sources and words grow with the corpus, so the counts run in update mode:
each micro-batch appends only the (source, word) rows whose totals
changed to a change log, and the current table is the latest row per key.
A source delivered again in another folder merges into the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quillstat.plans.corpus import MIN_LENGTH, count_words, word_lines
from quillstat.streaming.tables import read_change_log, write_batch_partition

COUNTS_SCHEMA = "source STRING, word STRING, n BIGINT"


def start_book_word_counts(lines: DataFrame, checkpoint: str, output: str,
                           available_now: bool = True,
                           min_length: int = MIN_LENGTH) -> StreamingQuery:
    """Keep per-source long-word counts current in a change log at ``output``."""
    counts = count_words(word_lines(lines), min_length)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, output, batch_id)
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink).queryName("book_word_counts"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_book_word_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_change_log(spark, output, ["source", "word"], ["n"], COUNTS_SCHEMA)
