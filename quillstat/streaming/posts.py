"""Streaming post analyses: counts and means kept current as post files arrive.

Each job reads a folder of arriving post-line files, keeps its running
state in the checkpoint folder and writes to an output table, so a job
stopped at any point restarts where it left off without losing or
double-counting a line.

* Hour-of-day counts and the mean have a fixed, tiny key space (24 hours,
  one global row), so they run in complete mode and write their whole
  small result as one batch partition per trigger.
* Hourly event-time windows grow with time. They have no watermark, so late
  posts always count, and run in update mode, appending only the changed
  windows to a change log.
* Deduplication keeps the first-arriving line of each post id with a
  keyed streaming aggregate: one state entry per id, so a trigger costs
  work in proportion to its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstat.functions.fields import (
    MAX_TIMESTAMP_MS,
    field_at,
    hour_window_start,
    is_digits,
    parse_unsigned_bigint,
    utc_hour,
)
from quillstat.operators.ranking import sort_bounded
from quillstat.sources.posts import complete_posts, post_fields, timed_posts
from quillstat.streaming.tables import (
    read_appended,
    read_change_log,
    read_latest_batch,
    write_batch_partition,
)


HOURLY_SCHEMA = "hour INT, n BIGINT"
MEAN_SCHEMA = "mean_length DOUBLE"
WINDOW_SCHEMA = "window_start TIMESTAMP_NTZ, n BIGINT"
DEDUP_SCHEMA = "post_id STRING, line_id BIGINT, epoch_ms BIGINT, text STRING"


def _start(df: DataFrame, mode: str, checkpoint: str, sink, name: str,
           available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _append_batch(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, path, batch_id)
    return sink


def start_posts_per_hour(lines: DataFrame, checkpoint: str, output: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running posts per UTC hour of day; the result table is rewritten each batch."""
    counts = (timed_posts(lines).select(utc_hour("epoch_ms").alias("hour"))
              .groupBy("hour").agg(F.count(F.lit(1)).alias("n")))
    return _start(counts, "complete", checkpoint, _append_batch(output), "posts_per_hour",
                  available_now)


def read_posts_per_hour(spark: SparkSession, output: str) -> DataFrame:
    return sort_bounded(read_latest_batch(spark, output, HOURLY_SCHEMA), [F.desc("n"), "hour"])


def start_mean_post_length(lines: DataFrame, checkpoint: str, output: str,
                           available_now: bool = True) -> StreamingQuery:
    """Running mean text length; the state is one sum and one count."""
    sums = (complete_posts(lines).select(F.length("text").alias("length"))
            .agg(F.sum("length").alias("total"), F.count(F.lit(1)).alias("m")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(
            batch.where("m > 0").select((F.col("total") / F.col("m")).alias("mean_length")),
            output, batch_id)
    return _start(sums, "complete", checkpoint, sink, "mean_post_length", available_now)


def read_mean_post_length(spark: SparkSession, output: str) -> DataFrame:
    return read_latest_batch(spark, output, MEAN_SCHEMA)


def start_hourly_post_windows(lines: DataFrame, checkpoint: str, output: str,
                              available_now: bool = True) -> StreamingQuery:
    """Posts per one-hour event-time window, updated as late posts arrive.

    There is no watermark: one future-dated line would move it ahead and
    drop every punctual post after it. The state is one row per hour seen.
    """
    counts = (timed_posts(lines).where(F.col("epoch_ms") <= MAX_TIMESTAMP_MS)
              .groupBy(hour_window_start("epoch_ms").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("n")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, output, batch_id)
    return _start(counts, "update", checkpoint, sink, "hourly_post_windows", available_now)


def read_hourly_post_windows(spark: SparkSession, output: str) -> DataFrame:
    return read_change_log(spark, output, ["window_start"], ["n"], WINDOW_SCHEMA)


def post_keys(lines: DataFrame) -> DataFrame:
    """Lines whose field 1 is digits: ``post_id, line_id, epoch_ms, text``."""
    fields = post_fields()
    return (lines.select("line_id", fields.alias("_f"))
            .select(field_at("_f", 1).alias("post_id"), "line_id",
                    parse_unsigned_bigint(field_at("_f", 0)).alias("epoch_ms"),
                    field_at("_f", 2).alias("text"))
            .where(F.col("post_id").isNotNull() & is_digits("post_id")))


def start_dedup_posts(lines: DataFrame, checkpoint: str, output: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append the first-arriving line of each post id to ``output``, once.

    A streaming aggregate keeps, per post id, its lowest-``line_id`` line
    and the first and last micro-batch timestamps in which the id was seen
    (state lives in the JVM state store, one entry per id, so a trigger
    costs work in proportion to its own lines). In update mode a trigger
    emits every id it touched; an id is new exactly when its first and
    last timestamps are both this trigger's, and only those rows are
    appended. A replayed trigger reuses its recorded timestamp and state
    version, so it rewrites the same batch partition and never writes a
    post twice.
    """
    seen = (post_keys(lines).withColumn("seen", F.current_timestamp())
            .groupBy("post_id")
            .agg(F.min(F.struct("line_id", "epoch_ms", "text")).alias("first"),
                 F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = (batch.where(F.col("first_seen") == F.col("last_seen"))
                 .select("post_id", "first.line_id", "first.epoch_ms", "first.text"))
        write_batch_partition(fresh, output, batch_id)
    return _start(seen, "update", checkpoint, sink, "dedup_posts", available_now)


def read_dedup_posts(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, output, DEDUP_SCHEMA)
