"""Streaming market jobs: typed ingest of price files and running sector volumes.

* Ingest is stateless: each micro-batch types its lines, appends them to
  the quotes table and appends the rejected lines, with their reason, to
  a quarantine table, both into the batch's own partition so a replayed
  batch replaces its earlier attempt.
* Sector volumes join each arriving quote with the fixed company lists
  (reduced first to one row per listing with its multiplicity) and sum
  per (year, sector). That key space is bounded by years times sectors,
  so complete mode is cheap; every batch writes the totals and the
  top-sector-per-year result as its own batch partition, the latest being
  current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstat.operators.ranking import best_per_group, sort_bounded
from quillstat.plans.market import listings
from quillstat.sources.market import load_quotes, quote_reject_reason, quote_volumes
from quillstat.streaming.tables import read_appended, read_latest_batch, write_batch_partition

QUOTES_SCHEMA = ("line_id BIGINT, symbol STRING, trade_date STRING, year STRING, "
                 "volume BIGINT, adj_close DOUBLE")
REJECTS_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, reason STRING"
SECTOR_YEAR_SCHEMA = "year STRING, sector STRING, total_volume BIGINT, n_quotes BIGINT"
TOP_SECTOR_SCHEMA = "sector STRING, year STRING, total_volume BIGINT"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")


def start_quote_ingest(lines: DataFrame, checkpoint: str, quotes_out: str, rejects_out: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append typed quotes and quarantined lines for each arriving price file."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_partition(load_quotes(batch), quotes_out, batch_id)
            rejects = (batch.select("line_id", "file_name", "line_no",
                                    quote_reject_reason().alias("reason"))
                       .where(F.col("reason").isNotNull()))
            write_batch_partition(rejects, rejects_out, batch_id)
        finally:
            batch.unpersist()
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(sink).queryName("quote_ingest"))
    return _trigger(writer, available_now).start()


def read_ingested_quotes(spark: SparkSession, quotes_out: str) -> DataFrame:
    return read_appended(spark, quotes_out, QUOTES_SCHEMA)


def read_quarantine(spark: SparkSession, rejects_out: str) -> DataFrame:
    return read_appended(spark, rejects_out, REJECTS_SCHEMA)


def start_sector_year_volume(lines: DataFrame, company_lines: DataFrame, checkpoint: str,
                             totals_out: str, top_out: str | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Keep listed volume per (year, sector), and optionally the top sector per year."""
    per_listing = listings(company_lines)
    # The stream sums by symbol, so a heavily quoted symbol reaches the join
    # as one row per year.
    symbols = (quote_volumes(lines).groupBy("year", "symbol")
               .agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n")))

    def sink(symbol_totals: DataFrame, batch_id: int) -> None:
        batch = (symbol_totals.join(per_listing, "symbol", "inner").groupBy("year", "sector")
                 .agg(F.sum(F.col("volume") * F.col("n_listed")).alias("total_volume"),
                      F.sum(F.col("n") * F.col("n_listed")).alias("n_quotes")))
        batch.persist()
        try:
            write_batch_partition(batch, totals_out, batch_id)
            if top_out:
                best = best_per_group(batch, ["year"], "total_volume", ["sector"])
                write_batch_partition(best.select("sector", "year", "total_volume"), top_out,
                                      batch_id)
        finally:
            batch.unpersist()
    writer = (symbols.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(sink).queryName("sector_year_volume"))
    return _trigger(writer, available_now).start()


def read_sector_year_volume(spark: SparkSession, totals_out: str) -> DataFrame:
    return read_latest_batch(spark, totals_out, SECTOR_YEAR_SCHEMA)


def read_top_sector_per_year(spark: SparkSession, top_out: str) -> DataFrame:
    # By name, as earlier batches may hold the columns in another order.
    latest = read_latest_batch(spark, top_out, TOP_SECTOR_SCHEMA).select("sector", "year", "total_volume")
    return sort_bounded(latest, ["year"])
