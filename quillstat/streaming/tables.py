"""Stream sources and restart-safe table writes shared by the streaming jobs.

Three table layouts are used, all plain Parquet in a shared folder:

* **batch-partitioned append**: each micro-batch writes its rows into its
  own ``batch_id=N`` partition with dynamic partition overwrite, so a
  batch replayed after a failure replaces its own earlier attempt instead
  of adding rows twice;
* **change log**: an append table of updated aggregate rows; the current
  value of a key is its row from the highest batch;
* **latest batch**: complete-mode jobs write their whole bounded result
  as one batch partition per trigger; the highest batch is current.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstat.sources.tables import SCHEMAS

BATCH_COL = "batch_id"


def line_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw line files that arrive in ``folder`` (Parquet, fixed schema).

    ``file_glob`` limits the stream to matching file names; each file is
    read exactly once across restarts, as recorded in the checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch into its own partition, replacing an earlier attempt."""
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a batch-partitioned append table, without the batch column."""
    return read_or_empty(spark, path, f"{schema}, {BATCH_COL} BIGINT").drop(BATCH_COL)


def read_change_log(spark: SparkSession, path: str, keys: list[str], values: list[str],
                    schema: str) -> DataFrame:
    """Current table of a change log: per key, the values from its latest batch."""
    log = read_or_empty(spark, path, f"{schema}, {BATCH_COL} BIGINT")
    latest = F.max(F.struct(F.col(BATCH_COL), *[F.col(v) for v in values]))
    return (log.groupBy(*keys).agg(latest.alias("_l"))
            .select(*keys, *[F.col("_l." + v).alias(v) for v in values]))


def read_latest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the highest batch of a batch-partitioned table.

    Complete-mode jobs write their whole (small, bounded) result as one
    batch partition per trigger, so the latest batch is the current result
    and no earlier output is ever deleted.
    """
    log = read_or_empty(spark, path, f"{schema}, {BATCH_COL} BIGINT")
    latest = log.agg(F.max(BATCH_COL).alias("b")).first().b
    return log.where(F.col(BATCH_COL) == F.lit(latest)).drop(BATCH_COL)
