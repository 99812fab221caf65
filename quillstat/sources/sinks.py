"""Report sinks: keyed JSON-tab-JSON reports and comma-joined part files.

Reports are rendered as a single ``line`` column with built-in
expressions, then written with the text writer, which neither quotes nor
trims. Sorted input keeps its order across part files because the text
writer writes each range partition to its own, numbered file.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.functions.fields import format_row


def json_scalar(c: Column | str) -> Column:
    """JSON text of one value: a string gets quotes and escapes, a number stays bare.

    ``to_json`` only encodes containers, so the value is wrapped in a
    one-element array and the brackets are cut off again.
    """
    c = F.col(c) if isinstance(c, str) else c
    wrapped = F.to_json(F.array(c))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def json_key(keys: list[str]) -> Column:
    """A report key: JSON array for several columns, a scalar for one, null for none."""
    if not keys:
        return F.lit("null")
    if len(keys) == 1:
        return json_scalar(keys[0])
    return F.concat(F.lit("["), F.concat_ws(", ", *[json_scalar(k) for k in keys]), F.lit("]"))


def keyed_report_lines(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Render rows as ``JSON key <tab> JSON value`` lines, keeping the row order."""
    return df.select(F.concat_ws("\t", json_key(keys), json_scalar(value)).alias("line"))


def delimited_report_lines(df: DataFrame, cols: list[str], sep: str = ",") -> DataFrame:
    """Render rows as separator-joined, unquoted, headerless lines, keeping the row order."""
    return df.select(format_row(cols, sep).alias("line"))


def check_output_path(output: str, inputs: list[str]) -> None:
    """Refuse an output folder that is, or holds, one of the inputs.

    Overwriting such a folder would delete the data the job is reading.
    """
    def resolved(path: str) -> str:
        # Relative paths and file: URIs of one folder become the same text,
        # and a pattern stands for the folder it searches.
        path = re.sub(r"^file:/+", "/", path)
        path = re.split(r"/[^/]*[*?\[{]", path)[0] or "/"
        return posixpath.normpath(path if re.match(r"\w+:", path) else posixpath.abspath(path))

    out = resolved(output)
    for path in inputs:
        src = resolved(path)
        if src == out or src.startswith(out + "/"):
            raise ValueError(f"output folder {output!r} holds input {path!r}")


def check_replaceable(spark: SparkSession, path: str, partition_col: str | None = None) -> None:
    """Allow replacing ``path`` only if it is absent or a completed Spark output.

    A completed output folder holds the ``_SUCCESS`` marker Spark writes
    last, or, for a table partitioned by ``partition_col``, that partition
    layout; anything else (an input, a hand-made folder) is refused rather
    than deleted.
    """
    try:
        existing = spark.read.text(path)
    except AnalysisException:
        return
    if partition_col and partition_col in existing.columns:
        return
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        raise ValueError(f"refusing to replace {path!r}: it is not an earlier job output")


def _writer(df: DataFrame, path: str, replace: bool):
    if replace:
        check_replaceable(df.sparkSession, path)
    return df.write.mode("overwrite" if replace else "errorifexists")


def write_lines(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Write a ``line`` column as text part files.

    With ``replace`` an earlier output in ``path`` is replaced (see
    :func:`check_replaceable`); without it an existing ``path`` is an error.
    """
    _writer(lines, path, replace).text(path)


def write_keyed_report(df: DataFrame, keys: list[str], value: str, path: str,
                       replace: bool = False) -> None:
    """Write ``JSON key <tab> JSON value`` lines as a text report."""
    write_lines(keyed_report_lines(df, keys, value), path, replace)


def write_delimited_report(df: DataFrame, cols: list[str], path: str, replace: bool = False,
                           sep: str = ",") -> None:
    """Write comma-joined, unquoted, headerless part files in the row order of ``df``."""
    write_lines(delimited_report_lines(df, cols, sep), path, replace)


def write_table(df: DataFrame, path: str, replace: bool = False,
                partition_by: list[str] | None = None) -> None:
    """Write a typed table as Parquet with the DataFrame's fixed schema."""
    writer = _writer(df, path, replace)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_corpus_files(corpus: DataFrame, folder: str) -> None:
    """Write each source's lines as its own text file set under ``folder/source=NAME``.

    Lines are written in ``line_no`` order. Dynamic partition overwrite
    replaces only the sources present in ``corpus``, so a re-fetched book
    replaces the older file of that name and leaves the others alone.
    Each source's lines come from one fetched body, so grouping a source
    into one task is bounded by the largest body.
    """
    check_replaceable(corpus.sparkSession, folder, partition_col="source")
    (corpus.repartition("source").sortWithinPartitions("source", "line_no")
     .select("source", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source").text(folder))
