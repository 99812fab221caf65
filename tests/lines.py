"""Build small raw line tables in the shape the loaders read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstat.sources.tables import SCHEMAS


def line_table(spark: SparkSession, table: str, files: dict[str, list[str]],
               first_id: int = 0) -> DataFrame:
    """A raw line table with one row per line of each file, ids in file order."""
    rows, line_id = [], first_id
    for path, lines in files.items():
        for no, line in enumerate(lines, start=1):
            rows.append((line_id, path, no, line))
            line_id += 1
    return spark.createDataFrame(rows, SCHEMAS[table])
