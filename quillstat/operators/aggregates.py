"""Aggregation building blocks.

All of these use Spark's two-phase aggregation: each task combines its own
rows per key before the shuffle, so a hot key costs one row per task in
the exchange, not one row per input line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def global_mean(df: DataFrame, col: str, name: str = "mean") -> DataFrame:
    """Ungrouped arithmetic mean; empty input gives no row rather than a NULL row."""
    return (df.agg(F.avg(col).alias(name), F.count(col).alias("_n"))
            .where("_n > 0").drop("_n"))
