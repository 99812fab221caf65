"""Ranking operators with deterministic tie-breaking.

Every ranking orders by a score and then by explicit tie-break columns,
and numbers rows with ``row_number`` so a tie never adds rows at a cut.

* A global top-k becomes ``TakeOrderedAndProject``: each task keeps its own
  k best rows and only those reach the final merge.
* A top-k per group becomes a window with a group limit, which Spark also
  applies before the shuffle, so a group holding a third of all rows
  still ships at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(score: str | list[str], tiebreak: list[str]) -> list[Column]:
    scores = [score] if isinstance(score, str) else list(score)
    return [F.col(s).desc() for s in scores] + [F.col(t).asc() for t in tiebreak]


def top_k(df: DataFrame, score: str, k: int, tiebreak: list[str]) -> DataFrame:
    """The ``k`` highest-scoring rows, ties broken by ``tiebreak`` ascending."""
    return df.orderBy(*_order(score, tiebreak)).limit(k)


def top_k_per_group(df: DataFrame, keys: list[str], score: str, k: int,
                    tiebreak: list[str], rank_col: str | None = None) -> DataFrame:
    """At most ``k`` best rows per group; ``rank_col`` (if given) holds 1..k."""
    w = Window.partitionBy(*keys).orderBy(*_order(score, tiebreak))
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def best_per_group(df: DataFrame, keys: list[str], score: str, tiebreak: list[str]) -> DataFrame:
    """Arg-max: exactly one row per group."""
    return top_k_per_group(df, keys, score, 1, tiebreak)


def rank_within(df: DataFrame, keys: list[str], score: str, tiebreak: list[str],
                rank_col: str = "rank") -> DataFrame:
    """Number every row of each group 1, 2, 3, ... by score, without gaps or shared ranks."""
    w = Window.partitionBy(*keys).orderBy(*_order(score, tiebreak))
    return df.withColumn(rank_col, F.row_number().over(w))


def sort_bounded(df: DataFrame, keys: list) -> DataFrame:
    """Total sort of a result bounded by a calendar or category span.

    For results whose size does not grow with the data (one row per year,
    per hour of day, per sector and year), one partition sorted in place
    avoids the sampling job and exchange of a range sort. Results that grow
    with the data (one row per file or symbol) use ``orderBy``.
    """
    return df.coalesce(1).sortWithinPartitions(*keys)
