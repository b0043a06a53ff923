"""Ranking and top-k with ties.

``rank`` leaves gaps after ties (1, 2, 2, 4) and "top k" keeps every row of
rank k or better, so ties can return more than k rows.  With ``k`` a literal,
Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so each task
forwards only its own best rows; the final sort sees a handful of rows even
when the ranked table is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    out: str = "rank",
) -> DataFrame:
    """Add ``rank`` by ``value`` (descending by default); no tie-breaker."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*partition_by).orderBy(order) if partition_by else Window.orderBy(order)
    return df.withColumn(out, F.rank().over(w))


def top_k_with_ties(
    df: DataFrame,
    value: str,
    k: int,
    partition_by: Sequence[str] = (),
    keep_rank: bool = False,
) -> DataFrame:
    """Rows whose rank by ``value`` (descending) is at most ``k``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = rank_by(df, value, partition_by).where(F.col("rank") <= F.lit(k))
    return ranked if keep_rank else ranked.drop("rank")


def max_with_ties(df: DataFrame, value: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` equals the largest value (of their partition)."""
    return top_k_with_ties(df, value, 1, partition_by)
