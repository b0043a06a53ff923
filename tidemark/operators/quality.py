"""Data-quality checks.  Each returns its violations; no rows means a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.cleaning import bring_together


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in more than one row, with ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str, identify_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` is null, shown by ``identify_by`` (default: all columns)."""
    cols = list(identify_by) or df.columns
    return df.where(F.col(column).isNull()).select(*cols)


def check_counts(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Failure counts of the unique and not-null checks on ``column``, in one pass.

    ``unique`` counts distinct non-null values occurring more than once;
    ``not_null`` counts null rows.  Equal values are brought together first, in
    more partitions for a larger table, so that a task counts a bounded number of them.
    """
    per_value = bring_together(df.select(column), [column]).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    totals = per_value.agg(
        F.count(F.when(F.col(column).isNotNull() & (F.col("n") > 1), 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("not_null"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.explode(
            F.array(
                F.struct(F.lit("unique").alias("check"), F.col("unique").alias("failures")),
                F.struct(F.lit("not_null").alias("check"), F.col("not_null").alias("failures")),
            )
        ).alias("c"),
    ).select("table_name", "c.check", F.col("c.failures").cast("long").alias("failures"))
