"""Comparing two versions of a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_versions(old: DataFrame, new: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """One row per ``key`` on which the two versions differ: what happened to it, and in which columns.

    ``status`` is ``removed``, ``added`` or ``changed``; ``changed_columns`` lists the
    differing columns by name where it is ``changed``, and is null otherwise.  Columns
    in ``ignore`` don't count.  Nulls are equal to each other, and lists are compared
    in order.  Each version has one row per key and no null key.  A column that only
    one of them has counts as null in the other.
    """
    columns = sorted((set(old.columns) | set(new.columns)) - {key, *ignore})

    def side(df: DataFrame, name: str) -> DataFrame:
        values = [(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in columns]
        return df.select(key, F.struct(*values).alias(name))

    both = side(old, "_old").join(side(new, "_new"), key, "full")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"_old.`{c}`").eqNullSafe(F.col(f"_new.`{c}`")), F.lit(c)) for c in columns])
    )
    status = (
        F.when(F.col("_new").isNull(), F.lit("removed"))
        .when(F.col("_old").isNull(), F.lit("added"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    return (
        both.select(key, status.alias("status"), differing.alias("_differing"))
        .where("status is not null")
        .select(key, "status", F.when(F.col("status") == "changed", F.col("_differing")).alias("changed_columns"))
    )
