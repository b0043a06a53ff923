"""Editors who keep undoing others' changes on one page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import parse_change_time

#: Tags that mark a change as a revert.
REVERT_TAGS = ["mw-undo", "mw-rollback", "mw-manual-revert"]


def edit_wars(changes: DataFrame, allowed: int = 3, hours: int = 24) -> DataFrame:
    """Editors with more than ``allowed`` reverts on one page within ``hours``: one row per page and editor.

    ``changes`` has one row per change.  Reverts by hidden editors, and those without a
    page, don't count.  ``reverts`` counts all of an editor's reverts on the page,
    ``most_in_24h`` the most within such a time, and ``first_breach`` is when there were
    first too many.
    """
    reverts = changes.where(
        F.arrays_overlap("tags", F.array(*map(F.lit, REVERT_TAGS))) & F.col("user").isNotNull() & (F.col("pageid") != 0)
    ).select("pageid", "user", parse_change_time("timestamp").alias("t"))
    # times are whole seconds; the last hours leave out the moment exactly that long ago
    seconds = F.unix_seconds(F.col("t").cast("timestamp"))
    recent = Window.partitionBy("pageid", "user").orderBy(seconds).rangeBetween(1 - hours * 3600, 0)
    counted = reverts.withColumn("recent", F.count(F.lit(1)).over(recent))
    return (
        counted.groupBy("pageid", "user")
        .agg(
            F.count(F.lit(1)).alias("reverts"),
            F.max("recent").alias("most_in_24h"),
            F.min(F.when(F.col("recent") > allowed, F.col("t"))).alias("first_breach"),
        )
        .where(F.col("most_in_24h") > allowed)
    )
