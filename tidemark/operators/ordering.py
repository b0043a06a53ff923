"""Numbering rows in order without putting a whole group in one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group
to one task, which breaks down when one group (a busy hour, a hot page)
holds a large share of the data.  :func:`number_rows` gives the same
numbers with the work spread by value ranges instead:

1. range-partition on ``(g, o)`` and sort within partitions, so a hot group
   is cut across many tasks, each holding a contiguous run of the order;
2. tag each row with ``monotonically_increasing_id``, which grows with the
   row's position inside its partition;
3. per (partition, group) take the count and the smallest id: one row per
   pair, at most (partitions + groups) rows;
4. turn the counts into each pair's starting number with a running sum per
   group over that small table, and add each row's position.

The sorted, tagged rows are checkpointed once (a reliable checkpoint in the
shared folder), so both uses read the same ids and a lost executor cannot
renumber them.  Pass only the columns needed.  Rows tied on every sort key
must be interchangeable (equal rows), as they are for a key that
identifies a row up to copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
    out: str = "seq",
    partitions: int | None = None,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``out``: 1, 2, 3, ... within each group, in ``order_by`` order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keys = [F.col(g) for g in group_by] + order_cols
    ensure_checkpoint_dir(spark)
    # materialised once: the ids must be the same rows' ids in both uses
    # below, whatever the optimizer does to sorts or partition coalescing
    sorted_rows = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    pair = ["_pid", *group_by]
    starts = sorted_rows.groupBy(*pair).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group_by).orderBy("_pid") if group_by else Window.orderBy("_pid")
    offsets = starts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(*pair, "_first", "_before")
    # one row per (partition, group) pair, at most partitions + groups rows;
    # broadcast after checking that count, a plain join beyond the limit
    offsets = offsets.checkpoint()
    small = offsets.count() <= broadcast_rows
    numbered = sorted_rows.join(F.broadcast(offsets) if small else offsets, pair)
    return numbered.withColumn(
        out, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long")
    ).drop("_pid", "_mid", "_first", "_before")
