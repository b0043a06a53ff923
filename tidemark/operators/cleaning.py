"""Cleaning: list cells to text, duplicate removal, duplicate counts, null fill.

The loader's cleaning step is, in this order: turn list cells into text,
count and remove repeated rows, then replace null text with ``""``.  Each
step is a plain DataFrame transformation; ``clean_table`` chains them.
Rows that may be equal are brought together first and compared then, so that
a task holds the rows of one shuffle partition, however large its input file is.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import json_text

log = logging.getLogger(__name__)

# Rows that a partition gets on average, at most, where equal rows are brought together.
ROWS_TOGETHER = 1 << 18

# Arrival position of a change row: the scan range, the feed page, the index.
ARRIVAL_ORDER = ("range_start", "page_no", "pos")


def _nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ArrayType, T.StructType, T.MapType))


def stringify_arrays(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn list, struct and map cells into compact JSON text.

    ``columns`` limits the change to those columns; by default every nested
    column is converted.  Nulls stay null; an empty list becomes ``[]``.
    """
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if _nested(f.dataType)
    }
    return df.select(
        [json_text(F.col(f.name)).alias(f.name) if f.name in targets else F.col(f.name)
         for f in df.schema.fields]
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in floating columns into null, so NaN and null compare equal."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    if not floats:
        return df
    return df.select(
        [F.nanvl(F.col(c), F.lit(None)).alias(c) if c in floats else F.col(c) for c in df.columns]
    )


def _known_columns(df: DataFrame, **chosen: Sequence[str] | None) -> None:
    """Raise if an argument names no column at all or columns that ``df`` lacks."""
    if empty := [name for name, columns in chosen.items() if columns is not None and not columns]:
        raise ValueError(f"no columns given for {', '.join(empty)}")
    if unknown := sorted({c for columns in chosen.values() for c in columns or ()} - set(df.columns)):
        raise ValueError(f"unknown columns: {', '.join(unknown)}")


def bring_together(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` shuffled so that rows equal on ``columns`` are in one partition.

    Grouping by these columns then needs no other shuffle.  Without this, each
    task that reads a file first groups or sorts all of the file's rows in
    memory, which saves little where most rows differ.  Columns whose equal
    values may have different hashes leave ``df`` as it is.

    The rows are counted first, which for a stored table reads its metadata only.
    Where the session's number of shuffle partitions would give each of them more
    than ``ROWS_TOGETHER``, there are more partitions, so that a task needs no more
    memory when the table grows.
    """
    types = " ".join(df.schema[c].dataType.simpleString() for c in columns)
    if re.search("float|double|map|variant|collate", types):
        return df
    needed = 0 if df.isStreaming else math.ceil(df.count() / ROWS_TOGETHER)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(needed, *columns) if needed > usual else df.repartition(*columns)


def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per group of rows equal on ``subset`` (default: all columns).

    Nulls compare equal; lists compare element by element.  With a subset the
    surviving row of a group is arbitrary, so use :func:`dedup_keep_first`
    when the choice matters.
    """
    _known_columns(df, subset=subset)
    columns = list(subset or df.columns)
    return bring_together(df, columns).dropDuplicates(columns)


def dedup_keep_first(df: DataFrame, subset: Sequence[str], order_by: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Keep the first row of each ``subset`` key by ``order_by`` ascending.

    Planned as a windowed ``row_number`` per key.
    """
    _known_columns(df, subset=subset, order_by=order_by)
    w = Window.partitionBy(*subset).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return bring_together(df, subset).withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedup_keep_last(
    df: DataFrame, subset: Sequence[str], order_by: Sequence[str] = ARRIVAL_ORDER, together: Sequence[str] | None = None
) -> DataFrame:
    """Keep the last row of each ``subset`` key by ``order_by``.

    ``together`` names those columns of ``subset`` by which rows are shuffled, by default all.
    """
    _known_columns(df, subset=subset, order_by=order_by)
    w = Window.partitionBy(*subset).orderBy(*[F.col(c).desc_nulls_first() for c in order_by])
    return bring_together(df, together or subset).withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def duplicate_count(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One row, ``duplicates``: rows minus distinct values of ``subset``.

    Three equal rows count as two.  Nulls compare equal (a grouping, not a
    distinct count, which would skip them).
    """
    _known_columns(df, subset=subset)
    columns = list(subset or df.columns)
    return (
        bring_together(df, columns).groupBy(*columns).count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicates"))
    )


def fill_nulls(df: DataFrame, value: str = "", as_text: bool = False) -> DataFrame:
    """Replace nulls in string columns with ``value``; typed nulls stay.

    With ``as_text`` every column is cast to text first, so every null is
    filled, as a loader that stores everything as text would.
    """
    if as_text:
        df = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.select(
        [F.coalesce(F.col(c), F.lit(value)).alias(c) if c in strings else F.col(c) for c in df.columns]
    )


def clean_table(
    df: DataFrame,
    subset: Sequence[str] | None = None,
    order_by: Sequence[str] | None = None,
    log_duplicates: bool = False,
    label: str = "table",
) -> DataFrame:
    """The loader's cleaning chain: stringify lists, deduplicate, fill null text.

    With no subset, rows equal in every column are kept once.  With a subset
    and ``order_by`` the first row per key is kept.  Rows that differ only by
    null versus ``""`` both survive, since the fill runs last.  With
    ``log_duplicates`` the surplus-row count is computed and logged (one
    extra aggregation job).
    """
    flat = nan_to_null(stringify_arrays(df))
    if log_duplicates:
        n = duplicate_count(flat, subset).first()["duplicates"]
        log.info("%s: %d duplicate rows", label, n)
    if subset is None or order_by is None:
        deduped = dedup_rows(flat, subset)
    else:
        deduped = dedup_keep_first(flat, subset, order_by)
    return fill_nulls(deduped)
