"""Choosing documents by a list of ids without moving their texts where the list is short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir

#: Ids that may be broadcast (8 MB); longer lists are joined by shuffling.
BROADCAST_IDS = 1_000_000


def stored(rows: DataFrame) -> DataFrame:
    """A table of ids, written once; broadcast in joins if it has at most ``BROADCAST_IDS`` rows."""
    path = fresh_dir(rows.sparkSession, "ids")
    rows.write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    return F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows


def with_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``."""
    return docs.join(stored(ids), id_col, "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``ids``; null ids stay."""
    return docs.join(stored(ids), id_col, "left_anti")
