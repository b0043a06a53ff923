"""Lookup keys: the feed's distinct page ids, grouped into request batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import join_ids
from tidemark.operators.ordering import number_rows


def key_batches(keys: DataFrame, key: str = "pageid", batch_size: int = 50) -> DataFrame:
    """Group distinct keys into batches of at most ``batch_size``.

    Keys are numbered in key order in parallel (:func:`number_rows`), and
    key number ``i`` goes to batch ``(i - 1) // batch_size``: every key lands
    in exactly one batch, all batches are full but the last, so there are
    exactly ``ceil(n / batch_size)`` requests.  No task holds more than one
    range partition of keys and no group more than ``batch_size`` ids.
    """
    distinct = keys.where(F.col(key).isNotNull()).select(key).distinct()
    numbered = number_rows(distinct, [key])
    batches = numbered.groupBy(F.floor((F.col("seq") - 1) / batch_size).alias("batch_id")).agg(
        F.array_sort(F.collect_list(key)).alias("ids")
    )
    return batches.select(F.col("batch_id").cast("long").alias("batch_id"), "ids", join_ids("ids").alias("request"))
