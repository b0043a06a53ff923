"""Turning record batches into tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def records_to_table(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse a column of JSON object text into typed columns; absent keys give null.

    The schema is explicit (a DDL string), so every batch gets the same
    columns and types whatever keys its first records happen to carry.
    """
    parsed = F.from_json(F.col(column), schema, {"mode": "PERMISSIVE"})
    return df.select(parsed.alias("_r")).select("_r.*")


def concat_batches(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack batches by column name; a column missing from a batch is null there.

    Repeated rows are kept.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
