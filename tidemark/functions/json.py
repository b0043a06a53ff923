"""JSON helpers for list cells and raw records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Element type of a page record's revision list, fields in stored order.
REVISION_TYPE = "struct<revid:bigint,parentid:bigint,user:string,timestamp:string,comment:string>"


def json_text(c: Column | str) -> Column:
    """Compact JSON text of an array, struct or map cell; null stays null.

    Spark's generator writes no spaces, keeps non-ASCII characters as they
    are and escapes only what JSON requires.  Null struct fields are written
    as ``null`` so every object carries the same keys.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.to_json(col, {"ignoreNullFields": "false"})


def has_key(record: Column, key: str) -> Column:
    """True when a parsed JSON object (a map) has ``key``, whatever its value."""
    return F.coalesce(F.map_contains_key(record, F.lit(key)), F.lit(False))


def join_ids(ids: Column | str, sep: str = "|") -> Column:
    """Ids as decimal text joined by ``sep`` in list order."""
    col = F.col(ids) if isinstance(ids, str) else ids
    return F.array_join(col.cast("array<string>"), sep)
