"""Comparing a Spark result with rows from DuckDB, as multisets."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("changes", "page_records", "lookup_pages", "feed_pages")


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, oracle_rows, limit: int = 5) -> str:
    a, b = as_bag(spark_rows), as_bag(oracle_rows)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_oracle = list((b - a).elements())[:limit]
    return (
        f"spark rows={sum(a.values())} oracle rows={sum(b.values())}\n"
        f"only in spark: {only_spark}\nonly in oracle: {only_oracle}"
    )
