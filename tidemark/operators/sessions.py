"""Sessions: an editor's changes grouped where they follow each other closely.

A busy bot can hold a large share of a feed and may never pause, so no task
takes all changes of an editor.  Changes are first joined into sessions within
each day; only these few spans are then ordered over all days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import calendar_day, parse_change_time, plus_minutes
from tidemark.operators.cleaning import ARRIVAL_ORDER, dedup_keep_first


def join_spans(spans: DataFrame, keys: list[str], gap_minutes: int, out: str) -> DataFrame:
    """Add ``out``, the start of the session that each span (``first``, ``last``) belongs to.

    Spans of the same ``keys`` don't overlap.  One that starts more than
    ``gap_minutes`` after the last one's end opens a new session.
    """
    w = Window.partitionBy(*keys).orderBy("first")
    before = spans.withColumn("_before", F.lag("last").over(w))
    opens = F.col("_before").isNull() | (F.col("first") > plus_minutes("_before", gap_minutes))
    opened = before.withColumn("_opened", F.when(opens, F.col("first")))
    return opened.withColumn(out, F.max("_opened").over(w)).drop("_before", "_opened")


def editing_sessions(changes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session of each named editor, over first-arrived versions of changes."""
    firsts = dedup_keep_first(changes.select("rcid", "user", "pageid", "timestamp", *ARRIVAL_ORDER), ["rcid"])
    time = parse_change_time("timestamp")
    moments = firsts.where(F.col("user").isNotNull()).select(
        "user", "pageid", time.alias("first"), time.alias("last"), calendar_day(time).alias("day")
    )
    within_day = join_spans(moments, ["user", "day"], gap_minutes, "part")
    per_page = within_day.groupBy("user", "part", "pageid").agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("n"))

    parts = per_page.groupBy("user", "part").agg(F.max("last").alias("last")).withColumn("first", F.col("part"))
    sessions = join_spans(parts, ["user"], gap_minutes, "session_start").select("user", "part", "session_start")
    return (
        per_page.join(sessions, ["user", "part"])
        .groupBy("user", "session_start", "pageid")
        .agg(F.max("last").alias("last"), F.sum("n").alias("n"))
        .groupBy("user", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("n").alias("num_changes"),
            F.count("pageid").alias("distinct_pages"),
        )
    )
