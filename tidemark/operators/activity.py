"""Activity reports over a landed change table.

All reports start from the rows as landed (repeats, re-fetched versions and
late arrivals included) and say which of those they count.  Distinct-change
counts group on ``(key, rcid)`` first and count afterwards, so a page or
editor holding a large share of the feed is spread over many tasks by the
first shuffle and reaches the second one as one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import (
    calendar_day,
    epoch_seconds,
    format_change_time,
    hour_floor,
    parse_change_time,
    plus_minutes,
)
from tidemark.operators.cleaning import ARRIVAL_ORDER, bring_together, dedup_keep_first
from tidemark.operators.ordering import number_rows
from tidemark.operators.ranking import top_k_with_ties

RECORD_COLUMNS = [
    "rcid", "type", "ns", "title", "pageid", "revid", "old_revid", "user", "userid", "bot", "minor",
    "oldlen", "newlen", "timestamp", "comment", "tags", "logtype", "logaction",
]


def change_times(changes: DataFrame) -> DataFrame:
    """Parsed change time and its ISO text round trip, per row."""
    return changes.select(
        "rcid", *ARRIVAL_ORDER, parse_change_time("timestamp").alias("change_time")
    ).withColumn("iso_text", format_change_time("change_time"))


def changes_in_window(changes: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows whose change time lies in ``[lo, hi]``, both ends inclusive.

    The bounds are zoneless ``yyyy-MM-dd HH:mm:ss`` text.  Because the text
    layout sorts like the time, the filter is also stated on the raw text,
    which Parquet can push down to skip row groups.
    """
    lo_ts = F.lit(lo).cast("timestamp_ntz")
    hi_ts = F.lit(hi).cast("timestamp_ntz")
    lo_text = lo.replace(" ", "T") + "Z"
    hi_text = hi.replace(" ", "T") + "Z"
    t = parse_change_time("timestamp")
    return changes.where(
        (F.col("timestamp") >= F.lit(lo_text)) & (F.col("timestamp") <= F.lit(hi_text)) & t.between(lo_ts, hi_ts)
    )


def range_order(changes: DataFrame) -> DataFrame:
    """Number rows within each scan range oldest first (time, rcid, page, pos).

    A busy range is numbered by many tasks (see :func:`number_rows`), not
    by one task holding the whole range.
    """
    t = parse_change_time("timestamp")
    rows = changes.select("range_start", "rcid", "timestamp", "page_no", "pos", t.alias("_t"))
    numbered = number_rows(rows, ["_t", "rcid", "page_no", "pos"], group_by=["range_start"])
    return numbered.select("range_start", F.col("seq").cast("int").alias("seq"), "rcid", "timestamp")


def late_changes(changes: DataFrame) -> DataFrame:
    """Rows that arrived with a range starting after the change, with the lag."""
    t = parse_change_time("timestamp")
    rows = changes.select("rcid", *ARRIVAL_ORDER, t.alias("change_time"))
    return rows.where(F.col("range_start") > F.col("change_time")).withColumn(
        "lag_seconds", epoch_seconds("range_start") - epoch_seconds("change_time")
    )


def hourly_changes_by_range(changes: DataFrame) -> DataFrame:
    """Rows per scan range, with late and early arrivals."""
    t = parse_change_time("timestamp")
    rows = changes.select("range_start", t.alias("change_time"))
    return rows.groupBy("range_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(hour_floor("change_time") < F.col("range_start"), 1)).alias("late"),
        F.count(F.when(F.col("change_time") > plus_minutes("range_start", 60), 1)).alias("early"),
    )


def boundary_duplicates(changes: DataFrame) -> DataFrame:
    """Changes returned by more than one scan range.

    ``on_boundary`` and ``change_time`` describe the first row by arrival.
    The first row is found with a struct ``min``, a partial aggregate, so
    the shuffle carries one row per rcid per task.
    """
    firsts = changes.groupBy("rcid").agg(
        F.countDistinct("range_start").alias("ranges"),
        F.min(F.struct(*ARRIVAL_ORDER, "timestamp")).alias("_first"),
    )
    t = parse_change_time(F.col("_first.timestamp"))
    return firsts.where(F.col("ranges") > 1).select(
        "rcid",
        "ranges",
        ((F.minute(t) == 0) & (F.second(t) == 0)).alias("on_boundary"),
        t.alias("change_time"),
    )


def rcid_conflicts(changes: DataFrame) -> DataFrame:
    """Change ids whose records (arrival columns aside) disagree between fetches."""
    # the rows of a change are in one partition, for both groupings
    versions = bring_together(changes.select(*RECORD_COLUMNS), ["rcid"]).dropDuplicates()
    return (
        versions.groupBy("rcid")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def distinct_changes_per(changes: DataFrame, key: str) -> DataFrame:
    """Distinct rcid and all rows per non-null ``key``."""
    per_change = (
        changes.where(F.col(key).isNotNull())
        .groupBy(key, "rcid")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return per_change.groupBy(key).agg(
        F.count(F.lit(1)).alias("num_changes"), F.sum("_rows").cast("long").alias("num_rows")
    )


def top_pages(changes: DataFrame, k: int = 10) -> DataFrame:
    """Pages of rank 1 to ``k`` by distinct changes, with ties and the rank."""
    counts = distinct_changes_per(changes, "pageid").select("pageid", "num_changes")
    return top_k_with_ties(counts, "num_changes", k, keep_rank=True)


def editor_activity(changes: DataFrame) -> DataFrame:
    """Per editor name: distinct changes, any bot flag, first and last change."""
    t = parse_change_time("timestamp")
    rows = changes.where(F.col("user").isNotNull()).select("user", "rcid", "bot", t.alias("t"))
    per_change = rows.groupBy("user", "rcid").agg(
        F.max(F.col("bot").cast("int")).alias("_bot"), F.min("t").alias("_lo"), F.max("t").alias("_hi")
    )
    return per_change.groupBy("user").agg(
        F.count(F.lit(1)).alias("num_changes"),
        F.coalesce(F.max("_bot") == 1, F.lit(False)).alias("any_bot"),
        F.min("_lo").alias("first_change"),
        F.max("_hi").alias("last_change"),
    )


def changes_by_tag(changes: DataFrame) -> DataFrame:
    """Distinct changes carrying each tag; null and empty lists add nothing."""
    tagged = changes.select("rcid", F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    return tagged.dropDuplicates(["tag", "rcid"]).groupBy("tag").agg(F.count(F.lit(1)).alias("num_changes"))


def daily_change_summary(changes: DataFrame) -> DataFrame:
    """Per day over the first-arrived version of each change.

    Distinct pages and editors are exact counts (nulls skipped); Spark
    plans both with one expand-and-aggregate pass over the first rows.
    """
    firsts = dedup_keep_first(
        changes.select("rcid", "pageid", "user", "bot", "timestamp", *ARRIVAL_ORDER), ["rcid"]
    ).select("pageid", "user", "bot", calendar_day(parse_change_time("timestamp")).alias("day"))
    return firsts.groupBy("day").agg(
        F.count(F.lit(1)).alias("num_changes"),
        F.countDistinct("pageid").alias("distinct_pages"),
        F.countDistinct("user").alias("distinct_users"),
        (F.count(F.when(F.col("bot"), 1)) / F.count(F.lit(1))).cast("double").alias("bot_share"),
    )


def page_size_changes(changes: DataFrame) -> DataFrame:
    """Bytes added and removed per page, over the first-arrived version of each change.

    Only changes that carry both sizes count (log rows carry none).
    ``bytes_added`` sums positive size differences, ``bytes_removed`` the
    magnitude of negative ones, ``net_bytes`` their difference.
    """
    firsts = dedup_keep_first(
        changes.select("rcid", "pageid", "oldlen", "newlen", *ARRIVAL_ORDER), ["rcid"]
    ).where(F.col("pageid").isNotNull() & F.col("oldlen").isNotNull() & F.col("newlen").isNotNull())
    delta = F.col("newlen") - F.col("oldlen")
    return firsts.groupBy("pageid").agg(
        F.count(F.lit(1)).alias("num_changes"),
        F.sum(F.greatest(delta, F.lit(0))).cast("long").alias("bytes_added"),
        F.sum(F.greatest(-delta, F.lit(0))).cast("long").alias("bytes_removed"),
        F.sum(delta).cast("long").alias("net_bytes"),
    )


def hourly_activity_profile(changes: DataFrame) -> DataFrame:
    """Changes per hour of the day and change type, first-arrived versions only.

    Shows the feed's daily cycle; ``share`` is the hour's part of that
    type's changes.
    """
    firsts = dedup_keep_first(changes.select("rcid", "type", "timestamp", *ARRIVAL_ORDER), ["rcid"])
    per_hour = firsts.groupBy(
        F.hour(parse_change_time("timestamp")).alias("hour"), "type"
    ).agg(F.count(F.lit(1)).alias("num_changes"))
    total = Window.partitionBy("type")
    return per_hour.withColumn("share", (F.col("num_changes") / F.sum("num_changes").over(total)).cast("double"))
