"""Slot models over a change table: the busiest slots and their relatives.

Each model is a ``DataFrame -> DataFrame`` function over a change table that
has an ISO text ``timestamp`` column.  Only that column is read, so on
Parquet the scan's ``ReadSchema`` holds a single field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import calendar_day, parse_change_time
from tidemark.operators.pages import page_titles
from tidemark.operators.ranking import max_with_ties, rank_by, top_k_with_ties
from tidemark.operators.slots import assign_slots, rolling_window_counts, slot_counts
from tidemark.plans.chain import Model

SLOT_COLUMNS = ["time_slot_start", "time_slot_end", "num_changes"]


def _times(changes: DataFrame, text_col: str = "timestamp") -> DataFrame:
    return changes.select(parse_change_time(text_col).alias("change_time"))


def change_slot_counts(changes: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Rows per non-empty 15-minute slot, with the 30-minute end label."""
    return slot_counts(_times(changes, text_col))


def ranked_slots(changes: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Every non-empty slot with its rank by count, ties sharing a rank."""
    return rank_by(change_slot_counts(changes, text_col), "num_changes")


def busiest_slots(changes: DataFrame, k: int = 3, text_col: str = "timestamp") -> DataFrame:
    """Slots of rank 1 to ``k`` by number of changes, ties included."""
    return top_k_with_ties(change_slot_counts(changes, text_col), "num_changes", k).select(*SLOT_COLUMNS)


def busiest_slot(changes: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Every slot tied for the largest number of changes."""
    return max_with_ties(change_slot_counts(changes, text_col), "num_changes").select(*SLOT_COLUMNS)


def busiest_slots_per_day(changes: DataFrame, k: int = 3, text_col: str = "timestamp") -> DataFrame:
    """The busiest-slots answer per calendar day of the slot start, with rank."""
    counts = change_slot_counts(changes, text_col).withColumn("day", calendar_day("time_slot_start"))
    return top_k_with_ties(counts, "num_changes", k, partition_by=["day"], keep_rank=True).select(
        "day", *SLOT_COLUMNS, "rank"
    )


def slot_counts_by_type(changes: DataFrame, type_col: str = "type", text_col: str = "timestamp") -> DataFrame:
    """Rows per (slot, change type)."""
    times = changes.select(F.col(type_col).alias("type"), parse_change_time(text_col).alias("change_time"))
    return slot_counts(times, by=("type",)).select("time_slot_start", "type", "num_changes")


def busiest_rolling_windows(changes: DataFrame, k: int = 3, text_col: str = "timestamp") -> DataFrame:
    """True 30-minute windows sliding by 15 minutes, ranks 1 to ``k`` with ties."""
    windows = rolling_window_counts(_times(changes, text_col))
    return top_k_with_ties(windows, "num_changes", k).select("window_start", "window_end", "num_changes")


def busiest_slots_by_key(changes: DataFrame, key: str, k: int = 3, text_col: str = "timestamp") -> DataFrame:
    """The busiest-slots answer computed per value of ``key`` (a wiki, say)."""
    times = changes.select(key, parse_change_time(text_col).alias("change_time"))
    counts = slot_counts(times, by=(key,))
    return top_k_with_ties(counts, "num_changes", k, partition_by=[key]).select(key, *SLOT_COLUMNS)


def pages_of_slots(changes: DataFrame, slots: DataFrame, page_records: DataFrame) -> DataFrame:
    """Changes per slot of ``slots`` and page, with the page's share of the slot and its current title."""
    rows = assign_slots(changes.select("pageid", parse_change_time("timestamp").alias("change_time")))
    totals = slots.select("time_slot_start", F.col("num_changes").alias("total"))
    counts = rows.join(totals, "time_slot_start").groupBy("time_slot_start", "total", "pageid").agg(
        F.count(F.lit(1)).alias("num_changes")
    )
    return counts.join(page_titles(page_records), "pageid", "left").select(
        "time_slot_start", "pageid", "num_changes", (F.col("num_changes") / F.col("total")).alias("share"), "page_title"
    )


def peak_models(changes: DataFrame, page_records: DataFrame, k: int = 3) -> list[Model]:
    """Models that explain the activity peaks: slot counts, the busiest slots, and their pages."""
    checks = {"time_slot_start": ["unique", "not_null"]}
    return [
        Model("peak_slot_counts", lambda spark: change_slot_counts(changes), checks=checks),
        Model(
            "peak_slots",
            lambda spark: top_k_with_ties(spark.table("peak_slot_counts"), "num_changes", k).select(*SLOT_COLUMNS),
            "table", "analytics", checks,
        ),
        Model(
            "peak_slot_pages",
            lambda spark: pages_of_slots(changes, spark.table("analytics.peak_slots"), page_records),
            "table", "analytics",
        ),
    ]
