"""Streaming jobs over the landed tables read as streams.

Each job runs its query until every landed file is processed
(``availableNow``), then returns the stored result.  Checkpoints and
outputs live in a fresh folder below the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir
from tidemark.sources.landed import CHANGES_SCHEMA, PAGE_RECORDS_SCHEMA
from tidemark.sources.responses import FEED_PAGES_SCHEMA
from tidemark.streaming import changes as sc
from tidemark.streaming import ingest as si

DEDUP_COLUMNS = ["rcid", "type", "pageid", "user", "timestamp", "comment", "tags", "range_start", "page_no", "pos"]
INGEST_COLUMNS = ["wiki", "rcid", "type", "pageid", "title", "user", "timestamp", "comment", "tags"]
PAGE_COLUMNS = ["pageid", "title", "lastrevid", "length", "fetched_at"]


def _changes_stream(spark: SparkSession, folder: str) -> DataFrame:
    return sc.read_stream(spark, folder, "changes.parquet", CHANGES_SCHEMA)


def stream_slot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Slot counts kept current over the change table read as a stream."""
    root = fresh_dir(spark, "stream_slots")
    sc.stream_slot_counts(_changes_stream(spark, folder), f"{root}/counts", f"{root}/checkpoint")
    return sc.read_slot_counts(spark, f"{root}/counts")


def stream_busiest_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest slots ranked over stream-maintained slot counts."""
    root = fresh_dir(spark, "stream_slots")
    sc.stream_slot_counts(_changes_stream(spark, folder), f"{root}/counts", f"{root}/checkpoint")
    return sc.busiest_from_counts(sc.read_slot_counts(spark, f"{root}/counts"))


def stream_rolling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of 30-minute windows sliding by 15 minutes, kept by a stream."""
    root = fresh_dir(spark, "stream_windows")
    sc.stream_rolling_windows(_changes_stream(spark, folder), f"{root}/counts", f"{root}/checkpoint")
    return sc.read_rolling_windows(spark, f"{root}/counts")


def stream_dedup_changes(spark: SparkSession, folder: str) -> DataFrame:
    """First-arrived version of each change id, kept by a stream."""
    root = fresh_dir(spark, "stream_dedup")
    stream = _changes_stream(spark, folder).select(*DEDUP_COLUMNS)
    sc.stream_first_arrivals(stream, f"{root}/firsts", f"{root}/checkpoint", DEDUP_COLUMNS)
    return sc.read_first_arrivals(spark, f"{root}/firsts", DEDUP_COLUMNS)


def stream_ingest_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Feed responses ingested as they arrive; ranges load once complete."""
    root = fresh_dir(spark, "stream_ingest")
    stream = sc.read_stream(spark, folder, "feed_pages.parquet", FEED_PAGES_SCHEMA)
    si.stream_ingest_changes(spark, stream, root, f"{root}/checkpoint")
    si.incomplete_ranges(spark, root).write.mode("overwrite").parquet(f"{root}/incomplete_ranges")
    return si.materialize_changes(spark, root).select(*INGEST_COLUMNS)


def stream_page_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Page records merged into the page table as they stream in."""
    root = fresh_dir(spark, "stream_pages")
    stream = sc.read_stream(spark, folder, "page_records.parquet", PAGE_RECORDS_SCHEMA)
    sc.stream_page_upsert(spark, stream, f"{root}/state", f"{root}/checkpoint")
    state = sc.read_page_state(spark, f"{root}/state")
    return state.where(F.col("missing").isNull()).select(*PAGE_COLUMNS)
