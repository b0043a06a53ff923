"""The extract-and-load run over landed responses, and the loaders.

Raw responses are parsed once into a staging table (the parse result, plus
the raw body of bad responses only); every later step reads that table,
so JSON is never parsed twice and a retried task re-reads Parquet instead
of re-parsing or re-fetching.  Cleaned tables are written once, each row
once, replacing any old table.

All outputs of a run live below one ``root`` folder::

    root/staging_feed      parsed feed responses
    root/staging_lookup    parsed lookup responses
    root/changes           cleaned change table
    root/pages             cleaned page table
    root/quarantine_feed   bad feed responses, body included
    root/quarantine_lookup bad lookup responses, body included
    root/range_report      per range: attempts, picked attempt, records, last page
    root/missing_pages     pages a lookup marked missing
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import has_key
from tidemark.operators.cleaning import ARRIVAL_ORDER, clean_table, dedup_keep_last, dedup_rows, fill_nulls, stringify_arrays
from tidemark.operators.ranges import split_spans
from tidemark.operators.pages import latest_records
from tidemark.sinks.buckets import PLACE, BucketedTable
from tidemark.sinks.tables import VersionedTable, write_append, write_replace
from tidemark.sources.feed import RANGE_KEY, loaded_changes, pick_attempts
from tidemark.sources.responses import (
    PAGE_FIELDS,
    change_record_columns,
    page_record_columns,
    parse_feed_responses,
    parse_lookup_responses,
)

log = logging.getLogger(__name__)

CHANGE_RECORD_COLUMNS = [
    "rcid", "type", "ns", "title", "pageid", "revid", "old_revid", "user", "userid", "bot", "minor",
    "oldlen", "newlen", "timestamp", "comment", "tags", "logtype", "logaction",
]
PAGE_TABLE_COLUMNS = [name for name, _ in PAGE_FIELDS] + ["revisions"]


def stage_feed(feed_pages: DataFrame, path: str) -> DataFrame:
    """Parse feed responses once and land the result; bodies kept for bad ones only.

    Records are stored as typed structs, so every field is its own Parquet
    column and later steps read only the fields they use; ``n_records`` is
    stored beside them, so judging attempts never reads the records.
    """
    parsed = parse_feed_responses(feed_pages.withColumn("_raw", F.col("body")))
    typed = F.transform("records", lambda r: F.struct(*change_record_columns(r)))
    staged = (
        parsed.withColumn("bad_body", F.when(F.col("reason").isNotNull(), F.col("_raw")))
        .withColumn("n_records", F.size("records"))
        .withColumn("records", typed)
        .drop("_raw")
    )
    return write_replace(staged, path)


def stage_lookup(lookup_pages: DataFrame, path: str) -> DataFrame:
    """Parse lookup responses once and land the result; bodies kept for bad ones only."""
    parsed = parse_lookup_responses(lookup_pages.withColumn("_raw", F.col("body")))
    staged = parsed.withColumn("bad_body", F.when(F.col("reason").isNotNull(), F.col("_raw"))).drop("_raw")
    return write_replace(staged, path)


def bad_feed_responses(staged: DataFrame) -> DataFrame:
    """Staged feed responses that are not good, with reason and body."""
    return staged.where(F.col("reason").isNotNull()).select(
        F.lit("feed").alias("source"),
        F.col("response_id").alias("id"),
        "wiki",
        "range_start",
        "attempt",
        "page_no",
        "http_status",
        "reason",
        F.col("bad_body").alias("body"),
    )


def clean_changes(rows: DataFrame) -> DataFrame:
    """Rows equal in every column kept once, then null text filled with ``""``."""
    return fill_nulls(dedup_rows(stringify_arrays(rows)))


def page_lookup_records(staged_lookup: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """One row per record of every good lookup response, with ``is_missing`` and the response's ``keep`` columns."""
    entries = staged_lookup.where(F.col("reason").isNull()).select(
        *keep, F.explode("pages").alias("page_key", "_rec")
    )
    rec = F.col("_rec")
    return entries.select(
        *keep,
        "page_key",
        has_key(rec, "missing").alias("is_missing"),
        *page_record_columns(rec),
    )


def clean_pages(records: DataFrame) -> DataFrame:
    """Found page records, rows equal in every column kept once, null text filled."""
    found = records.where(~F.col("is_missing")).select(*PAGE_TABLE_COLUMNS)
    return fill_nulls(found.dropDuplicates())


def missing_page_report(records: DataFrame) -> DataFrame:
    """Lookup records that are missing markers, with the request that returned them."""
    return records.where(F.col("is_missing")).select("request_id", "page_key", "pageid", "title")


@dataclass
class ChangeIngest:
    """What a change ingest stored: the table, its reports and the staged responses."""
    changes: DataFrame
    skipped: DataFrame
    quarantine: DataFrame
    range_counts: DataFrame
    staged: DataFrame
    picks: DataFrame


def ingest_changes(feed_pages: DataFrame, root: str) -> ChangeIngest:
    """Landed feed responses to the cleaned change table (with ``wiki``)."""
    staged = stage_feed(feed_pages, f"{root}/staging_feed")
    # one report row per landed range: attempts, the picked attempt, its
    # record count and the last landed page; skipped ranges and record
    # counts are views of it
    picks = write_replace(pick_attempts(staged), f"{root}/range_report")
    quarantine = write_replace(bad_feed_responses(staged), f"{root}/quarantine_feed")
    skipped = picks.where(F.col("picked").isNull()).select(*RANGE_KEY, "attempts")
    counts = picks.where(F.col("picked").isNotNull()).select(*RANGE_KEY, F.col("picked_records").alias("records"))
    log.info("range report with skipped ranges written to %s/range_report", root)
    changes = write_replace(clean_changes(loaded_changes(staged, picks)), f"{root}/changes")
    return ChangeIngest(changes, skipped, quarantine, counts, staged, picks)


@dataclass
class PageIngest:
    """What a page ingest stored: the table, the missing-page report and quarantine."""
    pages: DataFrame
    missing: DataFrame
    quarantine: DataFrame
    staged: DataFrame


def ingest_pages(lookup_pages: DataFrame, root: str) -> PageIngest:
    """Landed lookup responses to the cleaned page table of existing pages."""
    staged = stage_lookup(lookup_pages, f"{root}/staging_lookup")
    quarantine = write_replace(
        staged.where(F.col("reason").isNotNull()).select(
            F.lit("lookup").alias("source"),
            F.col("request_id").alias("id"),
            "http_status",
            "reason",
            F.col("bad_body").alias("body"),
        ),
        f"{root}/quarantine_lookup",
    )
    records = page_lookup_records(staged)
    missing = write_replace(missing_page_report(records), f"{root}/missing_pages")
    pages = write_replace(clean_pages(records), f"{root}/pages")
    return PageIngest(pages, missing, quarantine, staged)


def ingest(feed_pages: DataFrame, lookup_pages: DataFrame, root: str) -> DataFrame:
    """The whole run: both tables loaded, and the row count of every stage."""
    ch = ingest_changes(feed_pages, root)
    pg = ingest_pages(lookup_pages, root)
    good_lookup = pg.staged.where(F.col("reason").isNull())
    lookup_records = good_lookup.select(F.explode("pages").alias("k", "rec"))

    def totals(df: DataFrame, **stages: Column) -> DataFrame:
        """All counts of one table from a single pass, one row per stage."""
        counted = df.agg(*[count.cast("long").alias(stage) for stage, count in stages.items()])
        return counted.unpivot([], list(stages), "stage", "rows")

    rows, picked = F.count(F.lit(1)), F.col("picked")
    counts = [
        totals(
            ch.picks,
            ranges=rows,
            ranges_loaded=F.count(picked),
            ranges_skipped=F.count_if(picked.isNull()),
            records_fetched=F.coalesce(F.sum("picked_records"), F.lit(0)),
        ),
        totals(ch.staged, responses_bad=F.count("reason")),
        totals(ch.changes, changes_loaded=rows, distinct_pageids=F.count_distinct("pageid")),
        totals(lookup_records, pages_fetched=rows, pages_missing=F.count_if(has_key(F.col("rec"), "missing"))),
        totals(pg.pages, pages_loaded=rows),
    ]
    out = reduce(DataFrame.unionByName, counts)
    return write_replace(out, f"{root}/run_counts")


def resume_plan(
    staged: DataFrame, span_start: str, span_end: str, step_minutes: int = 60, wikis: DataFrame | None = None
) -> DataFrame:
    """Ranges of the span, per wiki, that have no complete scan, and where to resume.

    ``wikis`` are those to plan for, by default those with a landed response.

    ``state`` is ``unscanned`` (nothing landed), ``stopped`` (the last
    landed page of the highest attempt is good and has a cursor; resume
    from it) or ``failed`` (rescan from the start).  ``attempt`` and
    ``page_no`` number the first response that resuming lands: a stopped
    attempt goes on, a failed one is followed by a new one.
    """
    picks = pick_attempts(staged)
    wikis = (staged if wikis is None else wikis).select("wiki").distinct().select(
        "wiki",
        F.lit(span_start).cast("timestamp_ntz").alias("lo"),
        F.lit(span_end).cast("timestamp_ntz").alias("hi"),
    )
    ranges = split_spans(wikis, step_minutes=step_minutes)
    joined = ranges.join(picks, RANGE_KEY, "left")
    stopped = F.col("last.good") & F.col("last.has_continue")
    state = (
        F.when(F.col("attempts").isNull(), F.lit("unscanned"))
        .when(stopped, F.lit("stopped"))
        .otherwise(F.lit("failed"))
    )
    return joined.where(F.col("picked").isNull()).select(
        "wiki",
        "range_start",
        "range_end",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
        state.alias("state"),
        F.when(state == "stopped", F.col("last.rccontinue")).alias("resume_from"),
        F.coalesce(F.col("last.attempt") + F.when(stopped, 0).otherwise(1), F.lit(1)).alias("attempt"),
        F.when(state == "stopped", F.col("last.page_no") + 1).otherwise(0).alias("page_no"),
    )


def cleaned_change_records(changes: DataFrame) -> DataFrame:
    """Landed change rows as the loader stores them.

    Arrival columns are dropped, ``tags`` becomes JSON text, rows equal in
    every remaining column are kept once, then null text is filled.
    """
    records = stringify_arrays(changes.select(*CHANGE_RECORD_COLUMNS))
    return fill_nulls(dedup_rows(records))


def load_changes(changes: DataFrame, table: VersionedTable | str, log_duplicates: bool = True) -> DataFrame:
    """Clean landed change rows and fully replace the stored change table, given as such or by its folder.

    The duplicate count is logged after the write as input rows minus stored
    rows (the fill runs after deduplication, so stored rows are the distinct
    records); both counts come from Parquet metadata, not a second pass.
    """
    cleaned = cleaned_change_records(changes)
    stored = write_replace(cleaned, table) if isinstance(table, str) else table.replace(cleaned)
    if log_duplicates:
        n = changes.count() - stored.count()
        log.info("change table: %d duplicate rows removed", n)
    return stored


def load_table(
    df: DataFrame,
    path: str,
    subset: list[str] | None = None,
    order_by: list[str] | None = None,
    log_duplicates: bool = True,
    label: str = "table",
) -> DataFrame:
    """Clean any record frame and fully replace the stored table with it.

    The loader's cleaning chain (lists to JSON text, repeated rows removed,
    null text filled) followed by one replacing write; the frame's own
    schema is the table's, so empty input gives an empty table.  The duplicate
    count is logged after the write, as input rows minus stored rows.
    """
    stored = write_replace(clean_table(df, subset=subset, order_by=order_by), path)
    if log_duplicates:
        log.info("%s: %d duplicate rows", label, df.count() - stored.count())
    return stored


def append_in_batches(batch_one: DataFrame, batch_two: DataFrame, path: str) -> DataFrame:
    """Replace the table with batch one, then append batch two untouched."""
    write_replace(batch_one, path)
    return write_append(batch_two, path)


def keep_last_arrival(df: DataFrame, key: str = "rcid") -> DataFrame:
    """The last-arrived row of each ``key``, by range, page and position."""
    return dedup_keep_last(df, [key], ARRIVAL_ORDER)


def last_in_place(df: DataFrame, key: str) -> DataFrame:
    """The last-arrived row of each ``key``, shuffled once, to where a bucketed table stores it."""
    return dedup_keep_last(df, [*PLACE, key], ARRIVAL_ORDER, together=PLACE)


def merge_by_key(spark: SparkSession, batches: list[DataFrame], root: str, key: str = "rcid") -> DataFrame:
    """Upsert batches in turn into a table keyed by ``key``; the last arrival wins.

    Each merge rewrites only the hash buckets that hold the batch's keys;
    merging a batch again yields the same table.
    """
    table = BucketedTable(spark, root, key)
    for batch in batches:
        table.merge(batch, lambda df: last_in_place(df, key), in_place=True)
    return table.current()


def upsert_page_records(spark: SparkSession, batches: list[DataFrame], root: str) -> DataFrame:
    """Merge page-record batches; the stored state keeps each page's latest record.

    Markers are kept in the state (so an older record arriving later cannot
    bring a deleted page back); the page table is the state without them.
    """
    table = BucketedTable(spark, root, "pageid")
    for batch in batches:
        table.merge(batch, latest_records)
    return table.current().where(F.col("missing").isNull()).drop("missing")
