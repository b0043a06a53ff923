"""Runnable jobs: each takes a session and the folder holding the landed tables.

The folder holds ``changes``, ``page_records``, ``feed_pages`` and
``lookup_pages`` as Parquet.  Jobs that store tables write them to a fresh
folder below the cluster's shared folder (``spark.checkpoint.dir``) and
return the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import calendar_day, parse_change_time
from tidemark.operators import (
    activity,
    cleaning,
    estimates,
    forecast,
    keys,
    learn,
    pages,
    quality,
    ranges,
    reverts,
    revisions,
    sessions,
    slots,
)
from tidemark.operators.cleaning import ARRIVAL_ORDER
from tidemark.operators.compare import compare_versions
from tidemark.operators.slots import with_change_time
from tidemark.plans import live_run, models, pipeline
from tidemark.plans.chain import run_checks, run_models
from tidemark.session import fresh_dir
from tidemark.sinks.tables import materialize_table, materialize_view, partition_counts, stored_table, write_replace
from tidemark.sources import feed as feed_scan
from tidemark.sources import replay, undeclared
from tidemark.sources.landed import (
    read_changes,
    read_feed_exchanges,
    read_feed_pages,
    read_lookup_pages,
    read_page_records,
    read_service_pages,
)
from tidemark.sources.records import concat_batches
from tidemark.sources.responses import parse_feed_responses, parse_lookup_responses, quarantine_rows

# The run's day, both ends inclusive, as the extraction bounds it.
RUN_DAY = ("2025-03-09 00:00:00", "2025-03-09 23:59:59")
# The landed feed's span: fourteen days of hourly scan ranges.
FEED_SPAN = ("2025-03-03 00:00:00", "2025-03-16 23:59:59")
# The same span as a half-open interval, for re-splitting ranges.
FEED_SPAN_HALF_OPEN = ("2025-03-03 00:00:00", "2025-03-17 00:00:00")
# The day that the live run scans, both ends inclusive.
LIVE_DAY = ("2025-03-17 00:00:00", "2025-03-17 23:59:59")
# Where the landed change table is cut into two load batches.
BATCH_CUT = "2025-03-10 00:00:00"
# Scan ranges that two runs of the load have in common: from the second run's start to the first one's end.
BATCHES_OVERLAP = ("2025-03-08 00:00:00", "2025-03-12 00:00:00")


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_changes(spark, folder)


# -- cleaning -----------------------------------------------------------------

def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed change rows with exact repeats removed (every column compared, nulls equal)."""
    return cleaning.dedup_rows(_changes(spark, folder))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first-arrived row of each change id, by range, page and position."""
    return cleaning.dedup_keep_first(_changes(spark, folder), ["rcid"], ARRIVAL_ORDER)


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows of the change table, comparing whole records and comparing change ids."""
    ch = _changes(spark, folder)
    record = [c for c in ch.columns if c not in ARRIVAL_ORDER]
    whole = cleaning.duplicate_count(ch, record).select(F.lit("record").alias("subset"), "duplicates")
    by_id = cleaning.duplicate_count(ch, ["rcid"]).select(F.lit("rcid").alias("subset"), "duplicates")
    return whole.unionByName(by_id)


def stringify_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Tag lists as compact JSON text, so rows can be compared and stored as plain text."""
    ch = _changes(spark, folder).select("rcid", *ARRIVAL_ORDER, "tags")
    return cleaning.stringify_arrays(ch, ["tags"])


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Null text cells filled with empty strings; numeric nulls kept."""
    ch = _changes(spark, folder).select(
        "rcid", *ARRIVAL_ORDER, "user", "comment", "logtype", "logaction", "pageid", "userid"
    )
    return cleaning.fill_nulls(ch)


def clean_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """The loader's cleaning step on page records, logging the surplus-row count."""
    return cleaning.clean_table(read_page_records(spark, folder), log_duplicates=True, label="page_records")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Change ids that occur in more than one row (a failed uniqueness check)."""
    return quality.check_unique(_changes(spark, folder), "rcid")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose page id is null (a failed not-null check)."""
    return quality.check_not_null(_changes(spark, folder), "pageid", ["rcid", *ARRIVAL_ORDER])


# -- times, ranges and order -----------------------------------------------------

def changes_in_day(spark: SparkSession, folder: str) -> DataFrame:
    """Changes within the run's day, both ends inclusive, late arrivals included."""
    ch = _changes(spark, folder)
    return activity.changes_in_window(ch, *RUN_DAY).select("rcid", "timestamp", *ARRIVAL_ORDER)


def range_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each scan range numbered oldest first, the order the feed is requested in."""
    return activity.range_order(_changes(spark, folder))


def change_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each change time parsed and formatted back, a zone-independent round trip."""
    return activity.change_times(_changes(spark, folder))


def assign_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's 15-minute slot start and the model's 30-minute end label."""
    ch = with_change_time(_changes(spark, folder).select("rcid", *ARRIVAL_ORDER, "timestamp"))
    return slots.assign_slots(ch).drop("timestamp", "change_time")


def split_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly scan ranges per change type, anchored at the type's first change."""
    ch = _changes(spark, folder).select("type", parse_change_time("timestamp").alias("t"))
    spans = ch.groupBy("type").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    return ranges.split_spans(spans)


def range_resplit(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly ranges halved until none holds more than one feed page of changes."""
    ch = _changes(spark, folder).select("rcid", parse_change_time("timestamp").alias("change_time"))
    return ranges.resplit_ranges(ch, *FEED_SPAN_HALF_OPEN, max_per_range=500)


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that arrived with a scan range starting after the change, and how late."""
    return activity.late_changes(_changes(spark, folder))


def hourly_changes_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per scan range, split into late and early arrivals."""
    return activity.hourly_changes_by_range(_changes(spark, folder))


def boundary_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Changes returned by more than one scan range, such as those on a shared endpoint."""
    return activity.boundary_duplicates(_changes(spark, folder))


def rcid_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Change ids whose records disagree between fetches."""
    return activity.rcid_conflicts(_changes(spark, folder))


# -- slot models -------------------------------------------------------------------

def busiest_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship model, stored as a table in its own schema (full refresh)."""
    result = models.busiest_slots(_changes(spark, folder))
    return materialize_table(result, fresh_dir(spark, "busiest_slots"), "busiest_slots", "analytics")


def slot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per non-empty 15-minute slot, stored as a table and exposed as a view."""
    counts = models.change_slot_counts(_changes(spark, folder))
    stored = materialize_table(counts, fresh_dir(spark, "slot_counts"), "slot_counts", "analytics")
    return materialize_view(stored, "slot_counts")


def rank_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty slot ranked by its number of changes, ties sharing a rank."""
    return models.ranked_slots(_changes(spark, folder))


def busiest_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Every slot tied for the largest number of changes."""
    return models.busiest_slot(_changes(spark, folder))


def busiest_rolling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest true 30-minute windows sliding by 15 minutes, ranks 1 to 3."""
    return models.busiest_rolling_windows(_changes(spark, folder))


def busiest_slots_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest-slots answer per calendar day, with rank."""
    return models.busiest_slots_per_day(_changes(spark, folder))


def slot_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per 15-minute slot and change type."""
    return models.slot_counts_by_type(_changes(spark, folder))


def busiest_slot_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages were changed in each of the busiest slots, as a chain of checked models."""
    root = fresh_dir(spark, "peaks")
    chain = models.peak_models(_changes(spark, folder), read_page_records(spark, folder))
    built = run_models(spark, chain, root)
    write_replace(run_checks(built, chain), f"{root}/checks")
    return built["peak_slot_pages"]


# -- pages and keys ------------------------------------------------------------------

def distinct_pageids(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's distinct page ids, the key set for page lookups."""
    return pages.distinct_keys(_changes(spark, folder))


def key_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's page ids in lookup batches of at most fifty, with request text."""
    return keys.key_batches(_changes(spark, folder).select("pageid"))


def changed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Current metadata of every existing page that the feed touched."""
    found = pages.changed_pages(_changes(spark, folder), read_page_records(spark, folder).drop("revisions"))
    return found.select("pageid", "title", "lastrevid", "length", "fullurl", "fetched_at")


def page_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct changes and rows per page, with the page's current title."""
    return pages.page_change_counts(_changes(spark, folder), read_page_records(spark, folder))


def changes_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """First-arrived version of each change with its page's current metadata."""
    return pages.changes_enriched(_changes(spark, folder), read_page_records(spark, folder))


def page_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per revision carried by page records, with typed times."""
    return pages.page_revision_history(read_page_records(spark, folder))


def page_history(spark: SparkSession, folder: str) -> DataFrame:
    """The states of each page over repeated lookups, with the time span in which each held."""
    return pages.page_history(read_page_records(spark, folder))


def pages_to_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Changed pages whose stored metadata is absent or out of date, the next ones to look up."""
    return pages.pages_to_refresh(_changes(spark, folder), read_page_records(spark, folder))


def upsert_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Page records merged in two batches into a page table; latest fetch wins, markers delete."""
    recs = read_page_records(spark, folder)
    cut = F.lit(BATCH_CUT).cast("timestamp_ntz")
    first, second = recs.where(F.col("fetched_at") < cut), recs.where(~(F.col("fetched_at") < cut))
    return pipeline.upsert_page_records(spark, [first, second], fresh_dir(spark, "pages"))


def edit_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Root revision and depth of every revision, following parent links."""
    return revisions.edit_chain_roots(_changes(spark, folder))


# -- activity ------------------------------------------------------------------------

def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of rank 1 to 10 by distinct changes."""
    return activity.top_pages(_changes(spark, folder))


def editor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per editor name: distinct changes, any bot flag, first and last change."""
    return activity.editor_activity(_changes(spark, folder))


def editing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each editor's sessions of continuous work: changes and pages per session."""
    return sessions.editing_sessions(_changes(spark, folder))


def edit_wars(spark: SparkSession, folder: str) -> DataFrame:
    """Editors with more than three reverts on one page within 24 hours."""
    return reverts.edit_wars(pipeline.keep_last_arrival(_changes(spark, folder)))


def changes_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct changes carrying each tag."""
    return activity.changes_by_tag(_changes(spark, folder))


def daily_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day over first-arrived versions: changes, pages, editors, bot share."""
    return activity.daily_change_summary(_changes(spark, folder))


def page_size_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes added, removed and net per page."""
    return activity.page_size_changes(_changes(spark, folder))


def hourly_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Changes per hour of the day and change type, with each hour's share."""
    return activity.hourly_activity_profile(_changes(spark, folder))


def approx_distinct_pages_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct pages changed per day (HyperLogLog, 1% deviation)."""
    return estimates.approx_distinct_pages_per_day(_changes(spark, folder))


def approx_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages holding at least one percent of the changes, with their share."""
    return estimates.heavy_pages(_changes(spark, folder))


def approx_slot_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of changes per non-empty slot."""
    return estimates.approx_slot_quantiles(_changes(spark, folder))


def bot_change_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of a classifier trained on the feed's own bot flag."""
    return learn.bot_change_classifier(_changes(spark, folder))


def slot_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of changes per slot for the day after the last one seen."""
    return forecast.slot_volume_forecast(_changes(spark, folder))


# -- landed responses ----------------------------------------------------------------

def unnest_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every good feed response; bad responses are written to a report."""
    root = fresh_dir(spark, "unnest")
    staged = pipeline.stage_feed(read_feed_pages(spark, folder), f"{root}/staging_feed")
    write_replace(pipeline.bad_feed_responses(staged), f"{root}/bad_responses")
    rows = feed_scan.unnest_records(staged, keep=["response_id"])
    return rows.select("response_id", "pos", "rcid", "pageid", "type", "title", "timestamp", "bot")


def feed_scan_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each range's picked attempt; skipped ranges are written to a report."""
    root = fresh_dir(spark, "scan")
    staged = pipeline.stage_feed(read_feed_pages(spark, folder), f"{root}/staging_feed")
    picks = write_replace(feed_scan.pick_attempts(staged), f"{root}/range_picks")
    write_replace(feed_scan.skipped_ranges(picks), f"{root}/skipped_ranges")
    rows = feed_scan.unnest_records(
        feed_scan.picked_responses(staged, picks), keep=["wiki", "range_start", "page_no"]
    )
    return rows.select("wiki", "range_start", "page_no", "pos", "rcid", "pageid", "timestamp")


def range_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed range: attempts, loaded or skipped, records of the picked attempt."""
    return feed_scan.range_counts(read_feed_pages(spark, folder))


def wiki_range_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per wiki: ranges landed, loaded, skipped and rescanned, and records loaded."""
    return feed_scan.wiki_range_health(read_feed_pages(spark, folder))


def quarantine_bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses that cannot be read as data, with the reason; bodies stored aside."""
    feed = parse_feed_responses(read_feed_pages(spark, folder).withColumn("_raw", F.col("body")))
    lookup = parse_lookup_responses(read_lookup_pages(spark, folder).withColumn("_raw", F.col("body")))
    with_body = quarantine_rows(feed, "feed", "response_id", "_raw").unionByName(
        quarantine_rows(lookup, "lookup", "request_id", "_raw")
    )
    stored = write_replace(with_body, fresh_dir(spark, "quarantine"))
    return stored.select("source", "id", "http_status", "reason")


def unnest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every good lookup response, with a missing-marker flag."""
    staged = parse_lookup_responses(read_lookup_pages(spark, folder))
    return pipeline.page_lookup_records(staged).select("request_id", "page_key", "pageid", "title", "is_missing")


def missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that lookups marked missing, with the responses that did so."""
    staged = parse_lookup_responses(read_lookup_pages(spark, folder))
    recs = pipeline.page_lookup_records(staged).where(F.col("is_missing") & F.col("pageid").isNotNull())
    return recs.groupBy("pageid").agg(F.countDistinct("request_id").alias("responses"))


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which page ids lookups have answered; the unanswered ones are stored as the next to look up."""
    responses = parse_lookup_responses(read_lookup_pages(spark, folder))
    stored = write_replace(pages.lookup_coverage(_changes(spark, folder), responses), fresh_dir(spark, "lookup-coverage"))
    write_replace(stored.where(~F.col("answered")).select("pageid"), fresh_dir(spark, "lookups-due"))
    return stored


def ingest_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed responses to the cleaned change table, with reports and quarantine."""
    run = pipeline.ingest_changes(read_feed_pages(spark, folder), fresh_dir(spark, "ingest"))
    return run.changes


def ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lookup responses to the cleaned table of existing pages."""
    run = pipeline.ingest_pages(read_lookup_pages(spark, folder), fresh_dir(spark, "ingest"))
    return run.pages


def ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The whole extract-and-load run over landed responses, as row counts per stage."""
    return pipeline.ingest(read_feed_pages(spark, folder), read_lookup_pages(spark, folder), fresh_dir(spark, "ingest"))


def ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges an interrupted run left incomplete, with where to resume each."""
    staged = parse_feed_responses(read_feed_pages(spark, folder))
    plan = pipeline.resume_plan(staged, *FEED_SPAN)
    return plan.select("wiki", "range_start", "range_end", "attempts", "state", "resume_from")


def busiest_slots_by_wiki(spark: SparkSession, folder: str) -> DataFrame:
    """Each wiki's busiest slots over its ingested changes."""
    root = fresh_dir(spark, "ingest")
    pipeline.ingest_changes(read_feed_pages(spark, folder), root)
    stored = spark.read.parquet(f"{root}/changes")
    return models.busiest_slots_by_key(stored, "wiki")


# -- live services, as recorded --------------------------------------------------------

def live_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses of a scan of the recorded feed; ranges to scan again are written to a report."""
    root = fresh_dir(spark, "live-scan")
    exchanges = read_feed_exchanges(spark, folder)
    landed = write_replace(replay.scan_feed(exchanges, *LIVE_DAY), f"{root}/feed_pages")
    plan = pipeline.resume_plan(parse_feed_responses(landed), *LIVE_DAY, wikis=exchanges)
    write_replace(plan, f"{root}/incomplete_ranges")
    return landed


def page_lookup_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Every changed page looked up once: its record and the request that returned it."""
    known = read_service_pages(spark, folder)
    found = live_run.complete_lookup(
        _changes(spark, folder), lambda batches: replay.answer_lookups(batches, known), fresh_dir(spark, "lookups")
    )
    return found.select("pageid", "request_id", "requested_ids", "is_missing", "title", "lastrevid", "length")


def resume_page_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """A stopped page lookup finished: landed answers kept, the rest asked for, one row per changed page."""
    known = read_service_pages(spark, folder)
    found = live_run.complete_lookup(
        _changes(spark, folder),
        lambda batches: replay.answer_lookups(batches, known),
        fresh_dir(spark, "lookups"),
        earlier=read_lookup_pages(spark, folder),
    )
    return found.select("pageid", "asked_now", "is_missing", "title", "lastrevid", "length")


def live_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a day of the recorded feed, look up the changed pages, load both tables, and report per wiki."""
    exchanges, known = read_feed_exchanges(spark, folder), read_service_pages(spark, folder)
    return live_run.live_ingest(
        exchanges.select("wiki"),
        replay.scan_feed(exchanges, *LIVE_DAY),
        lambda batches: replay.answer_lookups(batches, known),
        fresh_dir(spark, "live-ingest"),
        *LIVE_DAY,
    )


# -- loading -------------------------------------------------------------------------

def load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed change rows cleaned and stored, replacing the table that an earlier load left under its name."""
    return pipeline.load_changes(_changes(spark, folder), stored_table(spark, "changes"))


def replace_and_compare(spark: SparkSession, folder: str) -> DataFrame:
    """The stored change table replaced by a later run's, and the changes on which the two differ."""
    ch, start = _changes(spark, folder), F.col("range_start")
    table = stored_table(spark, "changes_by_id")
    first_run = pipeline.keep_last_arrival(ch.where(start < F.lit(BATCHES_OVERLAP[1]).cast("timestamp_ntz")))
    second_run = pipeline.keep_last_arrival(ch.where(start >= F.lit(BATCHES_OVERLAP[0]).cast("timestamp_ntz")))
    old = table.replace(first_run)
    new = table.replace(second_run)
    found = write_replace(compare_versions(old, new, "rcid", ignore=ARRIVAL_ORDER), fresh_dir(spark, "differences"))
    table.drop_replaced()
    return found


def load_without_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Change and page records stored with the columns and types found in them, and a description of both tables."""
    root = fresh_dir(spark, "undeclared")
    changes = undeclared.load_undeclared(feed_scan.raw_records(read_feed_pages(spark, folder)), "record", f"{root}/recent_changes")
    known = read_service_pages(spark, folder)
    missing = F.array_contains(F.json_object_keys("record"), "missing")
    write_replace(known.where(missing).select("pageid"), f"{root}/missing_pages")
    pages_found = undeclared.load_undeclared(known.where(~missing), "record", f"{root}/pages")
    return undeclared.describe_columns(changes, "recent_changes").unionByName(undeclared.describe_columns(pages_found, "pages"))


def combine_change_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned change table from flattened records and landed responses, matched by column name."""
    root = fresh_dir(spark, "combined")
    staged = pipeline.stage_feed(read_feed_pages(spark, folder), f"{root}/staging_feed")
    records = cleaning.stringify_arrays(_changes(spark, folder).drop(*ARRIVAL_ORDER))
    both = concat_batches([feed_scan.loaded_changes(staged), records])
    return pipeline.load_table(both, f"{root}/changes", label="combined changes")


def load_then_busiest_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The change table loaded, then the busiest-slots model run on the stored rows."""
    root = fresh_dir(spark, "load")
    pipeline.load_changes(_changes(spark, folder), f"{root}/changes", log_duplicates=False)
    stored = spark.read.parquet(f"{root}/changes")
    return materialize_table(models.busiest_slots(stored), f"{root}/busiest_slots", "busiest_slots_of_load", "analytics")


def append_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change table loaded in two batches, the second appended untouched."""
    ch = _changes(spark, folder)
    cut = F.lit(BATCH_CUT).cast("timestamp_ntz")
    first = ch.where(F.col("range_start") < cut)
    second = ch.where(~(F.col("range_start") < cut) | F.col("range_start").isNull())
    return pipeline.append_in_batches(first, second, fresh_dir(spark, "changes"))


def merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change records upserted by change id in two batches; the last arrival wins."""
    ch = _changes(spark, folder).select(
        "rcid", "type", "title", "pageid", "user", "timestamp", "comment", "tags", *ARRIVAL_ORDER
    )
    cut = F.lit(BATCH_CUT).cast("timestamp_ntz")
    first = ch.where(F.col("range_start") < cut)
    second = ch.where(~(F.col("range_start") < cut) | F.col("range_start").isNull())
    return pipeline.merge_by_key(spark, [first, second], fresh_dir(spark, "merged"))


def write_changes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned change table stored partitioned by day, with rows per partition."""
    root = fresh_dir(spark, "by_day")
    cleaned = pipeline.cleaned_change_records(_changes(spark, folder))
    with_day = cleaned.withColumn("day", calendar_day(parse_change_time("timestamp")))
    # rows of a day meet in few tasks, so each day has few files; busy days are split
    with_day = with_day.hint("rebalance", "day")
    write_replace(with_day, f"{root}/changes_by_day", partition_by=["day"])
    return partition_counts(spark, f"{root}/changes_by_day", "day").select(
        F.col("day").cast("date").alias("day"), "rows"
    )


def loaded_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Unique and not-null failure counts on the keys of both loaded tables."""
    root = fresh_dir(spark, "checks")
    pipeline.load_changes(_changes(spark, folder), f"{root}/changes", log_duplicates=False)
    records = pipeline.page_lookup_records(parse_lookup_responses(read_lookup_pages(spark, folder)))
    write_replace(pipeline.clean_pages(records), f"{root}/pages")
    stored_changes = spark.read.parquet(f"{root}/changes")
    stored_pages = spark.read.parquet(f"{root}/pages")
    return quality.check_counts(stored_changes, "changes", "rcid").unionByName(
        quality.check_counts(stored_pages, "pages", "pageid")
    )
