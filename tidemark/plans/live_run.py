"""The whole run against live services: scan, look up, load, report.

Responses are landed before anything reads them, and a run that is started
again with the same folder goes on from the responses that it has landed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keys import key_batches
from tidemark.plans.pipeline import clean_pages, ingest_changes, ingest_pages, page_lookup_records, resume_plan
from tidemark.sinks.tables import is_complete, list_versions, write_replace
from tidemark.sources.responses import LOOKUP_PAGES_SCHEMA, parse_lookup_responses


def land_feed(scan: DataFrame, path: str) -> DataFrame:
    """The scan's responses, stored at ``path`` unless an earlier start stored them."""
    spark = scan.sparkSession
    return spark.read.parquet(path) if is_complete(spark, path) else write_replace(scan, path)


def unanswered(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """The distinct page ids of ``keys`` that no good response names; a missing marker is an answer."""
    good = parse_lookup_responses(responses).where(F.col("reason").isNull())
    known = good.select(F.explode(F.map_keys("pages")).alias("page_key")).distinct()
    due = keys.where(F.col("pageid").isNotNull()).select("pageid").distinct()
    return due.join(known, F.col("pageid").cast("string") == F.col("page_key"), "left_anti")


def land_lookups(
    keys: DataFrame,
    look_up: Callable[[DataFrame], DataFrame],
    path: str,
    earlier: DataFrame | None = None,
    requests_at_once: int = 20_000,
) -> DataFrame:
    """Look up each page id of ``keys`` that has no answer yet, and return all responses.

    Answers are looked for in those that earlier starts landed at ``path``, and in
    ``earlier`` responses.  New ones are landed beside them, at most
    ``requests_at_once`` in one write, so that a stop loses no more than these.
    Raises after landing if any lookup failed; starting again then asks only for
    the ids that are still without an answer.  ``asked_now`` tells the responses of
    this start from older ones.
    """
    spark = keys.sparkSession
    done = list_versions(spark, path)
    new, empty = [], spark.createDataFrame([], LOOKUP_PAGES_SCHEMA)

    def landed(parts: list[int]) -> DataFrame:
        return spark.read.schema(LOOKUP_PAGES_SCHEMA).parquet(*[f"{path}/v={n}" for n in parts]) if parts else empty

    old = landed(done) if earlier is None else landed(done).unionByName(earlier.select(*LOOKUP_PAGES_SCHEMA.names))
    first = done[-1] + 1 if done else 0
    batches = write_replace(key_batches(unanswered(keys, old)), f"{path}/asked-{first}")
    last = batches.agg(F.max("batch_id")).first()[0]
    for at in range(0, 0 if last is None else last + 1, requests_at_once):
        new.append(first + len(new))
        write_replace(look_up(batches.where(F.col("batch_id").between(at, at + requests_at_once - 1))), f"{path}/v={new[-1]}")
    if failed := parse_lookup_responses(landed(new)).where(F.col("reason").isNotNull()).count():
        raise RuntimeError(f"{failed} page lookups failed, see {path}")
    return old.withColumn("asked_now", F.lit(False)).unionByName(landed(new).withColumn("asked_now", F.lit(True)))


def latest_answers(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest record of each page id of ``keys``, with the response that holds it.

    Of several, the one fetched last counts, ties to the greatest ``request_id``.
    """
    about = ("request_id", "requested_ids", "fetched_at", "asked_now")
    records = page_lookup_records(parse_lookup_responses(responses), keep=about).drop("pageid")
    columns = [c for c in records.columns if c != "page_key"]
    due = keys.where(F.col("pageid").isNotNull()).select("pageid").distinct()
    latest = records.groupBy("page_key").agg(F.max_by(F.struct(*columns), F.struct("fetched_at", "request_id")).alias("r"))
    return due.join(latest, F.col("pageid").cast("string") == F.col("page_key")).select("pageid", "page_key", "r.*")


def complete_lookup(
    keys: DataFrame, look_up: Callable[[DataFrame], DataFrame], root: str, earlier: DataFrame | None = None
) -> DataFrame:
    """Finish a lookup that stopped or partly failed: one row per page id of ``keys``, from old and new answers.

    Stores the responses, the answers, the table of existing pages and the missing ones below ``root``.
    """
    responses = land_lookups(keys, look_up, f"{root}/lookup_pages", earlier)
    found = write_replace(latest_answers(keys, responses), f"{root}/answers")
    write_replace(clean_pages(found), f"{root}/pages")
    write_replace(found.where("is_missing").select("pageid"), f"{root}/missing_pages")
    return found


def live_ingest(
    wikis: DataFrame, scan: DataFrame, look_up: Callable[[DataFrame], DataFrame], root: str, start: str, end: str
) -> DataFrame:
    """Load changes and pages below ``root`` and count, per wiki, what was loaded, dropped and missing.

    ``scan`` gives the feed's responses over ``[start, end]``, and ``look_up``
    those to batches of page ids.
    """
    feed = ingest_changes(land_feed(scan, f"{root}/feed_pages"), root)
    dropped = write_replace(resume_plan(feed.staged, start, end, wikis=wikis), f"{root}/dropped_ranges")
    pages = ingest_pages(land_lookups(feed.changes.select("pageid"), look_up, f"{root}/lookup_pages"), root)

    known = page_lookup_records(pages.staged).select(F.col("page_key").cast("long").alias("pageid"), "is_missing")
    loaded = (
        feed.changes.groupBy("wiki", "pageid")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(known, "pageid", "left")
        .groupBy("wiki")
        .agg(
            F.sum("n").alias("changes"),
            F.count_if(~F.col("is_missing")).alias("pages_found"),
            F.count_if("is_missing").alias("pages_missing"),
        )
    )
    failed = dropped.groupBy("wiki").agg(F.count(F.lit(1)).alias("ranges_failed"))
    counts = wikis.distinct().join(failed, "wiki", "left").join(loaded, "wiki", "left")
    return write_replace(
        counts.select("wiki", "ranges_failed", "changes", "pages_found", "pages_missing").fillna(0), f"{root}/wiki_counts"
    )
