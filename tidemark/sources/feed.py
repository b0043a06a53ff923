"""The partitioned change-feed scan over landed responses.

A feed is read in ranges; each range is scanned by following a cursor chain
of pages, and a failed scan is repeated whole as a new attempt.  Per
``(wiki, range_start)`` the scan keeps the highest attempt whose pages are
exactly ``0..n-1``, all good, each but the last carrying a ``continue``
cursor and the last carrying none.  Ranges without such an attempt are
skipped whole, including pages they did yield.

Planning: the attempt verdicts come from an aggregate over response
metadata (one row per range attempt, tiny next to the bodies), and records
of picked pages are kept by an equi-join on ``(wiki, range_start, attempt)``.
Spark broadcasts the verdict side only when its measured size is under the
broadcast threshold (AQE decides at run time) and falls back to a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.responses import CHANGE_OUTPUT, change_record_columns, parse_feed_responses

RANGE_KEY = ["wiki", "range_start"]
ATTEMPT_KEY = ["wiki", "range_start", "attempt"]


def attempt_verdicts(responses: DataFrame) -> DataFrame:
    """One row per range attempt: whether its chain is complete, and more.

    Also carries ``records`` (records in the attempt's good pages) and
    ``last`` (the attempt's highest landed page: good, cursor present, cursor
    text, page and attempt number), so counting and resume planning need no second pass over the
    responses.
    """
    good = F.col("reason").isNull()
    # staged responses store the array size; freshly parsed ones only the array
    n_records = F.col("n_records") if "n_records" in responses.columns else F.size("records")
    return (
        responses.groupBy(*ATTEMPT_KEY)
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.countDistinct("page_no").alias("distinct_pages"),
            F.min("page_no").alias("min_page"),
            F.max("page_no").alias("max_page"),
            F.sum(F.when(good, 0).otherwise(1)).alias("bad_pages"),
            F.count(F.when(F.col("has_continue"), 1)).alias("cursor_pages"),
            F.min(F.when(~F.col("has_continue"), F.col("page_no"))).alias("first_without_cursor"),
            F.sum(F.when(good, n_records).otherwise(0)).cast("long").alias("records"),
            F.max_by(
                F.struct(good.alias("good"), F.col("has_continue"), F.col("rccontinue"), F.col("page_no"), F.col("attempt")),
                F.col("page_no"),
            ).alias("last"),
        )
        .withColumn(
            "complete",
            (F.col("min_page") == 0)
            & (F.col("max_page") == F.col("pages") - 1)
            & (F.col("distinct_pages") == F.col("pages"))
            & (F.col("bad_pages") == 0)
            & (F.col("cursor_pages") == F.col("pages") - 1)
            & (F.col("first_without_cursor") == F.col("max_page")),
        )
    )


def pick_attempts(responses: DataFrame) -> DataFrame:
    """One row per landed range.

    ``attempts`` landed, the ``picked`` attempt (highest complete one, or
    null), ``picked_records`` (its record count) and ``last`` (the highest
    attempt's highest landed page, for resuming).
    """
    verdicts = attempt_verdicts(responses)
    chosen = F.max(F.when(F.col("complete"), F.struct(F.col("attempt").alias("a"), F.col("records").alias("r"))))
    return verdicts.groupBy(*RANGE_KEY).agg(
        F.countDistinct("attempt").cast("int").alias("attempts"),
        chosen.alias("_chosen"),
        F.max_by("last", "attempt").alias("last"),
    ).select(
        *RANGE_KEY,
        "attempts",
        F.col("_chosen.a").alias("picked"),
        F.col("_chosen.r").alias("picked_records"),
        "last",
    )


def picked_responses(responses: DataFrame, picks: DataFrame | None = None) -> DataFrame:
    """Good responses of each range's picked attempt."""
    picks = pick_attempts(responses) if picks is None else picks
    chosen = picks.where(F.col("picked").isNotNull()).select(*RANGE_KEY, F.col("picked").alias("attempt"))
    return responses.join(chosen, on=ATTEMPT_KEY, how="left_semi")


def unnest_records(responses: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of every good response; ``pos`` is the array index.

    Takes freshly parsed responses (records as maps) or staged ones
    (records already typed).
    """
    exploded = responses.where(F.col("reason").isNull()).select(
        *keep, F.posexplode("records").alias("pos", "_r")
    )
    element = responses.schema["records"].dataType.elementType
    if isinstance(element, T.MapType):
        return exploded.select(*keep, "pos", *change_record_columns(F.col("_r")))
    return exploded.select(*keep, "pos", "_r.*")


def raw_records(feed_pages: DataFrame) -> DataFrame:
    """The records of every picked attempt as JSON text, in column ``record``."""
    judged = parse_feed_responses(feed_pages.withColumn("_raw", F.col("body")))
    picked = picked_responses(judged, pick_attempts(judged))
    found = F.from_json("_raw", "query struct<recentchanges: array<string>>")["query"]["recentchanges"]
    return picked.select(F.explode(found).alias("record"))


def skipped_ranges(picks: DataFrame) -> DataFrame:
    """The failure report: ranges with no complete attempt."""
    return picks.where(F.col("picked").isNull()).select(*RANGE_KEY, "attempts")


def feed_scan(feed_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of every picked attempt in chain order, and the skipped ranges.

    Rows carry ``wiki, range_start, page_no, pos`` and the typed record
    fields.  A record on a shared range end appears in both ranges.
    """
    responses = parse_feed_responses(feed_pages)
    picks = pick_attempts(responses)
    rows = unnest_records(picked_responses(responses, picks), keep=["wiki", "range_start", "page_no"])
    return rows, skipped_ranges(picks)


def range_counts(feed_pages: DataFrame) -> DataFrame:
    """Per landed range: attempts, loaded or skipped, and records returned.

    One pass over the responses: the record count of the picked attempt
    comes out of the same aggregation that picks it.
    """
    picks = pick_attempts(parse_feed_responses(feed_pages))
    loaded = F.col("picked").isNotNull()
    return picks.select(
        *RANGE_KEY,
        "attempts",
        F.when(loaded, F.lit("loaded")).otherwise(F.lit("skipped")).alias("status"),
        F.when(loaded, F.coalesce(F.col("picked_records"), F.lit(0))).cast("long").alias("records"),
    )


def loaded_changes(responses: DataFrame, picks: DataFrame | None = None) -> DataFrame:
    """Flattened records of picked attempts with ``wiki``, before cleaning."""
    rows = unnest_records(picked_responses(responses, picks), keep=["wiki"])
    return rows.select("wiki", *CHANGE_OUTPUT)


def wiki_range_health(feed_pages: DataFrame) -> DataFrame:
    """Per wiki: ranges landed, loaded, skipped, rescanned, and records loaded.

    A one-line health view of each feed's extraction, from the same single
    aggregation that picks attempts.
    """
    picks = pick_attempts(parse_feed_responses(feed_pages))
    loaded = F.col("picked").isNotNull()
    return picks.groupBy("wiki").agg(
        F.count(F.lit(1)).alias("ranges"),
        F.count(F.when(loaded, 1)).alias("ranges_loaded"),
        F.count(F.when(~loaded, 1)).alias("ranges_skipped"),
        F.count(F.when(F.col("attempts") > 1, 1)).alias("ranges_rescanned"),
        F.coalesce(F.sum(F.when(loaded, F.col("picked_records"))), F.lit(0)).cast("long").alias("records"),
    )
