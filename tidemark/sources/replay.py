"""Live services answered from records of them, without the network.

A scan can be repeated from recorded exchanges, and lookups from a stored copy
of what the lookup knows: to audit a run, to rebuild it after a fault, or to try
a change of the jobs.  Both give landed responses, as the live services do.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import format_change_time
from tidemark.operators.ranges import split_spans
from tidemark.sources.live import FEED_ROW, FEED_TYPES, scan_range


class RecordedRange:
    """Answers the requests of one scan range by the cursor that they send."""

    def __init__(self, exchanges: pa.Table):
        rows = exchanges.sort_by("exchange_id").select(["rccontinue", "http_status", "body"]).to_pylist()
        # the latest recording of a request is the one that stays
        self.answers = {r["rccontinue"]: (r["http_status"], r["body"]) for r in rows}

    def get(self, endpoint: str, params: dict) -> tuple[int, str] | None:
        return self.answers.get(params.get("rccontinue", ""))


def scan_feed(exchanges: DataFrame, start: str, end: str, step_minutes: int = 60) -> DataFrame:
    """Scan every recorded wiki over ``[start, end]``, each range by one task of its own.

    Only recordings that the scan's own requests reach are landed.
    """
    span = exchanges.sparkSession.range(1).select(
        F.lit(start).cast("timestamp_ntz").alias("lo"), F.lit(end).cast("timestamp_ntz").alias("hi")
    )
    ranges = split_spans(span, step_minutes=step_minutes).select(
        "*", format_change_time("range_start").alias("rcstart"), format_change_time("range_end").alias("rcend")
    )

    def scan(key: tuple, recorded: pa.Table) -> pa.Table:
        wiki, lo, hi = (k.as_py() for k in key)
        rows = list(scan_range(RecordedRange(recorded), "", 0, wiki, lo, hi))
        columns = zip(*rows, strict=True) if rows else [()] * len(FEED_TYPES)
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, FEED_TYPES.types, strict=True)], schema=FEED_TYPES)

    return exchanges.join(ranges, ["rcstart", "rcend"]).groupBy("wiki", "range_start", "range_end").applyInArrow(scan, FEED_ROW)


def answer_lookups(batches: DataFrame, known: DataFrame) -> DataFrame:
    """One landed response per batch of page ids (``batch_id``, ``ids``, ``request``).

    ``known`` holds each page's record as JSON text.  Pages that it lacks are
    answered with a missing marker.
    """
    asked = batches.select("batch_id", "request", F.explode("ids").alias("pageid"))
    absent = F.format_string('{"pageid": %d, "missing": ""}', "pageid")
    entry = F.format_string('"%d": %s', "pageid", F.coalesce("record", absent))
    entries = F.array_join(F.collect_list(entry), ", ")
    return (
        asked.join(known, "pageid", "left")
        .groupBy("batch_id", "request")
        .agg(F.concat(F.lit('{"batchcomplete": "", "query": {"pages": {'), entries, F.lit("}}}")).alias("body"))
        .select(
            # a request repeated at another time is another one
            F.shiftrightunsigned(F.xxhash64("request", F.localtimestamp()), 1).alias("request_id"),
            F.col("request").alias("requested_ids"),
            F.localtimestamp().alias("fetched_at"),
            F.lit(200).alias("http_status"),
            "body",
        )
    )
