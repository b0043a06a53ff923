"""Live fetching through a replay transport: ranges, cursors, failures, lookups."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.operators.keys import key_batches
from tidemark.plans import pipeline
from tidemark.sources import live
from tidemark.sources.responses import parse_feed_responses

ENDPOINT = "https://wiki.example.org/w/api.php"


def feed_params(lo, hi, **extra):
    p = dict(live.FEED_PARAMS, rcstart=lo, rcend=hi, rclimit=2)
    p.update(extra)
    return p


def record(fh, params, status, body):
    fh.write(json.dumps({"params": params, "status": status, "body": body}) + "\n")


def test_feed_scan_follows_cursors_and_lands_failures(spark, tmp_path):
    replay = tmp_path / "feed.jsonl"
    # made-up responses for three hourly ranges
    page0 = {"continue": {"rccontinue": "20241031000730|2", "continue": "-||"},
             "query": {"recentchanges": [{"rcid": 1, "pageid": 10, "timestamp": "2024-10-31T00:00:00Z"},
                                         {"rcid": 2, "pageid": 10, "timestamp": "2024-10-31T00:07:30Z"}]}}
    page1 = {"batchcomplete": "", "query": {"recentchanges": [{"rcid": 3, "pageid": 11, "timestamp": "2024-10-31T00:14:59Z"}]}}
    empty = {"batchcomplete": "", "query": {"recentchanges": []}}
    with open(replay, "w") as fh:
        record(fh, feed_params("2024-10-31T00:00:00Z", "2024-10-31T01:00:00Z"), 200, json.dumps(page0))
        record(fh, feed_params("2024-10-31T00:00:00Z", "2024-10-31T01:00:00Z", rccontinue="20241031000730|2", **{"continue": "-||"}),
               200, json.dumps(page1))
        record(fh, feed_params("2024-10-31T01:00:00Z", "2024-10-31T02:00:00Z"), 200, json.dumps(empty))
        record(fh, feed_params("2024-10-31T02:00:00Z", "2024-10-31T02:30:00Z"), 200, json.dumps(page0))
        # the cursor page of the third range fails
        record(fh, feed_params("2024-10-31T02:00:00Z", "2024-10-31T02:30:00Z", rccontinue="20241031000730|2", **{"continue": "-||"}),
               503, "<html>busy</html>")
    landed = live.read_feed(spark, ENDPOINT, "w", "2024-10-31T00:00:00", "2024-10-31T02:30:00",
                            transport=f"replay:{replay}", limit=2)
    rows = sorted((r.range_start.hour, r.page_no, r.http_status) for r in landed.collect())
    assert rows == [(0, 0, 200), (0, 1, 200), (1, 0, 200), (2, 0, 200), (2, 1, 503)]
    assert landed.select("response_id").distinct().count() == 5

    stored = tmp_path / "landed"
    landed.write.parquet(str(stored))
    run = pipeline.ingest_changes(spark.read.parquet(str(stored)), str(tmp_path / "run"))
    assert sorted(r.rcid for r in run.changes.collect()) == [1, 2, 3]
    assert [(r.range_start.hour, r.attempts) for r in run.skipped.collect()] == [(2, 1)]

    plan = pipeline.resume_plan(
        parse_feed_responses(spark.read.parquet(str(stored))), "2024-10-31 00:00:00", "2024-10-31 02:30:00"
    )
    assert [(r.state, r.attempts) for r in plan.collect()] == [("failed", 1)]
    with open(replay, "a") as fh:
        record(fh, feed_params("2024-10-31T02:00:00Z", "2024-10-31T02:30:00Z"), 200, json.dumps(empty))
    again = live.rescan(plan, ENDPOINT, transport=f"replay:{replay}", limit=2).collect()
    assert [(r.attempt, r.page_no, r.http_status) for r in again] == [(2, 0, 200)]


def test_stopped_range_goes_on_without_losing_records(spark, tmp_path):
    # made-up responses: records 1 and 2 landed before the stop, as attempt 4; record 3 comes after the cursor
    lo, hi = "2024-10-31T00:00:00Z", "2024-10-31T01:00:00Z"
    cursor = {"rccontinue": "20241031000730|2", "continue": "-||"}
    first = {"continue": cursor, "query": {"recentchanges": [{"rcid": 1}, {"rcid": 2}]}}
    second = {"query": {"recentchanges": [{"rcid": 3}]}}
    replay = tmp_path / "feed.jsonl"
    with open(replay, "w") as fh:
        record(fh, feed_params(lo, hi, **cursor), 200, json.dumps(second))
    start, end = dt.datetime(2024, 10, 31), dt.datetime(2024, 10, 31, 1)
    rows = [(1, "w", start, end, 1, 0, end, 503, "busy"), (2, "w", start, end, 4, 0, end, 200, json.dumps(first))]
    landed = spark.createDataFrame(rows, live.FEED_ROW)

    plan = pipeline.resume_plan(parse_feed_responses(landed), "2024-10-31 00:00:00", "2024-10-31 01:00:00")
    rest = live.rescan(plan, ENDPOINT, transport=f"replay:{replay}", limit=2)
    landed.union(rest).write.parquet(str(tmp_path / "landed"))
    run = pipeline.ingest_changes(spark.read.parquet(str(tmp_path / "landed")), str(tmp_path / "run"))
    assert sorted(r.rcid for r in run.changes.collect()) == [1, 2, 3]
    assert run.skipped.count() == 0


def test_empty_span_has_no_ranges():
    assert live.hourly_ranges(dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 1, 5)) == []
    assert live.hourly_ranges(dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 1, 1)) == []
    assert len(live.hourly_ranges(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 23, 59, 59))) == 24


def test_lookups_by_batch(spark, tmp_path):
    replay = tmp_path / "lookup.jsonl"
    ids = spark.range(1, 61).select(F.col("id").alias("pageid"))
    batches = key_batches(ids)
    requests = [r.request for r in batches.collect()]
    with open(replay, "w") as fh:
        for req in requests:
            # made-up lookup bodies: every page found except id 7
            pages = {i: ({"pageid": int(i), "missing": ""} if i == "7" else {"pageid": int(i), "title": f"P{i}"})
                     for i in req.split("|")}
            record(fh, dict(live.LOOKUP_PARAMS, pageids=req), 200, json.dumps({"query": {"pages": pages}}))
    landed = live.fetch_lookups(batches, ENDPOINT, transport=f"replay:{replay}")
    stored = str(tmp_path / "landed")
    landed.write.parquet(stored)
    run = pipeline.ingest_pages(spark.read.parquet(stored), str(tmp_path / "run"))
    assert run.pages.count() == 59
    assert [r.pageid for r in run.missing.collect()] == [7]


def test_http_transport_gives_up_after_bounded_retries():
    # nothing listens on this local port: every attempt is refused at once
    transport = live.HttpTransport(timeout=1.0, retries=2, backoff=0.0)
    status, body = transport.get("http://127.0.0.1:9/api.php", {"action": "query"})
    assert status == 0 and body
