"""Landed responses: good and bad bodies, cursor chains, attempts, lookups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import pipeline
from tidemark.sources import feed
from tidemark.sources.responses import FEED_PAGES_SCHEMA, LOOKUP_PAGES_SCHEMA, parse_feed_responses, parse_lookup_responses

R0 = dt.datetime(2024, 10, 31, 0, 0)
R1 = dt.datetime(2024, 10, 31, 1, 0)
R2 = dt.datetime(2024, 10, 31, 2, 0)
T = dt.datetime(2024, 11, 1)

# made-up feed bodies
PAGE_A = (
    '{"continue":{"rccontinue":"a|1","continue":"-||"},"query":{"recentchanges":['
    '{"rcid":1,"pageid":10,"timestamp":"2024-10-31T00:00:00Z","bot":"","tags":["x","é"]},'
    '{"rcid":2,"pageid":10,"timestamp":"2024-10-31T00:07:30Z"}]}}'
)
PAGE_B = '{"batchcomplete":"","query":{"recentchanges":[{"rcid":3,"pageid":11,"timestamp":"2024-10-31T00:14:59Z","minor":null}]}}'
EMPTY = '{"batchcomplete":"","query":{"recentchanges":[]}}'
ERROR = '{"error":{"code":"x"}}'
CUT = '{"query":{"recentchanges":[{"rcid":9'
HTML = "<html><body>busy</body></html>"
SHAPE = '{"query":{"other":[]}}'


def feed_rows(spark, rows):
    full = [
        (rid, wiki, lo, lo + dt.timedelta(hours=1), attempt, page, T, status, body)
        for rid, wiki, lo, attempt, page, status, body in rows
    ]
    return spark.createDataFrame(full, FEED_PAGES_SCHEMA)


@pytest.fixture()
def landed(spark):
    return feed_rows(
        spark,
        [
            # range 0: complete in attempt 1 (two pages)
            (1, "w", R0, 1, 0, 200, PAGE_A),
            (2, "w", R0, 1, 1, 200, PAGE_B),
            # range 1: attempt 1 fails after a page with a cursor, attempt 2 is empty and complete
            (3, "w", R1, 1, 0, 200, PAGE_A),
            (4, "w", R1, 1, 1, 200, ERROR),
            (5, "w", R1, 2, 0, 200, EMPTY),
            # range 2: stops mid-chain (last page still has a cursor), then a cut body
            (6, "w", R2, 1, 0, 200, PAGE_A),
            (7, "w", R2, 2, 0, 200, CUT),
            (8, "v", R0, 1, 0, 429, HTML),
            (9, "v", R1, 1, 0, 200, SHAPE),
        ],
    )


def test_reasons(spark, landed):
    parsed = parse_feed_responses(landed)
    reasons = {r.response_id: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "error", 5: None, 6: None, 7: "unparseable", 8: "http", 9: "shape"}


def test_picks_and_skips(spark, landed):
    picks = {(r.wiki, r.range_start): (r.attempts, r.picked) for r in feed.pick_attempts(parse_feed_responses(landed)).collect()}
    assert picks[("w", R0)] == (1, 1)
    assert picks[("w", R1)] == (2, 2)
    assert picks[("w", R2)] == (2, None)
    assert picks[("v", R0)] == (1, None)


def test_scan_keeps_picked_records_in_chain_order(spark, landed):
    rows, skipped = feed.feed_scan(landed)
    got = sorted((r.wiki, r.range_start, r.page_no, r.pos, r.rcid) for r in rows.collect())
    assert got == [("w", R0, 0, 0, 1), ("w", R0, 0, 1, 2), ("w", R0, 1, 0, 3)]
    assert sorted((r.wiki, r.range_start) for r in skipped.collect()) == [("v", R0), ("v", R1), ("w", R2)]


def test_flags_tags_and_absent_keys(spark, landed):
    rows, _ = feed.feed_scan(landed)
    by_id = {r.rcid: r for r in rows.collect()}
    assert by_id[1].bot is True and by_id[2].bot is False
    assert by_id[3].minor is True  # a flag key holding null is still present
    assert by_id[1].tags == '["x","é"]'
    assert by_id[2].tags is None and by_id[2].user is None


def test_range_counts(spark, landed):
    got = {(r.wiki, r.range_start): (r.status, r.records) for r in feed.range_counts(landed).collect()}
    assert got[("w", R0)] == ("loaded", 3)
    assert got[("w", R1)] == ("loaded", 0)
    assert got[("w", R2)] == ("skipped", None)


def test_ingest_changes_writes_tables(spark, landed, tmp_path):
    run = pipeline.ingest_changes(landed, str(tmp_path / "run"))
    assert run.changes.count() == 3
    assert run.quarantine.count() == 4
    assert run.skipped.count() == 3
    row = run.changes.where("rcid = 2").first()
    assert row.tags == "" and row.user == "" and row.pageid == 10


def test_resume_plan(spark, landed):
    plan = pipeline.resume_plan(parse_feed_responses(landed), "2024-10-31 00:00:00", "2024-10-31 02:59:59")
    got = {(r.wiki, r.range_start): (r.attempts, r.state, r.resume_from) for r in plan.collect()}
    assert got[("w", R2)] == (2, "failed", None)
    assert got[("v", R0)] == (1, "failed", None)
    assert got[("v", R2)] == (0, "unscanned", None)
    assert ("w", R0) not in got and ("w", R1) not in got


def test_stopped_range_resumes_from_cursor(spark):
    landed = feed_rows(spark, [(1, "w", R0, 1, 0, 200, PAGE_A)])
    plan = pipeline.resume_plan(parse_feed_responses(landed), "2024-10-31 00:00:00", "2024-10-31 00:59:59")
    assert [(r.state, r.resume_from) for r in plan.collect()] == [("stopped", "a|1")]


# made-up lookup body: pages 0 and 13 are missing markers
LOOKUP = (
    '{"query":{"pages":{"0":{"pageid":0,"missing":""},'
    '"10":{"pageid":10,"title":"A","fullurl":"https://example.org/a","revisions":[{"rev":1,"revid":7}]},'
    '"11":{"pageid":11,"revisions":[]},"12":{"pageid":12},"13":{"pageid":13,"missing":null}}}}'
)


def test_lookup_found_and_missing(spark, tmp_path):
    landed = spark.createDataFrame(
        [(1, "0|10|11|12|13", T, 200, LOOKUP), (2, "0|10|11|12|13", T, 200, LOOKUP), (3, "1", T, 503, HTML)],
        LOOKUP_PAGES_SCHEMA,
    )
    run = pipeline.ingest_pages(landed, str(tmp_path / "run"))
    pages = {r.pageid: r for r in run.pages.collect()}
    assert sorted(pages) == [10, 11, 12]
    assert pages[10].revisions == '[{"revid":7,"parentid":null,"user":null,"timestamp":null,"comment":null}]'
    assert pages[11].revisions == "[]" and pages[12].revisions == ""
    assert sorted(r.pageid for r in run.missing.collect()) == [0, 0, 13, 13]
    assert run.quarantine.count() == 1
    reasons = {r.request_id: r.reason for r in parse_lookup_responses(landed).collect()}
    assert reasons == {1: None, 2: None, 3: "http"}


def test_error_body_is_not_empty(spark):
    landed = feed_rows(spark, [(1, "w", R0, 1, 0, 200, ERROR)])
    rows, skipped = feed.feed_scan(landed)
    assert rows.count() == 0 and skipped.count() == 1
    assert parse_feed_responses(landed).where(F.col("reason") == "error").count() == 1


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        # made-up bodies: a good one, and such as hold more or less than one JSON object
        (EMPTY, None),
        (f" {EMPTY}\n", None),
        (EMPTY + ' {"x":1}', "unparseable"),
        (EMPTY + "," + EMPTY, "unparseable"),
        (EMPTY + "}", "unparseable"),
        (EMPTY + ',"mark":"1"} {"a":{}', "unparseable"),
        (EMPTY.replace('"', "'"), "unparseable"),
        (f"[{EMPTY}]", "unparseable"),
        ("", "unparseable"),
        (None, "unparseable"),
        ('{"query":"none"}', "shape"),
        ('{"query":{"recentchanges":{}}}', "shape"),
        ('{"error":"busy","query":"none"}', "error"),
    ],
)
def test_a_body_is_exactly_one_object(spark, body, reason):
    feed = feed_rows(spark, [(1, "w", R0, 1, 0, 200, body)])
    assert parse_feed_responses(feed).first().reason == reason
    pages = body and body.replace('"recentchanges":[]', '"pages":{}')
    lookup = spark.createDataFrame([(1, "7", T, 200, pages)], LOOKUP_PAGES_SCHEMA)
    assert parse_lookup_responses(lookup).first().reason == reason
