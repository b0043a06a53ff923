"""Jobs over recorded live services, and combined change sources, against plain-Python versions."""

import datetime as dt
import json
from collections import Counter

import pytest

from tidemark.plans import jobs, live_run
from tidemark.sources.landed import read_changes, read_feed_exchanges, read_lookup_pages, read_service_pages
from tidemark.sources.responses import LOOKUP_PAGES_SCHEMA

DAY = dt.datetime(2025, 3, 17)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def scan_by_hand(spark, folder):
    """Per wiki and hour, the bodies that a scan reaches, and whether it came to the end."""
    answers, wikis = {}, set()
    for r in read_feed_exchanges(spark, folder).orderBy("exchange_id").collect():
        wikis.add(r.wiki)
        answers[r.wiki, r.rcstart, r.rcend, r.rccontinue] = (r.http_status, r.body)
    scans = {}
    for wiki in wikis:
        for hour in range(24):
            lo = DAY + dt.timedelta(hours=hour)
            hi = min(lo + dt.timedelta(hours=1), DAY + dt.timedelta(seconds=86399))
            bounds = [f"{t:%Y-%m-%dT%H:%M:%SZ}" for t in (lo, hi)]
            pages, cursor, sent, done = [], "", set(), False
            while cursor not in sent and (answer := answers.get((wiki, *bounds, cursor))):
                sent.add(cursor)
                pages.append(answer)
                try:
                    body = json.loads(answer[1]) if answer[0] == 200 else {}
                except ValueError:
                    body = {}
                if "recentchanges" not in body.get("query", {}):
                    break
                if "continue" not in body:
                    done = True
                    break
                cursor = body["continue"]["rccontinue"]
            scans[wiki, lo] = (pages, done)
    return scans


def test_scan_reaches_the_recorded_chain(spark, folder):
    expected = Counter(
        (wiki, lo, n, *page) for (wiki, lo), (pages, _) in scan_by_hand(spark, folder).items() for n, page in enumerate(pages)
    )
    landed = jobs.live_feed_scan(spark, folder).collect()
    assert Counter((r.wiki, r.range_start, r.page_no, r.http_status, r.body) for r in landed) == expected
    assert len({r.response_id for r in landed}) == len(landed)


def test_every_changed_page_is_looked_up_once(spark, folder):
    keys = {r.pageid for r in read_changes(spark, folder).select("pageid").distinct().collect()} - {None}
    known = {r.pageid: json.loads(r.record) for r in read_service_pages(spark, folder).collect()}
    found = jobs.page_lookup_fetch(spark, folder).collect()
    assert sorted(r.pageid for r in found) == sorted(keys)
    assert len({r.request_id for r in found}) <= -(-len(keys) // 50) + 64
    for r in found:
        record = known.get(r.pageid, {"missing": ""})
        assert str(r.pageid) in r.requested_ids.split("|") and r.requested_ids.count("|") < 50
        assert (r.is_missing, r.title, r.lastrevid, r.length) == (
            "missing" in record, record.get("title"), record.get("lastrevid"), record.get("length")
        )


def test_live_run_counts_per_wiki(spark, folder):
    known = {r.pageid: json.loads(r.record) for r in read_service_pages(spark, folder).collect()}
    loaded, failed = {}, Counter()
    for (wiki, _), (pages, done) in scan_by_hand(spark, folder).items():
        records = loaded.setdefault(wiki, {})
        failed[wiki] += not done
        for _, body in pages if done else []:
            records |= {json.dumps(r, sort_keys=True): r.get("pageid") for r in json.loads(body)["query"]["recentchanges"]}
    expected = set()
    for wiki, records in loaded.items():
        missing = [("missing" in known.get(i, {"missing": ""})) for i in set(records.values()) - {None}]
        expected.add((wiki, failed[wiki], len(records), missing.count(False), missing.count(True)))
    assert {tuple(r) for r in jobs.live_ingest(spark, folder).collect()} == expected


def test_a_restart_asks_only_for_ids_without_an_answer(spark, tmp_path):
    keys = spark.range(130).withColumnRenamed("id", "pageid")
    path, busy, asked = str(tmp_path / "lookups"), {60}, []

    def look_up(batches):
        rows = []
        for r in batches.collect():
            asked.append(set(r.ids))
            # made-up answers; a request for a busy page fails
            body = json.dumps({"query": {"pages": {str(i): {"pageid": i, "title": f"t{i}"} for i in r.ids}}})
            status, body = (503, "busy") if busy & set(r.ids) else (200, body)
            rows.append((len(asked), r.request, dt.datetime(2025, 3, 17, len(asked)), status, body))
        return spark.createDataFrame(rows, LOOKUP_PAGES_SCHEMA)

    with pytest.raises(RuntimeError, match="1 page lookups failed"):
        live_run.land_lookups(keys, look_up, path, requests_at_once=2)
    assert sorted(map(len, asked)) == [30, 50, 50]
    busy.clear()
    responses = live_run.land_lookups(keys, look_up, path)
    assert asked[3:] == [next(ids for ids in asked[:3] if 60 in ids)]
    found = live_run.latest_answers(keys, responses).collect()
    assert {r.pageid: (r.title, r.asked_now) for r in found} == {i: (f"t{i}", i in asked[3]) for i in range(130)}
    # nothing is left to ask for
    again = live_run.latest_answers(keys, live_run.land_lookups(keys, look_up, path)).collect()
    assert len(asked) == 4 and len(again) == 130 and not any(r.asked_now for r in again)


def test_finished_lookup_keeps_landed_answers(spark, folder):
    keys = {r.pageid for r in read_changes(spark, folder).select("pageid").distinct().collect()} - {None}
    service = {r.pageid: json.loads(r.record) for r in read_service_pages(spark, folder).collect()}
    answers = {}
    for r in read_lookup_pages(spark, folder).orderBy("fetched_at", "request_id").collect():
        try:
            pages = json.loads(r.body)["query"]["pages"] if r.http_status == 200 else {}
        except (ValueError, KeyError):
            pages = {}
        answers |= pages
    expected = set()
    for key in keys:
        old = answers.get(str(key))
        record = old if old is not None else service.get(key, {"missing": ""})
        expected.add((key, old is None, "missing" in record, record.get("title"), record.get("lastrevid"), record.get("length")))
    found = jobs.resume_page_lookup(spark, folder).collect()
    assert len(found) == len(keys) and {tuple(r) for r in found} == expected
    assert any(r.asked_now for r in found) and not all(r.asked_now for r in found)


def test_combined_sources_hold_the_rows_of_both(spark, folder):
    combined = jobs.combine_change_sources(spark, folder)
    columns = combined.columns
    first = [r.asDict() | {"wiki": ""} for r in jobs.load_changes(spark, folder).collect()]
    second = [r.asDict() for r in jobs.ingest_changes(spark, folder).collect()]
    expected = Counter(tuple(r.get(c) for c in columns) for r in first + second)
    assert Counter(tuple(r) for r in combined.collect()) == expected


def test_peaks_are_checked_and_add_up(spark, folder):
    pages = jobs.busiest_slot_pages(spark, folder).groupBy("time_slot_start").agg({"num_changes": "sum", "share": "sum"}).collect()
    slots = {r.time_slot_start: r.num_changes for r in jobs.busiest_slots(spark, folder).collect()}
    assert {r.time_slot_start: r["sum(num_changes)"] for r in pages} == slots
    assert all(abs(r["sum(share)"] - 1) < 1e-9 for r in pages)
