"""Fetching a feed and page lookups from the live API, on the executors.

Both fetchers *land* responses: every response, good or bad, becomes one row
in the same layout as the landed tables (``feed_pages`` and
``lookup_pages``), and nothing is judged here.  The ingest pipeline then
picks complete scans, quarantines bad bodies and builds the tables, so a
live run and a run over stored responses share every later step.

- ``changefeed`` is a Python Data Source: one input partition per scan
  range, each task following its range's cursor chain (a range is serial by
  nature, so shorter ranges are the remedy for a busy hour).  A failed
  request ends that range's chain after landing the failure; the range is
  then incomplete and is listed by the resume plan for a rescan.
- :func:`fetch_lookups` maps batches of page ids (see ``key_batches``)
  through ``mapInArrow``: one request per batch of at most fifty ids.

Requests go through a *transport* chosen by a text option, built on the
executor: ``http`` (urllib, with a timeout and bounded retries on 429/5xx)
or ``replay:<file>`` (recorded request/response pairs, one JSON object per
line, for tests and reruns).  Land the fetched rows once (write them) and
derive everything from the stored copy: every action on a live read
fetches again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_ROW = (
    "response_id bigint, wiki string, range_start timestamp_ntz, range_end timestamp_ntz, attempt int, "
    "page_no int, fetched_at timestamp_ntz, http_status int, body string"
)
FEED_TYPES = pa.schema(
    [
        ("response_id", pa.int64()),
        ("wiki", pa.string()),
        ("range_start", pa.timestamp("us")),
        ("range_end", pa.timestamp("us")),
        ("attempt", pa.int32()),
        ("page_no", pa.int32()),
        ("fetched_at", pa.timestamp("us")),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ]
)
LOOKUP_ROW = "request_id bigint, requested_ids string, fetched_at timestamp_ntz, http_status int, body string"
ISO = "%Y-%m-%dT%H:%M:%SZ"

# Fixed request parameters of the two API calls.
FEED_PARAMS = {"action": "query", "list": "recentchanges", "format": "json", "rcdir": "newer"}
LOOKUP_PARAMS = {"action": "query", "prop": "info|revisions", "inprop": "url", "format": "json"}


def stable_id(*parts: object) -> int:
    """A positive 63-bit id derived from the request's identity."""
    digest = hashlib.sha256("\x1f".join(str(p) for p in parts).encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


class Transport(Protocol):
    """Sends a request and gives the answer's status and body, or none if there is no answer."""

    def get(self, endpoint: str, params: dict) -> tuple[int, str] | None: ...


class HttpTransport:
    """GET with a timeout; 429, 5xx and connection errors are retried with backoff."""

    def __init__(self, timeout: float = 30.0, retries: int = 3, backoff: float = 1.0):
        self.timeout, self.retries, self.backoff = timeout, retries, backoff

    def get(self, endpoint: str, params: dict) -> tuple[int, str]:
        url = f"{endpoint}?{urllib.parse.urlencode(sorted(params.items()))}"
        status, body = 0, ""
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", errors="replace")
                if status != 429 and status < 500:
                    return status, body
            except (urllib.error.URLError, TimeoutError) as err:
                status, body = 0, str(err)
            if attempt < self.retries:
                time.sleep(self.backoff * 2**attempt)
        return status, body


class ReplayTransport:
    """Answers requests from recorded pairs: ``{"params": {...}, "status": n, "body": "..."}``."""

    def __init__(self, path: str):
        self.answers: dict[str, tuple[int, str]] = {}
        if not os.path.exists(path):
            # a file shipped to the executors with SparkContext.addFile
            path = SparkFiles.get(os.path.basename(path))
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                if line.strip():
                    rec = json.loads(line)
                    self.answers[self.key(rec["params"])] = (int(rec["status"]), rec["body"])

    @staticmethod
    def key(params: dict) -> str:
        return json.dumps({k: str(v) for k, v in params.items()}, sort_keys=True)

    def get(self, endpoint: str, params: dict) -> tuple[int, str]:
        return self.answers.get(self.key(params), (404, "<html>not recorded</html>"))


def make_transport(spec: str):
    """Build the transport named by ``spec`` (on the executor that uses it)."""
    if spec == "http":
        return HttpTransport()
    if spec.startswith("replay:"):
        return ReplayTransport(spec[len("replay:"):])
    raise ValueError(f"unknown transport {spec!r}")


def hourly_ranges(start: dt.datetime, end: dt.datetime, minutes: int = 60) -> list[tuple[dt.datetime, dt.datetime]]:
    """``[lo, min(lo + step, end)]`` ranges anchored at ``start``; none when ``start >= end``."""
    out, lo, step = [], start, dt.timedelta(minutes=minutes)
    while lo < end:
        out.append((lo, min(lo + step, end)))
        lo += step
    return out


def next_request(status: int, body: str) -> dict | None:
    """The parameters that continue a scan after this answer; none if it ends here."""
    try:
        answer = json.loads(body) if status == 200 else None
    except ValueError:
        return None
    if not isinstance(answer, dict) or not isinstance(answer.get("query"), dict):
        return None
    found, further = answer["query"].get("recentchanges"), answer.get("continue")
    return further if isinstance(found, list) and isinstance(further, dict) else None


def scan_range(
    transport: Transport,
    endpoint: str,
    limit: int,
    wiki: str,
    lo: dt.datetime,
    hi: dt.datetime,
    attempt: int = 1,
    page_no: int = 0,
    cursor: str | None = None,
) -> Iterator[tuple]:
    """Responses of one range along its cursor chain, from ``cursor`` on if given.

    The scan ends with a failure, a request that nothing answers, or a cursor
    that it has sent before.
    """
    params = dict(FEED_PARAMS, rcstart=lo.strftime(ISO), rcend=hi.strftime(ISO), rclimit=limit)
    if cursor:
        params.update({"rccontinue": cursor, "continue": "-||"})
    sent = {cursor or ""}
    while answer := transport.get(endpoint, params):
        status, body = answer
        fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        yield (stable_id(wiki, lo, attempt, page_no), wiki, lo, hi, attempt, page_no, fetched, status, body)
        further = next_request(status, body)
        if further is None or further.get("rccontinue", "") in sent:
            return
        sent.add(further["rccontinue"])
        params |= further
        page_no += 1


class RangePartition(InputPartition):
    """One scan range to fetch."""

    def __init__(self, lo: dt.datetime, hi: dt.datetime):
        super().__init__((lo, hi))
        self.lo, self.hi = lo, hi


class FeedReader(DataSourceReader):
    """Plans one partition per range and follows each range's cursor chain."""

    def __init__(self, options: dict):
        self.endpoint = options["endpoint"]
        self.wiki = options.get("wiki", "")
        self.limit = int(options.get("limit", "500"))
        self.transport = options.get("transport", "http")
        self.ranges = hourly_ranges(
            dt.datetime.fromisoformat(options["start"]),
            dt.datetime.fromisoformat(options["end"]),
            int(options.get("range_minutes", "60")),
        )

    def partitions(self):
        return [RangePartition(*r) for r in self.ranges]

    def read(self, partition: RangePartition) -> Iterator[tuple]:
        yield from scan_range(make_transport(self.transport), self.endpoint, self.limit, self.wiki, partition.lo, partition.hi)


class FeedSource(DataSource):
    """``spark.read.format("changefeed")``: landed feed responses, one partition per range.

    Options: ``endpoint``, ``wiki``, ``start`` and ``end`` (ISO, both
    inclusive), ``range_minutes`` (60), ``limit`` (page size, 500),
    ``transport`` (``http`` or ``replay:<file>``).
    """

    @classmethod
    def name(cls) -> str:
        return "changefeed"

    def schema(self) -> str:
        return FEED_ROW

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the ``changefeed`` source available to ``spark.read.format``."""
    spark.dataSource.register(FeedSource)


def read_feed(spark: SparkSession, endpoint: str, wiki: str, start: str, end: str, transport: str = "http", **options) -> DataFrame:
    """Landed responses of a feed scan over ``[start, end]`` in hourly ranges."""
    register(spark)
    reader = spark.read.format("changefeed").option("endpoint", endpoint).option("wiki", wiki)
    reader = reader.option("start", start).option("end", end).option("transport", transport)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def rescan(plan: DataFrame, endpoint: str, transport: str = "http", limit: int = 500, tasks: int | None = None) -> DataFrame:
    """Landed responses that complete the ranges of a resume plan.

    A stopped range goes on with its attempt's next page, so that the pages
    landed before and after the stop make one complete attempt.  Other ranges
    are scanned from the start.  ``tasks`` is the number of ranges scanned at
    a time, by default one per core.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = make_transport(transport)
        for batch in batches:
            for r in batch.to_pylist():
                found = scan_range(
                    client, endpoint, limit, r["wiki"], r["range_start"], r["range_end"], r["attempt"], r["page_no"], r["resume_from"]
                )
                for row in found:
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, FEED_TYPES.types, strict=True)], schema=FEED_TYPES)

    ranges = plan.select("wiki", "range_start", "range_end", "attempt", "page_no", "resume_from")
    return ranges.repartition(tasks or plan.sparkSession.sparkContext.defaultParallelism).mapInArrow(fetch, FEED_ROW)


def fetch_lookups(batches: DataFrame, endpoint: str, transport: str = "http", tasks: int | None = None) -> DataFrame:
    """One landed lookup response per batch row (``request`` column: ids joined by ``|``).

    ``tasks`` is the number of requests sent at a time, by default one per core.
    """

    def fetch(it):
        client = make_transport(transport)
        for batch in it:
            requests = batch.column("request").to_pylist()
            out = {"request_id": [], "requested_ids": [], "fetched_at": [], "http_status": [], "body": []}
            for req in requests:
                status, body = client.get(endpoint, dict(LOOKUP_PARAMS, pageids=req))
                # a request repeated at another time is another one
                out["request_id"].append(stable_id("lookup", req, time.time_ns()))
                out["requested_ids"].append(req)
                out["fetched_at"].append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
                out["http_status"].append(status)
                out["body"].append(body)
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [
                        ("request_id", pa.int64()),
                        ("requested_ids", pa.string()),
                        ("fetched_at", pa.timestamp("us")),
                        ("http_status", pa.int32()),
                        ("body", pa.string()),
                    ]
                ),
            )

    requests = batches.select("request").repartition(tasks or batches.sparkSession.sparkContext.defaultParallelism)
    return requests.mapInArrow(fetch, LOOKUP_ROW)
