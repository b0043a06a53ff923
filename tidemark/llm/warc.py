"""WARC archives with an index, read back by coalesced byte ranges.

Each record is a gzip member of its own, so it can be read alone.  Writing
yields an index row per record (file, offset, length, URL, digest).  Reading
starts from index rows: those of one file are sorted by offset, neighbouring
ranges are joined into one read, and the records are cut from it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir

#: A file is closed once it is this long.
FILE_BYTES = 256 << 20
#: Ranges at most this far apart are read at once, up to this many bytes.
GAP, READ_BYTES = 64 << 10, 8 << 20

INDEX = "page_id long, url string, record_type string, payload_digest string, file string, offset long, length long"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages whose payload another page holds too: ``page_id``, the payload's ``digest``, and ``refers_to``, the largest such id.

    Payloads shorter than ``min_bytes`` are never shared.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    path = fresh_dir(spark, "payload-digests")
    pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).write.parquet(path)
    digests = spark.read.parquet(path).where(F.col("size") >= min_bytes)
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(shared, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str, str]:
    """The record's bytes, type and payload digest."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + payload if refers_to is None else http
    name = f"uuid:{uuid.uuid4()}" if page_id is None else f"page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{name}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f-\x9f]", lambda m: quote(m[0]), url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0), kind, digest


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record per page into archives below ``folder`` and return the stored index.

    Pages are rows of ``page_id``, ``url``, ``html``; null html is an empty
    payload.  Of equal payloads, the page of the largest id is stored whole
    (response) and the others refer to it (revisit).  Rows that repeat a page
    are written each time, and those of other payloads are records of their own.
    A page without an id is stored whole, and nothing refers to it.  ``folder`` must be reachable by all executors.  A retried
    task writes files of new names, and the index names only those of the
    attempt that finished.
    """
    spark = pages.sparkSession
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if out is None or offset >= FILE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data, kind, digest = _record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)
                out.write(data)
                rows.append((row["page_id"], row["url"], kind, digest, name, offset, len(data)))
                offset += len(data)
            names = ["page_id", "url", "record_type", "payload_digest", "file", "offset", "length"]
            types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        if out:
            out.close()

    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")
    records = pages.select("page_id", "url", "html", digest).join(revisits(pages, min_bytes), ["page_id", "digest"], "left")
    index = f"{folder}/index"
    records.mapInArrow(run, INDEX).write.parquet(index)
    return spark.read.parquet(index)


def _ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Sorted index rows in runs that one read covers."""
    run: list[dict] = []
    for row in rows:
        if run and (
            row["file"] != run[0]["file"]
            or row["offset"] - run[-1]["offset"] - run[-1]["length"] > GAP
            or row["offset"] + row["length"] - run[0]["offset"] > READ_BYTES
        ):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def _parsed(data: bytes) -> tuple[int | None, str, str, int | None, int, bytes | None]:
    """Page id, type, digest, page referred to, size of the full payload, and the payload if it is there."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    found = (re.search(r"urn:page:(-?\d+)", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    page, refers = (m and int(m[1]) for m in found)
    if fields["WARC-Type"] == "response":
        if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record of page {page} is damaged")
        return page, "response", digest, None, size, payload
    return page, "revisit", digest, refers, size, None


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` rows select from the archives below ``folder``.

    Columns: ``page_id``, ``record_type``, ``payload_digest`` (base32 SHA-1) and
    ``payload_bytes`` of the full payload, ``refers_to``, and ``html``, which is
    null for revisits.  A response that doesn't match its digest fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for rows in _ranges(batch.to_pylist()):
                with store.open_input_file(f"{root}/{rows[0]['file']}") as archive:
                    first = rows[0]["offset"]
                    data = archive.read_at(rows[-1]["offset"] + rows[-1]["length"] - first, first)
                found = [_parsed(data[r["offset"] - first : r["offset"] - first + r["length"]]) for r in rows]
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "record_type", "payload_digest", "refers_to", "payload_bytes", "html"])

    # the index is small, so the number of tasks follows the archives
    files = index.select("file").distinct().count()
    wanted = index.select("file", "offset", "length").repartition(max(1, files), "file").sortWithinPartitions("file", "offset")
    return wanted.mapInArrow(
        run, "page_id long, record_type string, payload_digest string, refers_to long, payload_bytes long, html string"
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's record."""
    folder = fresh_dir(pages.sparkSession, "archives")
    index = write_archives(pages, folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
