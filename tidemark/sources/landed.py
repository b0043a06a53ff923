"""Readers for the landed tables: change rows, page records and raw responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.responses import FEED_PAGES_SCHEMA, LOOKUP_PAGES_SCHEMA

# Landed change rows, one per record as a feed scan returned it.
CHANGES_SCHEMA = (
    "rcid bigint, type string, ns int, title string, pageid bigint, revid bigint, old_revid bigint, "
    "user string, userid bigint, bot boolean, minor boolean, oldlen bigint, newlen bigint, "
    "timestamp string, comment string, tags array<string>, logtype string, logaction string, "
    "range_start timestamp_ntz, page_no int, pos int"
)

# Landed page-lookup records, one per record a lookup returned.
PAGE_RECORDS_SCHEMA = (
    "pageid bigint, ns int, title string, missing string, contentmodel string, pagelanguage string, "
    "touched string, lastrevid bigint, length bigint, fullurl string, "
    "revisions array<struct<revid:bigint,parentid:bigint,user:string,timestamp:string,comment:string>>, "
    "fetched_at timestamp_ntz"
)

# Recorded requests to the live feed with their answers, and the page lookup's records as JSON text.
EXCHANGES_SCHEMA = (
    "exchange_id bigint, wiki string, rcstart string, rcend string, rccontinue string, http_status int, body string"
)
KNOWN_PAGES_SCHEMA = "pageid bigint, record string"


def table_path(folder: str, name: str) -> str:
    """Path of a landed table inside its folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed change rows, read with their fixed schema."""
    return spark.read.schema(CHANGES_SCHEMA).parquet(table_path(folder, "changes"))


def read_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed page-lookup records, read with their fixed schema."""
    return spark.read.schema(PAGE_RECORDS_SCHEMA).parquet(table_path(folder, "page_records"))


def read_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed responses, read with an explicit schema (no inference)."""
    return spark.read.schema(FEED_PAGES_SCHEMA).parquet(table_path(folder, "feed_pages"))


def read_lookup_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lookup responses, read with an explicit schema."""
    return spark.read.schema(LOOKUP_PAGES_SCHEMA).parquet(table_path(folder, "lookup_pages"))


def read_feed_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded requests to the live change feed, with their answers."""
    return spark.read.schema(EXCHANGES_SCHEMA).parquet(table_path(folder, "feed_exchanges"))


def read_service_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the live page lookup knows, one record per page."""
    return spark.read.schema(KNOWN_PAGES_SCHEMA).parquet(table_path(folder, "service_pages"))
