"""Reading landed API responses: change-feed pages and page lookups.

Responses are landed once, raw, as rows with an HTTP status and a JSON body;
everything downstream is derived from that table, so a task retry or a
second action never repeats a request.  Each body is parsed exactly once,
on the executors, with ``from_json`` into a fixed schema whose records are
``map<string,string>``: a map keeps the difference between an absent key and
a key holding JSON null, which the flag keys and the ``missing`` marker
need.  Bodies that fail to parse are recognised through Spark's corrupt
record column rather than being read as empty.

A response is *good* when its status is 200 and its body is a JSON object
with the expected shape; every other response gets a reason:
``http`` (status not 200), ``unparseable`` (not a complete JSON object),
``error`` (a top-level ``error`` key) or ``shape`` (no array at
``query.recentchanges`` / no object at ``query.pages``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import REVISION_TYPE, has_key, json_text

# Landed change-feed responses, one row per response.
FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("wiki", T.StringType()),
        T.StructField("range_start", T.TimestampNTZType()),
        T.StructField("range_end", T.TimestampNTZType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Landed page-lookup responses, one row per response.
LOOKUP_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_ids", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

_CORRUPT = "_corrupt_record"
_FEED_BODY = "`continue` string, error string, query struct<recentchanges: array<map<string,string>>>"
_LOOKUP_BODY = "error string, query struct<pages: map<string, map<string,string>>>"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Fields of a change record with their types, in output order.
CHANGE_FIELDS = [
    ("rcid", "bigint"),
    ("type", "string"),
    ("ns", "int"),
    ("title", "string"),
    ("pageid", "bigint"),
    ("revid", "bigint"),
    ("old_revid", "bigint"),
    ("user", "string"),
    ("userid", "bigint"),
    ("oldlen", "bigint"),
    ("newlen", "bigint"),
    ("timestamp", "string"),
    ("comment", "string"),
    ("logtype", "string"),
    ("logaction", "string"),
]
# Keys whose presence, not value, is the flag.
FLAG_KEYS = ["bot", "minor", "new", "anon", "userhidden", "commenthidden"]

# Fields of a page record with their types, in output order.
PAGE_FIELDS = [
    ("pageid", "bigint"),
    ("ns", "int"),
    ("title", "string"),
    ("contentmodel", "string"),
    ("pagelanguage", "string"),
    ("touched", "string"),
    ("lastrevid", "bigint"),
    ("length", "bigint"),
    ("fullurl", "string"),
    ("canonicalurl", "string"),
    ("editurl", "string"),
]


def parse_body(schema: str, body: Column | str = "body") -> Column:
    """A response's body parsed once, as ``parsed.body``, with what tells whether it is exactly one JSON value.

    The parser stops after the first value and ignores what follows.  So the body
    is parsed as a part of a larger object, in which a mark made from the body
    comes after it; only a body that ends where its value does leads to that mark.
    """
    body = F.col(body) if isinstance(body, str) else body
    mark = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit('{"body":'), body, F.lit(',"mark":"'), mark, F.lit('"}'))
    parsed = F.from_json(wrapped, f"body struct<{schema}>, mark string, {_CORRUPT} string", _PARSE_OPTIONS)
    return F.struct(parsed.alias("parsed"), mark.alias("mark"))


def _reason(p: Column, raw: Column, status: Column, shape_ok: Column) -> Column:
    """Why a response is not good, or null.

    A response with records is good even if it reports an error beside them.
    """
    whole = p["parsed"]["mark"].eqNullSafe(p["mark"])
    keys = F.json_object_keys(raw)
    return (
        F.when(status.isNull() | (status != 200), F.lit("http"))
        .when(~whole | raw.isNull(), F.lit("unparseable"))
        .when(p["parsed"][_CORRUPT].isNull() & shape_ok, F.lit(None).cast("string"))
        .when(keys.isNull(), F.lit("unparseable"))
        .when(F.array_contains(keys, "error"), F.lit("error"))
        .otherwise(F.lit("shape"))
    )


def parse_feed_responses(feed_pages: DataFrame) -> DataFrame:
    """One row per landed feed response with its parse result.

    Adds ``reason`` (null when good), ``has_continue`` (a ``continue``
    object is present), ``rccontinue`` (its cursor text) and ``records``
    (``array<map<string,string>>``, null unless good).  The body column is
    dropped; the slow ``json_object_keys`` check runs only on bodies that
    failed to parse.
    """
    staged = feed_pages.withColumn("_p", parse_body(_FEED_BODY))
    p = F.col("_p.parsed.body")
    cont = p["continue"]
    reason = _reason(F.col("_p"), F.col("body"), F.col("http_status"), p["query"]["recentchanges"].isNotNull())
    return (
        staged.withColumn("reason", reason)
        .withColumn("has_continue", F.coalesce(F.ltrim(cont).startswith("{"), F.lit(False)))
        .withColumn("rccontinue", F.get_json_object(cont, "$.rccontinue"))
        .withColumn("records", F.when(F.col("reason").isNull(), p["query"]["recentchanges"]))
        .drop("_p", "body")
    )


def parse_lookup_responses(lookup_pages: DataFrame) -> DataFrame:
    """One row per landed lookup response with ``reason`` and ``pages``.

    ``pages`` is the ``query.pages`` object as ``map<string, map<string,string>>``,
    null unless the response is good.
    """
    staged = lookup_pages.withColumn("_p", parse_body(_LOOKUP_BODY))
    p = F.col("_p.parsed.body")
    reason = _reason(F.col("_p"), F.col("body"), F.col("http_status"), p["query"]["pages"].isNotNull())
    return (
        staged.withColumn("reason", reason)
        .withColumn("pages", F.when(F.col("reason").isNull(), p["query"]["pages"]))
        .drop("_p", "body")
    )


def change_record_columns(record: Column, tags_as_text: bool = True) -> list[Column]:
    """Typed columns of one change record (a ``map<string,string>``)."""
    cols = [record[name].cast(dtype).alias(name) for name, dtype in CHANGE_FIELDS]
    tags_raw = record["tags"]
    tags = (
        json_text(F.from_json(tags_raw, "array<string>"))
        if tags_as_text
        else F.from_json(tags_raw, "array<string>")
    )
    flags = [has_key(record, k).alias(k) for k in FLAG_KEYS]
    return cols + flags + [tags.alias("tags")]


# Output order of a flattened change record.
CHANGE_OUTPUT = [
    "rcid", "type", "ns", "title", "pageid", "revid", "old_revid", "user", "userid",
    "bot", "minor", "new", "anon", "userhidden", "commenthidden",
    "oldlen", "newlen", "timestamp", "comment", "tags", "logtype", "logaction",
]


def page_record_columns(record: Column) -> list[Column]:
    """Typed columns of one page record, with ``revisions`` as compact JSON text."""
    cols = [record[name].cast(dtype).alias(name) for name, dtype in PAGE_FIELDS]
    revisions = json_text(F.from_json(record["revisions"], f"array<{REVISION_TYPE}>"))
    return cols + [revisions.alias("revisions")]


def quarantine_rows(parsed: DataFrame, source: str, id_col: str, body_col: str | None = None) -> DataFrame:
    """Responses that are not good: ``(source, id, http_status, reason[, body])``."""
    body = [F.col(body_col).alias("body")] if body_col else []
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("id"),
        "http_status",
        "reason",
        *body,
    )
