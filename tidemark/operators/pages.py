"""Page metadata: latest record per page, lookups against the feed's keys.

A page can be fetched many times.  Its *latest* record is the one with the
greatest ``fetched_at``; ties prefer a found record over a missing marker,
then the greatest ``lastrevid`` and the smallest of the other fields, in the
order of :data:`TIE_FIELDS` (nulls lowest).  The page table holds one row per page whose
latest record is not a marker.  The rule is a total order, so merging
records in any order or batches gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import calendar_day, parse_change_time
from tidemark.operators.cleaning import dedup_keep_first


# Fields that decide between records of the same fetch and revision, the first one first.
TIE_FIELDS = ["title", "fullurl", "length", "touched", "ns", "contentmodel", "pagelanguage", "revisions"]


def preferred_first(columns: list[str]) -> list[Column]:
    """Sort order of one page's records of the same fetch, by those of ``columns`` that count."""
    ties = [F.col(c).asc_nulls_first() for c in TIE_FIELDS if c in columns]
    return [F.col("missing").isNotNull().asc(), F.col("lastrevid").desc_nulls_last(), *ties]


def latest_records(page_records: DataFrame, key: str = "pageid") -> DataFrame:
    """One row per page: its latest record, markers included.

    A caller that needs no ``revisions`` can leave them out; they are the last
    field to decide, so all others stay the same.
    """
    w = Window.partitionBy(key).orderBy(F.col("fetched_at").desc_nulls_last(), *preferred_first(page_records.columns))
    return page_records.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def current_pages(page_records: DataFrame) -> DataFrame:
    """The page table: latest record per page, pages whose latest is a marker removed."""
    return latest_records(page_records).where(F.col("missing").isNull()).drop("missing")


def distinct_keys(changes: DataFrame, key: str = "pageid") -> DataFrame:
    """Distinct non-null keys of the feed (0 is a key)."""
    return changes.where(F.col(key).isNotNull()).select(key).distinct()


def changed_pages(changes: DataFrame, page_records: DataFrame) -> DataFrame:
    """Current metadata of every existing page that the feed touched.

    A semi-join of the page table against the feed's distinct keys; the
    key set is never collected or broadcast by force, Spark picks the join
    from measured sizes.
    """
    return current_pages(page_records).join(distinct_keys(changes), "pageid", "left_semi")


def page_change_counts(changes: DataFrame, page_records: DataFrame) -> DataFrame:
    """Distinct changes and rows per page of the feed, with the current title."""
    per_change = (
        changes.where(F.col("pageid").isNotNull())
        .groupBy("pageid", "rcid")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    counts = per_change.groupBy("pageid").agg(
        F.count(F.lit(1)).alias("num_changes"), F.sum("_rows").cast("long").alias("num_rows")
    )
    return counts.join(page_titles(page_records), "pageid", "left")


def page_titles(page_records: DataFrame) -> DataFrame:
    """Current title of every existing page, as ``page_title``."""
    return current_pages(page_records.drop("revisions")).select("pageid", F.col("title").alias("page_title"))


def changes_enriched(changes: DataFrame, page_records: DataFrame) -> DataFrame:
    """First-arrived version of each change with its page's current metadata."""
    firsts = dedup_keep_first(
        changes.select("rcid", "pageid", "timestamp", "title", "range_start", "page_no", "pos"), ["rcid"]
    )
    pages = current_pages(page_records.drop("revisions")).select(
        "pageid",
        F.col("title").alias("page_title"),
        F.col("length").alias("page_length"),
        F.col("lastrevid").alias("page_lastrevid"),
    )
    return left_join_keyed(firsts, pages, "pageid").select(
        "rcid",
        "pageid",
        parse_change_time("timestamp").alias("change_time"),
        "title",
        "page_title",
        "page_length",
        "page_lastrevid",
    )


def left_join_keyed(left: DataFrame, right: DataFrame, key: str, spread: int = 64) -> DataFrame:
    """Left join on ``key`` that keeps null-keyed left rows from piling up in one task.

    A null key matches nothing, but hash partitioning would send every such
    row to the same task.  A second join key, zero on the right and on keyed
    left rows, takes a hash-derived value in ``[0, spread)`` on null-keyed
    left rows, so they spread over ``spread`` tasks; the result is the plain
    left join.
    """
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*left.columns), F.lit(spread))).otherwise(F.lit(0))
    salted_left = left.withColumn("_salt", salt.cast("int"))
    salted_right = right.withColumn("_salt", F.lit(0))
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")


def page_revision_history(page_records: DataFrame) -> DataFrame:
    """One row per revision element of every page record, with typed times."""
    rev = F.col("_rev")
    return page_records.select("pageid", "fetched_at", F.explode("revisions").alias("_rev")).select(
        "pageid",
        "fetched_at",
        rev["revid"].alias("revid"),
        rev["parentid"].alias("parentid"),
        rev["user"].alias("user"),
        parse_change_time(rev["timestamp"]).alias("rev_time"),
    )


def lookup_coverage(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Per changed or requested page id: whether a lookup answered it, its tries, and why it last failed.

    ``responses`` are parsed lookup responses.  A response answers the ids that
    it has an entry for, pages marked missing included.
    """
    ids = F.array_distinct(F.transform(F.split("requested_ids", r"\|"), lambda i: i.try_cast("long")))
    asked = responses.select("request_id", "fetched_at", "reason", F.map_keys("pages").alias("keys"), ids.alias("ids"))
    # looked up before the ids are spread over rows, so that pages aren't repeated for each
    answers = F.transform(
        "ids", lambda i: F.struct(i.alias("pageid"), F.coalesce(F.array_contains("keys", i.cast("string")), F.lit(False)).alias("answered"))
    )
    tries = asked.select("request_id", "fetched_at", "reason", F.inline(answers)).withColumn("tries", F.lit(1))
    changed = changes.select("pageid", F.lit(True).alias("in_changes"))
    failed = F.col("reason").isNotNull()
    return (
        tries.unionByName(changed, allowMissingColumns=True)
        .where(F.col("pageid").isNotNull())
        .groupBy("pageid")
        .agg(
            F.coalesce(F.bool_or("in_changes"), F.lit(False)).alias("in_changes"),
            F.coalesce(F.bool_or("answered"), F.lit(False)).alias("answered"),
            F.count("tries").alias("tries"),
            F.count_if(failed).alias("failures"),
            F.max_by("reason", F.when(failed, F.struct("fetched_at", "request_id"))).alias("last_failure"),
        )
    )


# What makes up the state of a page.
PAGE_STATE = ["is_missing", "ns", "title", "contentmodel", "lastrevid", "length"]


def _state_changes(records: DataFrame, keys: list[str]) -> DataFrame:
    """Records whose state differs from that of the record before, by time within ``keys``."""
    state = F.struct(*PAGE_STATE)
    before = F.lag(state).over(Window.partitionBy(*keys).orderBy("valid_from"))
    return records.withColumn("_before", before).where(~state.eqNullSafe(F.col("_before"))).drop("_before")


def page_history(page_records: DataFrame) -> DataFrame:
    """One row per span of time in which a page's state held.

    Spans run from one fetch to another; a page's last one has no end.  Days are
    reduced to their changes first, so a page that is fetched all the time
    brings few rows to the task that orders its history.
    """
    columns = ["missing", "lastrevid", *TIE_FIELDS]
    first = Window.partitionBy("pageid", "fetched_at").orderBy(*preferred_first(columns))
    records = (
        page_records.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .withColumn("is_missing", F.col("missing").isNotNull())
        .select("pageid", F.col("fetched_at").alias("valid_from"), *PAGE_STATE, calendar_day("fetched_at").alias("_day"))
    )
    changes = _state_changes(_state_changes(records, ["pageid", "_day"]), ["pageid"])
    valid_to = F.lead("valid_from").over(Window.partitionBy("pageid").orderBy("valid_from"))
    return changes.select("pageid", "valid_from", valid_to.alias("valid_to"), *PAGE_STATE)


def pages_to_refresh(changes: DataFrame, page_records: DataFrame) -> DataFrame:
    """Changed pages whose stored metadata is absent (``new``) or out of date (``stale``).

    A page marked missing is due again only if it changed after that lookup.
    """
    changed = changes.where(F.col("pageid") > 0).groupBy("pageid").agg(
        F.max("revid").alias("latest_revid"),
        # the text sorts like the time
        F.max("timestamp").alias("last_change"),
    )
    latest = latest_records(page_records.drop("revisions")).select(
        "pageid", "fetched_at", F.col("missing").isNotNull().alias("is_missing"), F.col("lastrevid").alias("stored_revid")
    )
    behind = ~F.col("is_missing") & (F.coalesce("stored_revid", F.lit(0)) < F.col("latest_revid"))
    reason = F.when(F.col("is_missing").isNull(), "new").when(
        (parse_change_time("last_change") > F.col("fetched_at")) | behind, "stale"
    )
    return (
        changed.join(latest, "pageid", "left")
        .select("pageid", reason.alias("reason"), "latest_revid", "stored_revid")
        .where(F.col("reason").isNotNull())
    )
