"""Small hand-built cases with known answers: slots, ranges, cleaning, keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.times import format_change_time, parse_change_time
from tidemark.operators import cleaning, keys, quality, ranges
from tidemark.operators.slots import rolling_window_counts
from tidemark.plans import models

D = dt.datetime

# made-up feed rows: (change_id, pageid, timestamp)
FEED = [
    (1, 10, "2024-10-31T00:00:00Z"),
    (2, 10, "2024-10-31T00:07:30Z"),
    (3, 11, "2024-10-31T00:14:59Z"),
    (4, 11, "2024-10-31T00:15:00Z"),
    (5, 12, "2024-10-31T00:29:59Z"),
    (6, 0, "2024-10-31T01:00:00Z"),
    (7, None, "2024-10-31T01:05:00Z"),
    (8, 12, "2024-10-31T02:30:00Z"),
    (9, 13, "2024-10-31T23:45:00Z"),
    (10, 10, "2024-10-31T23:59:59Z"),
]
FEED_SCHEMA = "change_id bigint, pageid bigint, timestamp string"


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(FEED, FEED_SCHEMA)


def test_busiest_slots_keeps_ties(feed):
    rows = sorted(tuple(r) for r in models.busiest_slots(feed).collect())
    assert rows == [
        (D(2024, 10, 31, 0, 0), D(2024, 10, 31, 0, 30), 3),
        (D(2024, 10, 31, 0, 15), D(2024, 10, 31, 0, 45), 2),
        (D(2024, 10, 31, 1, 0), D(2024, 10, 31, 1, 30), 2),
        (D(2024, 10, 31, 23, 45), D(2024, 11, 1, 0, 15), 2),
    ]


def test_rank_leaves_gaps(feed):
    ranks = {r.time_slot_start: r.rank for r in models.ranked_slots(feed).collect()}
    assert ranks[D(2024, 10, 31, 2, 30)] == 5
    assert sorted(ranks.values()) == [1, 2, 2, 2, 5]


def test_null_times_form_one_slot(spark, feed):
    extra = spark.createDataFrame([(20 + i, 1, None) for i in range(4)], FEED_SCHEMA)
    rows = models.busiest_slots(feed.unionByName(extra)).collect()
    assert len(rows) == 5
    assert [tuple(r) for r in rows if r.time_slot_start is None] == [(None, None, 4)]


def test_empty_input_gives_no_slots(spark):
    assert models.busiest_slots(spark.createDataFrame([], FEED_SCHEMA)).count() == 0


def test_empty_text_is_an_error(spark):
    bad = spark.createDataFrame([(1, 1, "")], FEED_SCHEMA)
    with pytest.raises(Exception):
        models.busiest_slots(bad).collect()


def test_rolling_windows(feed):
    windows = rolling_window_counts(feed.select(parse_change_time("timestamp").alias("change_time")))
    got = {r.window_start: r.num_changes for r in windows.collect()}
    assert len(got) == 9
    assert got[D(2024, 10, 31, 0, 0)] == 5
    assert got[D(2024, 10, 30, 23, 45)] == 3
    assert sorted(got.values()) == [1, 1, 2, 2, 2, 2, 2, 3, 5]
    assert sum(got.values()) == 2 * len(FEED)
    assert models.busiest_rolling_windows(feed).count() == 7


def test_times_ignore_session_zone(spark, feed):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        dst = spark.createDataFrame([(1, 1, "2024-03-10T02:14:00Z")], FEED_SCHEMA)
        row = dst.select(parse_change_time("timestamp").alias("t")).select(
            "t", format_change_time("t").alias("text")
        ).first()
        assert row.t == D(2024, 3, 10, 2, 14)
        assert row.text == "2024-03-10T02:14:00Z"
        ny = sorted(tuple(r) for r in models.busiest_slots(feed).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ny == sorted(tuple(r) for r in models.busiest_slots(feed).collect())


@pytest.mark.parametrize(
    "lo, hi, n",
    [
        ("00:00:00", "23:59:59", 24),
        ("00:00:00", "02:00:00", 2),
        ("00:20:00", "01:30:00", 2),
        ("05:00:00", "05:00:00", 0),
        ("05:00:00", "01:00:00", 0),
    ],
)
def test_split_spans(spark, lo, hi, n):
    spans = spark.createDataFrame(
        [(D.fromisoformat(f"2024-10-31T{lo}"), D.fromisoformat(f"2024-10-31T{hi}"))],
        "lo timestamp_ntz, hi timestamp_ntz",
    )
    got = ranges.split_spans(spans).orderBy("range_start").collect()
    assert len(got) == n
    if n:
        assert got[0].range_start == D.fromisoformat(f"2024-10-31T{lo}")
        assert got[-1].range_end == D.fromisoformat(f"2024-10-31T{hi}")
        for a, b in zip(got, got[1:]):
            assert a.range_end == b.range_start
    if (lo, hi) == ("00:20:00", "01:30:00"):
        assert got[0].range_end == D(2024, 10, 31, 1, 20)


# made-up dirty rows: seq is the arrival order
DIRTY = [
    (1, 1, "a", ["x"], 5),
    (2, 1, "a", ["x"], 5),
    (3, 1, "b", ["y"], None),
    (4, 2, None, [], 7),
    (5, 2, "", [], 7),
    (6, None, "c", None, 1),
    (7, None, "c", None, 1),
]
DIRTY_SCHEMA = "seq bigint, id bigint, title string, tags array<string>, n bigint"


@pytest.fixture()
def dirty(spark):
    return spark.createDataFrame(DIRTY, DIRTY_SCHEMA).repartition(3)


def test_clean_whole_rows(dirty):
    compared = ["id", "title", "tags", "n"]
    assert cleaning.duplicate_count(dirty, compared).first().duplicates == 2
    cleaned = cleaning.clean_table(dirty.drop("seq"))
    rows = sorted(cleaned.collect(), key=lambda r: (r.id is None, r.id or 0, r.title))
    assert len(rows) == 5
    assert [r.title for r in rows if r.id == 2] == ["", ""]
    assert [r.tags for r in rows if r.id is None] == [""]
    assert [r.n for r in rows if r.title == "b"] == [None]


def test_keep_first_by_id(dirty):
    assert cleaning.duplicate_count(dirty, ["id"]).first().duplicates == 4
    firsts = cleaning.dedup_keep_first(dirty, ["id"], ["seq"])
    assert sorted(r.seq for r in firsts.collect()) == [1, 4, 6]


def test_subset_checks(dirty):
    with pytest.raises(ValueError):
        cleaning.dedup_keep_first(dirty, ["nope"], ["seq"])
    with pytest.raises(ValueError):
        cleaning.dedup_rows(dirty, [])


def test_dedup_is_idempotent(dirty):
    once = cleaning.dedup_rows(dirty.drop("seq"))
    assert sorted(map(tuple, cleaning.dedup_rows(once).collect()), key=str) == sorted(
        map(tuple, once.collect()), key=str
    )


def test_key_batches(spark):
    ids = spark.range(1, 121).select(F.col("id").alias("pageid"))
    batches = keys.key_batches(ids.repartition(7)).collect()
    assert sorted(len(r.ids) for r in batches) == [20, 50, 50]
    assert sorted(x for r in batches for x in r.ids) == list(range(1, 121))
    for r in batches:
        assert r.request == "|".join(str(i) for i in r.ids)


def test_join_keys_text(spark):
    from tidemark.functions.json import join_ids

    row = spark.createDataFrame([([0, 10, 11],)], "ids array<bigint>").select(join_ids("ids").alias("t")).first()
    assert row.t == "0|10|11"


def test_starter_model_checks(spark):
    first = spark.sql("SELECT 1 AS id UNION ALL SELECT NULL AS id")
    second = first.where(F.col("id") == 1)
    assert quality.check_unique(first, "id").count() == 0
    assert quality.check_not_null(first, "id").count() == 1
    assert quality.check_unique(second, "id").count() == 0
    assert quality.check_not_null(second, "id").count() == 0
    more = spark.sql("SELECT * FROM VALUES (1), (1), (NULL), (NULL) AS t(id)")
    assert [tuple(r) for r in quality.check_unique(more, "id").collect()] == [(1, 2)]
    assert quality.check_not_null(more, "id").count() == 2


def test_number_rows_splits_a_hot_group(spark):
    from tidemark.operators.ordering import number_rows

    # made-up rows: group 1 holds 90% of them
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 == 0, F.lit(2)).otherwise(F.lit(1)).alias("g"), (F.col("id") * 7 % 5000).alias("v")
    )
    got = number_rows(df, ["v"], group_by=["g"], partitions=9).collect()
    for g in (1, 2):
        rows = sorted((r.v, r.seq) for r in got if r.g == g)
        assert [s for _, s in rows] == list(range(1, len(rows) + 1))


def test_records_and_batches(spark):
    from tidemark.sources.records import concat_batches, records_to_table

    # made-up records with ragged keys
    raw = spark.createDataFrame([('{"pageid": 1, "url": "a"}',), ('{"pageid": 2}',)], "rec string")
    table = records_to_table(raw, "rec", "pageid bigint, url string, revisions string")
    assert sorted(map(tuple, table.collect())) == [(1, "a", None), (2, None, None)]
    a = spark.createDataFrame([(1, "x")], "id bigint, t string")
    b = spark.createDataFrame([(1, 5), (1, 5)], "id bigint, n bigint")
    both = concat_batches([a, b])
    assert both.count() == 3 and both.columns == ["id", "t", "n"]
