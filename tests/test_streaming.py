"""Streaming jobs: many micro-batches, restarts, late and out-of-order rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.cleaning import dedup_keep_first
from tidemark.operators.pages import current_pages
from tidemark.plans import jobs, models, pipeline
from tidemark.sources.landed import CHANGES_SCHEMA, PAGE_RECORDS_SCHEMA, read_changes, read_feed_pages, read_page_records
from tidemark.sources.responses import FEED_PAGES_SCHEMA
from tidemark.streaming import changes as sc
from tidemark.streaming import ingest as si

D = dt.datetime


def land_in_parts(df, folder, parts):
    """Write ``df`` as ``parts`` files, one micro-batch each, in a given order."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns[:1]), F.lit(parts)))
    for i in range(parts):
        piece = keyed.where(F.col("_part") == i).drop("_part")
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def stream_from(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_slot_counts_over_many_batches_and_restart(spark, small, tmp_path):
    changes = read_changes(spark, small)
    src = str(tmp_path / "src")
    land_in_parts(changes, src, 4)
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    sc.stream_slot_counts(stream_from(spark, src, CHANGES_SCHEMA), out, ckpt)
    # a restart with nothing new must leave the counts as they are
    sc.stream_slot_counts(stream_from(spark, src, CHANGES_SCHEMA), out, ckpt)
    # more rows land later (late rows included) and a restart picks them up once
    extra = changes.limit(50)
    extra.coalesce(1).write.parquet(f"{src}/part=999")
    sc.stream_slot_counts(stream_from(spark, src, CHANGES_SCHEMA), out, ckpt)
    got = sorted(tuple(r) for r in sc.read_slot_counts(spark, out).collect())
    expected = sorted(tuple(r) for r in models.change_slot_counts(changes.unionByName(extra)).collect())
    assert got == expected
    assert sum(r[2] for r in got) == changes.count() + 50


def test_rolling_windows_law(spark, small, tmp_path):
    changes = read_changes(spark, small)
    src = str(tmp_path / "src")
    land_in_parts(changes, src, 3)
    sc.stream_rolling_windows(stream_from(spark, src, CHANGES_SCHEMA), str(tmp_path / "w"), str(tmp_path / "ck"))
    got = sc.read_rolling_windows(spark, str(tmp_path / "w"))
    assert got.agg(F.sum("num_changes")).first()[0] == 2 * changes.count()


def test_dedup_keeps_first_arrival_whatever_the_stream_order(spark, small, tmp_path):
    changes = read_changes(spark, small)
    src = str(tmp_path / "src")
    # later ranges land first: files in reverse arrival order
    cut = F.lit("2025-03-10 00:00:00").cast("timestamp_ntz")
    changes.where(F.col("range_start") >= cut).coalesce(1).write.parquet(f"{src}/part=000")
    changes.where(F.col("range_start") < cut).coalesce(1).write.parquet(f"{src}/part=001")
    cols = ["rcid", "type", "pageid", "user", "timestamp", "comment", "tags", "range_start", "page_no", "pos"]
    out = str(tmp_path / "firsts")
    sc.stream_first_arrivals(stream_from(spark, src, CHANGES_SCHEMA).select(*cols), out, str(tmp_path / "ck"), cols)
    got = sorted(map(tuple, sc.read_first_arrivals(spark, out, cols).collect()), key=lambda r: r[0])
    expected = sorted(map(tuple, dedup_keep_first(changes.select(*cols), ["rcid"]).collect()), key=lambda r: r[0])
    assert got == expected


def test_page_upsert_ignores_older_records(spark, small, tmp_path):
    recs = read_page_records(spark, small)
    src = str(tmp_path / "src")
    cut = F.lit("2025-03-10 00:00:00").cast("timestamp_ntz")
    recs.where(F.col("fetched_at") >= cut).coalesce(1).write.parquet(f"{src}/part=000")
    recs.where(F.col("fetched_at") < cut).coalesce(1).write.parquet(f"{src}/part=001")
    root = str(tmp_path / "state")
    sc.stream_page_upsert(spark, stream_from(spark, src, PAGE_RECORDS_SCHEMA), root, str(tmp_path / "ck"))
    state = sc.read_page_state(spark, root).where(F.col("missing").isNull()).drop("missing")
    cols = ["pageid", "title", "lastrevid", "length", "fetched_at"]
    assert sorted(map(tuple, state.select(*cols).collect())) == sorted(
        map(tuple, current_pages(recs).select(*cols).collect())
    )


def test_stream_ingest_equals_batch_ingest(spark, small, tmp_path):
    landed = read_feed_pages(spark, small)
    src = str(tmp_path / "src")
    land_in_parts(landed, src, 5)
    root = str(tmp_path / "run")
    si.stream_ingest_changes(spark, stream_from(spark, src, FEED_PAGES_SCHEMA), root, str(tmp_path / "ck"))
    si.stream_ingest_changes(spark, stream_from(spark, src, FEED_PAGES_SCHEMA), root, str(tmp_path / "ck"))
    streamed = si.materialize_changes(spark, root)
    batch = pipeline.ingest_changes(landed, str(tmp_path / "batch")).changes
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    incomplete = si.incomplete_ranges(spark, root)
    skipped = pipeline.pick_attempts(pipeline.parse_feed_responses(landed)).where("picked IS NULL")
    assert incomplete.count() == skipped.count()


def test_stream_jobs_over_landed_folder(spark, small):
    got = sorted(tuple(r) for r in jobs.busiest_slots(spark, small).collect())
    from tidemark.streaming import jobs as streaming_jobs

    assert sorted(tuple(r) for r in streaming_jobs.stream_busiest_slots(spark, small).collect()) == got


def test_stream_ingest_across_a_stop(spark, small, tmp_path):
    landed = read_feed_pages(spark, small)
    keyed = landed.withColumn("_part", F.pmod(F.xxhash64("response_id"), F.lit(4)))
    src, root, ck = str(tmp_path / "src"), str(tmp_path / "run"), str(tmp_path / "ck")
    for i in (0, 1):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{src}/part={i:03d}")
    si.stream_ingest_changes(spark, stream_from(spark, src, FEED_PAGES_SCHEMA), root, ck)
    # the run stops here; later responses land, and the run restarts from its checkpoint
    for i in (2, 3):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{src}/part={i:03d}")
    si.stream_ingest_changes(spark, stream_from(spark, src, FEED_PAGES_SCHEMA), root, ck)
    streamed = si.materialize_changes(spark, root)
    batch = pipeline.ingest_changes(landed, str(tmp_path / "batch")).changes
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    loaded = spark.read.parquet(f"{root}/loaded")
    assert loaded.count() == loaded.select("wiki", "range_start", "attempt").distinct().count()
