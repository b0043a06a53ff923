"""Plan shape and loader behaviour: pruning, top-k pruning, writes and merges."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tidemark.plans import jobs, models, pipeline
from tidemark.sinks.tables import write_replace
from tidemark.sources.landed import read_changes


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_busiest_slots_reads_one_column_and_prunes_before_shuffle(spark, data_root):
    df = models.busiest_slots(read_changes(spark, str(data_root / "sf0.001")))
    text = plan_text(df)
    assert "ReadSchema: struct<timestamp:string>" in text
    assert "WindowGroupLimit" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_changes_in_day_pushes_the_filter_to_the_scan(spark, data_root):
    df = jobs.changes_in_day(spark, str(data_root / "sf0.001"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan_text(df)


def test_no_python_in_hot_paths(spark, data_root):
    folder = str(data_root / "sf0.001")
    for job in (jobs.dedup_keep_first, jobs.top_pages, jobs.page_change_counts, jobs.unnest_changes):
        text = plan_text(job(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_load_replaces_and_empty_input_keeps_schema(spark, data_root, tmp_path):
    changes = read_changes(spark, str(data_root / "sf0.001"))
    path = str(tmp_path / "changes")
    first = pipeline.load_changes(changes, path, log_duplicates=False).count()
    again = pipeline.load_changes(changes, path, log_duplicates=False).count()
    assert first == again
    empty = pipeline.load_changes(changes.limit(0), path, log_duplicates=False)
    assert empty.count() == 0
    assert "tags" in empty.columns and dict(empty.dtypes)["tags"] == "string"


def test_append_keeps_every_row(spark, data_root):
    folder = str(data_root / "sf0.001")
    assert jobs.append_changes(spark, folder).count() == read_changes(spark, folder).count()


def test_merge_rerun_is_a_noop(spark, data_root, tmp_path):
    changes = read_changes(spark, str(data_root / "odd")).select("rcid", "comment", "range_start", "page_no", "pos")
    cut = F.lit(dt.datetime(2025, 3, 10)).cast("timestamp_ntz")
    one, two = changes.where(F.col("range_start") < cut), changes.where(F.col("range_start") >= cut)
    once = pipeline.merge_by_key(spark, [one, two], str(tmp_path / "a"))
    twice = pipeline.merge_by_key(spark, [one, two, two, one], str(tmp_path / "b"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == changes.select("rcid").distinct().count()


def test_partitioned_write_counts_sum_to_rows(spark, data_root):
    folder = str(data_root / "sf0.001")
    per_day = jobs.write_changes_by_day(spark, folder)
    loaded = jobs.load_changes(spark, folder).count()
    assert per_day.agg(F.sum("rows")).first()[0] == loaded


def test_stored_table_is_registered(spark, data_root, tmp_path):
    df = spark.range(3)
    write_replace(df, str(tmp_path / "t"), name="numbers", schema="scratch")
    assert spark.table("scratch.numbers").count() == 3


def test_page_upsert_any_order_or_batches(spark, data_root, tmp_path):
    from tidemark.sources.landed import read_page_records

    recs = read_page_records(spark, str(data_root / "odd"))
    cut = F.lit(dt.datetime(2025, 3, 10)).cast("timestamp_ntz")
    old, new = recs.where(F.col("fetched_at") < cut), recs.where(F.col("fetched_at") >= cut)
    forward = pipeline.upsert_page_records(spark, [old, new], str(tmp_path / "a"))
    backward = pipeline.upsert_page_records(spark, [new, old, new], str(tmp_path / "b"))
    cols = ["pageid", "title", "lastrevid", "length", "fetched_at"]
    assert sorted(map(tuple, forward.select(*cols).collect())) == sorted(map(tuple, backward.select(*cols).collect()))


def test_load_table_generic(spark, tmp_path):
    # made-up page rows with a repeated record
    df = spark.createDataFrame(
        [(1, "a", [1]), (1, "a", [1]), (2, None, None)], "pageid bigint, url string, revs array<bigint>"
    )
    stored = pipeline.load_table(df, str(tmp_path / "pages"), label="pages")
    assert sorted(map(tuple, stored.collect())) == [(1, "a", "[1]"), (2, "", "")]


def test_versioned_table_resumes_from_storage(spark, tmp_path):
    from tidemark.sinks.tables import VersionedTable

    root = str(tmp_path / "t")
    first = VersionedTable(spark, root)
    first.replace(spark.range(3))
    first.merge(spark.range(2, 6), lambda df: df.distinct())
    again = VersionedTable(spark, root)
    assert sorted(r.id for r in again.current().collect()) == [0, 1, 2, 3, 4, 5]
    again.merge(spark.range(6, 7), lambda df: df.distinct())
    assert again.current().count() == 7


def test_hot_pages_are_spread_before_counting(spark, data_root):
    text = plan_text(jobs.top_pages(spark, str(data_root / "sf0.001")))
    # the first shuffle is on (page, change), so one hot page spans many tasks
    assert re.search(r"hashpartitioning\(pageid#\d+L?, rcid#\d+L?", text)


def test_keep_first_prunes_before_the_shuffle(spark, data_root):
    df = jobs.dedup_keep_first(spark, str(data_root / "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    # pruned once, right after the only shuffle: before it, each task would sort all rows of its file
    assert text.count("WindowGroupLimit") == 1 and "Final" in text and "Partial" not in text
    assert text.count("Exchange hashpartitioning(rcid") == text.count("Exchange") == 1
    assert text.find("WindowGroupLimit") < text.find("Exchange")


def test_null_page_ids_are_salted_in_enrichment(spark, data_root):
    text = plan_text(jobs.changes_enriched(spark, str(data_root / "sf0.001")))
    assert "_salt" in text


def test_failed_write_fails_the_job(spark, tmp_path):
    import pytest

    blocker = tmp_path / "not_a_folder"
    blocker.write_text("a plain file where the table folder should go")
    with pytest.raises(Exception):
        write_replace(spark.range(3), str(blocker / "table"))
