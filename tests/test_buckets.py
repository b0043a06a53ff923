"""Keyed tables in hash buckets, and streams that store changes only."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidemark.operators.cleaning import dedup_keep_last
from tidemark.sinks.buckets import BucketedTable
from tidemark.sources.landed import CHANGES_SCHEMA, read_changes
from tidemark.streaming import changes as sc


def newest(df):
    return dedup_keep_last(df, ["id"], ["at"])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_small_merge_leaves_other_buckets_alone(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "id", buckets=8)
    assert table.current() is None
    table.merge(spark.range(200).selectExpr("id", "0 as at", "'old' as text"), newest)
    before = set(table.current().inputFiles())
    change = spark.createDataFrame([(7, 1, "new"), (7, -1, "older")], "id long, at int, text string")
    after = table.merge(change, newest)
    assert rows(after) == sorted([(k, 0, "old") for k in range(200) if k != 7] + [(7, 1, "new")], key=str)
    gone = {Path(f).parent for f in before - set(after.inputFiles())}
    assert len(gone) == 1 and len({Path(f).parent for f in before}) == 8
    # another writer goes on from storage, and a null key is a key
    again = BucketedTable(spark, table.root, "id")
    again.merge(spark.createDataFrame([(None, 1, "x"), (None, 2, "y")], "id long, at int, text string"), newest)
    assert again.buckets == 8 and again.current().where("id is null").collect() == [(None, 2, "y")]
    assert again.current().count() == 201


def test_failed_and_repeated_merges_change_nothing(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "id", buckets=4)
    table.merge(spark.range(10).selectExpr("id", "0 as at"), newest, version=3)
    with pytest.raises(Exception, match="made to fail"):
        table.merge(spark.range(5).selectExpr("id", "1 as at"), lambda df: df.where(F.raise_error(F.lit("made to fail")).isNull()))
    table.merge(spark.range(5).selectExpr("id", "1 as at"), newest, version=3)
    found = BucketedTable(spark, table.root, "id")
    assert found.version == 3 and found.current().agg(F.sum("at")).first()[0] == 0
    # rows may all go, and an empty table keeps its columns
    found.merge(spark.range(10).selectExpr("id", "1 as at"), lambda df: df.where("false"))
    assert BucketedTable(spark, table.root, "id").current().columns == ["id", "at"] and found.current().count() == 0


def test_copies_that_land_again_store_nothing(spark, data_root, tmp_path):
    columns = ["rcid", "comment", "range_start", "page_no", "pos"]
    changes = read_changes(spark, str(data_root / "odd"))
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    stored = []
    for _ in range(2):
        changes.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(CHANGES_SCHEMA).parquet(source).select(*columns)
        sc.stream_first_arrivals(stream, out, str(tmp_path / "checkpoint"), columns)
        stored.append(spark.read.parquet(out).count())
    assert stored == [changes.select("rcid").distinct().count()] * 2
