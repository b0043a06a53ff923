"""Rows are compared after the one shuffle that brings equal ones together, not in the tasks that read them."""

import logging

import pytest

from tidemark.operators import activity, cleaning, learn, quality
from tidemark.plans import pipeline
from tidemark.sinks.buckets import PLACE
from tidemark.sources.landed import CHANGES_SCHEMA

STEPS = {
    "dedup_rows": cleaning.dedup_rows,
    "duplicate_count": lambda ch: cleaning.duplicate_count(ch.drop("pos")),
    "rcid_conflicts": activity.rcid_conflicts,
    "dedup_keep_first": lambda ch: cleaning.dedup_keep_first(ch, ["rcid"]),
    "cleaned_change_records": pipeline.cleaned_change_records,
    "change_features": learn.change_features,
    "last_in_place": lambda ch: pipeline.last_in_place(ch.selectExpr("*", f"rcid % 8 as {PLACE[0]}", f"rcid % 3 as {PLACE[1]}"), "rcid"),
}


@pytest.mark.parametrize("name", STEPS)
def test_nothing_is_held_before_the_shuffle(spark, capsys, name):
    STEPS[name](spark.createDataFrame([(None,) * 21] * 2, CHANGES_SCHEMA)).explain()
    lines = capsys.readouterr().out.splitlines()
    shuffles = [k for k, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1
    assert not [line for line in lines[shuffles[0] :] if "Aggregate" in line or "Sort" in line or "Window" in line]


def test_zeros_and_nans_are_equal_and_counted_once(spark):
    rows = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (None,), (None,)], "x double")
    assert cleaning.dedup_rows(rows.repartition(4)).count() == 3


def test_load_counts_duplicates_from_what_it_stored(spark, tmp_path, caplog, monkeypatch):
    monkeypatch.setattr(cleaning, "duplicate_count", None)
    rows = spark.createDataFrame([(1, None), (1, None), (1, ""), (2, "a"), (2, "a"), (2, "a")], "id int, text string")
    with caplog.at_level(logging.INFO):
        assert pipeline.load_table(rows, str(tmp_path / "t"), label="made-up rows").count() == 3
    assert "made-up rows: 3 duplicate rows" in caplog.text


@pytest.mark.parametrize("name", ["dedup_keep_first", "cleaned_change_records", "change_features"])
def test_larger_tables_get_more_partitions_not_larger_ones(spark, monkeypatch, name):
    monkeypatch.setattr(cleaning, "ROWS_TOGETHER", 10)
    # made-up changes that differ in their id only
    one = spark.createDataFrame([(None,) * 21], CHANGES_SCHEMA).drop("rcid")
    rows = one.crossJoin(spark.range(1000).withColumnRenamed("id", "rcid"))
    found = STEPS[name](rows)
    assert found.rdd.getNumPartitions() == 100 and found.count() == 1000


def test_checks_of_larger_tables_count_no_more_values_in_a_task(spark, monkeypatch, capsys):
    monkeypatch.setattr(cleaning, "ROWS_TOGETHER", 10)
    # made-up keys: one repeated, two missing
    keys = spark.range(1000).selectExpr("nullif(nullif(if(id = 5, 6, id), 1), 2) as key")
    found = quality.check_counts(keys, "made-up", "key")
    found.explain()
    assert "hashpartitioning(key#" in (plan := capsys.readouterr().out) and ", 100)" in plan
    assert {r.check: r.failures for r in found.collect()} == {"unique": 1, "not_null": 2}
