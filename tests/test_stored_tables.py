"""Tables replaced by name, versions compared, and tables of undeclared records, against plain Python."""

import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators.compare import compare_versions
from tidemark.plans import jobs
from tidemark.sinks.tables import VersionedTable, list_versions, stored_table
from tidemark.sources import undeclared
from tidemark.sources.landed import read_changes, read_feed_pages, read_service_pages


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_a_second_load_replaces_the_first(spark, folder):
    first = jobs.load_changes(spark, folder)
    rows = first.count()
    jobs.load_changes(spark, folder)
    assert stored_table(spark, "changes").current().count() == rows
    # whoever still reads the first one has it whole
    assert first.count() == rows


def test_failed_load_leaves_the_old_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made up"):
        table.replace(spark.range(9).select(F.raise_error(F.lit("made up")).cast("long").alias("id")))
    assert table.current().count() == 3 and VersionedTable(spark, table.root).current().count() == 3


def test_only_own_replaced_snapshots_are_removed(spark, tmp_path):
    root = str(tmp_path / "t")
    VersionedTable(spark, root).replace(spark.range(1))
    table = VersionedTable(spark, root)
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    assert table.drop_replaced() == [1] and table.drop_replaced() == []
    assert list_versions(spark, root) == [0, 2] and table.current().count() == 3


def test_differences_of_two_runs(spark, folder):
    def last(rows):
        return {r.rcid: r.asDict() for r in sorted(rows, key=lambda r: (r.range_start, r.page_no, r.pos))}

    rows = read_changes(spark, folder).collect()
    old = last(r for r in rows if f"{r.range_start}" < "2025-03-12 00:00:00")
    new = last(r for r in rows if f"{r.range_start}" >= "2025-03-08 00:00:00")
    expected = {k: ("removed", None) for k in old.keys() - new.keys()} | {k: ("added", None) for k in new.keys() - old.keys()}
    for k in old.keys() & new.keys():
        names = sorted(c for c in old[k] if c not in {"range_start", "page_no", "pos"} and old[k][c] != new[k][c])
        if names:
            expected[k] = ("changed", names)
    found = jobs.replace_and_compare(spark, folder).collect()
    assert len(found) == len(expected) and {r.rcid: (r.status, r.changed_columns) for r in found} == expected
    assert {status for status, _ in expected.values()} >= {"removed", "added"}


def test_versions_with_changed_lists_and_nulls(spark):
    # made-up rows
    old = spark.createDataFrame([(1, ["a", "b"], None), (2, ["a"], None), (3, None, "x")], "id int, tags array<string>, note string")
    new = spark.createDataFrame([(1, ["b", "a"], ""), (2, ["a"], None), (3, None, "X")], "id int, tags array<string>, note string")
    found = compare_versions(old, new, "id").collect()
    assert {tuple(map(str, r)) for r in found} == {("1", "changed", "['note', 'tags']"), ("3", "changed", "['note']")}


def test_versions_with_different_columns(spark):
    old = spark.createDataFrame([(1, "a"), (2, None)], "id int, x string")
    new = spark.createDataFrame([(1, 5), (2, None)], "id int, y int")
    assert [tuple(r) for r in compare_versions(old, new, "id").collect()] == [(1, "changed", ["x", "y"])]


def described(records):
    """Columns of JSON objects by hand: type, filled and distinct values, over distinct rows."""
    def kind(v):
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "bigint" if -(2**63) <= v < 2**63 else "double"
        return "double" if isinstance(v, float) else "string"

    names = sorted({k for r in records for k in r})
    types = {}
    for name in names:
        kinds = {kind(r[name]) for r in records if r.get(name) is not None}
        types[name] = kinds.pop() if len(kinds) == 1 else "double" if kinds == {"bigint", "double"} else "string"

    def value(name, v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, ensure_ascii=False, separators=(",", ":")) if types[name] == "string" else v

    rows = {tuple(value(n, r.get(n)) for n in names) for r in records}
    columns = zip(*rows, strict=True)
    return {(n, types[n], sum(v is not None for v in c), len({*c} - {None})) for n, c in zip(names, columns, strict=True)}


def test_columns_of_undeclared_records(spark, tmp_path):
    # made-up records whose values disagree in type
    records = [
        {"a": 1, "b": True, "c": "x", "d": [1, {"é": None}], "e": 1, "f": None, "g": 2**70},
        {"a": 2.5, "b": False, "c": 7, "e": "1", "g": 1},
        {"a": 2.5, "b": False, "c": 7, "e": "1", "g": 1},
        {"c": {"z": 1, "a": "ü ü"}, "h.i": ""},
        {},
    ]
    df = spark.createDataFrame([(json.dumps(r),) for r in records], "record string")
    table = undeclared.load_undeclared(df, "record", str(tmp_path / "t"))
    found = {tuple(r)[1:] for r in undeclared.describe_columns(table, "t").collect()}
    assert found == described(records)
    assert {r.c for r in table.collect()} == {"x", "7", '{"z":1,"a":"ü ü"}', None}


def test_no_undeclared_records(spark, tmp_path):
    df = spark.createDataFrame([], "record string")
    table = undeclared.load_undeclared(df, "record", str(tmp_path / "t"))
    assert table.columns == [] and undeclared.describe_columns(table, "t").count() == 0


def test_feed_and_page_records_describe_themselves(spark, folder):
    # the picked pages of each range: the highest attempt whose cursor chain came to its end
    attempts, changes = {}, []
    for r in read_feed_pages(spark, folder).collect():
        attempts.setdefault((r.wiki, r.range_start), {}).setdefault(r.attempt, {})[r.page_no] = r

    def body(r):
        try:
            found = json.loads(r.body) if r.http_status == 200 else {}
        except ValueError:
            return None
        return found if isinstance(found.get("query", {}).get("recentchanges"), list) else None

    for tries in attempts.values():
        for _, landed in sorted(tries.items(), reverse=True):
            bodies = [body(landed[n]) if n in landed else None for n in range(len(landed))]
            if all(bodies) and all("continue" in b for b in bodies[:-1]) and "continue" not in bodies[-1]:
                changes += [c for b in bodies for c in b["query"]["recentchanges"]]
                break
    pages = [r for r in (json.loads(r.record) for r in read_service_pages(spark, folder).collect()) if "missing" not in r]
    expected = {("recent_changes", *c) for c in described(changes)} | {("pages", *c) for c in described(pages)}
    assert {tuple(r) for r in jobs.load_without_schema(spark, folder).collect()} == expected
