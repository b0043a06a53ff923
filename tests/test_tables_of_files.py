"""Streaming jobs over tables stored as several part files, and cycles in revision chains."""

import pytest

from tidemark.operators.revisions import chain_roots
from tidemark.plans import jobs
from tidemark.streaming import jobs as streaming_jobs


@pytest.fixture(scope="module")
def parted(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parted")
    for table in ("changes", "feed_pages", "page_records"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["slot_counts", "busiest_slots", "ingest_changes"])
def test_streams_read_part_files(spark, data_root, parted, name):
    streamed = getattr(streaming_jobs, f"stream_{name}")(spark, parted)
    expected = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    columns = sorted(set(streamed.columns) & set(expected.columns))
    assert sorted(map(str, streamed.select(columns).collect())) == sorted(map(str, expected.select(columns).collect()))


def test_cycle_beside_a_chain(spark):
    chain = [(k, k - 1 if k > 1 else None) for k in range(1, 1001)]
    rows = chain_roots(spark.createDataFrame([*chain, (2001, 2002), (2002, 2001), (2003, 2001)], "revid long, parent long"))
    found = {r.revid: (r.root_revid, r.depth) for r in rows.collect()}
    assert found == {k: (1, k - 1) for k in range(1, 1001)} | {k: (None, None) for k in (2001, 2002, 2003)}
