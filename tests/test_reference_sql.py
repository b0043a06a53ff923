"""Every job with reference SQL returns the same rows as that SQL.

Run on the smallest table set and on the set with nulls, repeated rows and
repeated keys.
"""

import pytest

from compare import diff, duckdb_rows
from tidemark.plans import jobs
from tidemark.plans.sql import reference_sql
from tidemark.streaming import jobs as streaming_jobs

SQL = reference_sql()


def job(name):
    return getattr(streaming_jobs if name.startswith("stream_") else jobs, name)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, name, table_set):
    folder = str(data_root / table_set)
    cols, expected = duckdb_rows(folder, SQL[name])
    df = job(name)(spark, folder)
    assert list(df.columns) == list(cols)
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
