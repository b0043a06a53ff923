"""Lookup coverage against a plain-Python count over the same tables."""

import pytest

from tidemark.plans import jobs
from tidemark.sources.landed import read_changes, read_lookup_pages
from tidemark.sources.responses import parse_lookup_responses


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_lookup_coverage(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    changed = {r.pageid for r in read_changes(spark, folder).select("pageid").distinct().collect()} - {None}
    tried = {}
    for r in parse_lookup_responses(read_lookup_pages(spark, folder)).collect():
        for i in {int(x) for x in (r.requested_ids or "").split("|") if x}:
            tried.setdefault(i, []).append(r)
    expected = set()
    for i in changed | tried.keys():
        rows = tried.get(i, [])
        failed = sorted((r for r in rows if r.reason), key=lambda r: (r.fetched_at, r.request_id))
        answered = any(str(i) in (r.pages or {}) for r in rows)
        expected.add((i, i in changed, answered, len(rows), len(failed), failed[-1].reason if failed else None))
    found = [tuple(r) for r in jobs.lookup_coverage(spark, folder).collect()]
    assert len(found) == len(expected)
    assert set(found) == expected
