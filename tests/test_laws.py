"""Randomised laws: generated change rows against plain-Python answers."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import cleaning
from tidemark.plans import models

BASE = dt.datetime(2025, 3, 3)

# made-up changes: (rcid, pageid, seconds after BASE or None for a missing time)
rows = st.lists(
    st.tuples(
        st.integers(1, 40),
        st.one_of(st.none(), st.integers(0, 5)),
        st.one_of(st.none(), st.integers(0, 3 * 86400 - 1)),
    ),
    min_size=0,
    max_size=60,
)

SCHEMA = "rcid bigint, pageid bigint, timestamp string"
FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def as_text(seconds):
    return None if seconds is None else (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def frame(spark, data, parts):
    return spark.createDataFrame([(r, p, as_text(s)) for r, p, s in data], SCHEMA).repartition(parts)


def slot_of(seconds):
    if seconds is None:
        return None
    t = BASE + dt.timedelta(seconds=seconds)
    return t.replace(minute=t.minute - t.minute % 15, second=0)


@FAST
@given(data=rows, parts=st.integers(1, 5))
def test_slot_counts_and_busiest(spark, data, parts):
    df = frame(spark, data, parts)
    counts = Counter(slot_of(s) for _, _, s in data)
    got = {r.time_slot_start: r.num_changes for r in models.change_slot_counts(df).collect()}
    assert got == dict(counts)
    assert sum(got.values()) == len(data)
    distinct = sorted(set(counts.values()), reverse=True)
    rank = {v: 1 + sum(c > v for c in counts.values()) for v in distinct}
    expected = {s for s, n in counts.items() if rank[n] <= 3}
    assert {r.time_slot_start for r in models.busiest_slots(df).collect()} == expected


@FAST
@given(data=rows, parts=st.integers(1, 5))
def test_rolling_windows_count_each_change_twice(spark, data, parts):
    df = frame(spark, data, parts)
    windows = models.busiest_rolling_windows(df, k=10**6).collect()
    timed = [s for _, _, s in data if s is not None]
    assert sum(r.num_changes for r in windows) == 2 * len(timed)
    for r in windows:
        lo = (r.window_start - BASE).total_seconds()
        assert r.num_changes == sum(lo <= s < lo + 1800 for s in timed)


@FAST
@given(data=rows, parts=st.integers(1, 5))
def test_duplicate_count_law(spark, data, parts):
    df = frame(spark, data, parts)
    for subset in (None, ["rcid"], ["pageid", "timestamp"]):
        got = cleaning.duplicate_count(df, subset).first().duplicates
        keys = [tuple(r) if subset is None else tuple(r[i] for i in ([0] if subset == ["rcid"] else [1, 2]))
                for r in [(a, b, as_text(c)) for a, b, c in data]]
        assert got == len(keys) - len(set(keys))
        assert cleaning.dedup_rows(df, subset).count() == len(set(keys))
