"""Jobs without reference SQL, checked against brute force, bounds or laws."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from brute import chain_roots, resplit
from tidemark.operators import estimates, forecast, learn, ranges, revisions
from tidemark.plans import jobs
from tidemark.sources.landed import read_changes

D = dt.datetime


@pytest.fixture(scope="module")
def folders(data_root):
    return {name: str(data_root / name) for name in ("sf0.001", "sf0.01", "odd")}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_resplit_matches_recursion(spark, folders, table_set):
    folder = folders[table_set]
    expected = sorted(resplit(pd.read_parquet(f"{folder}/changes.parquet"), D(2025, 3, 3), D(2025, 3, 17)))
    got = sorted(tuple(r) for r in jobs.range_resplit(spark, folder).collect())
    assert got == expected


def test_resplit_on_a_hot_hour(spark):
    # made-up burst: 1,200 changes in one hour, one key seen at two seconds
    rows = [(i, D(2025, 1, 1, 0, 0) + dt.timedelta(seconds=i % 3600)) for i in range(1200)]
    rows.append((5, D(2025, 1, 1, 0, 59, 59)))
    events = spark.createDataFrame(rows, "rcid bigint, change_time timestamp_ntz")
    got = ranges.resplit_ranges(events, "2025-01-01 00:00:00", "2025-01-01 02:00:00", max_per_range=500)
    rows_out = sorted(tuple(r) for r in got.collect())
    pdf = pd.DataFrame(
        {"rcid": [r[0] for r in rows], "timestamp": [r[1].strftime("%Y-%m-%dT%H:%M:%SZ") for r in rows]}
    )
    assert rows_out == sorted(resplit(pdf, D(2025, 1, 1), D(2025, 1, 1, 2)))
    assert all(n <= 500 for _, _, n in rows_out)
    for a, b in zip(rows_out, rows_out[1:]):
        assert a[1] == b[0]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_chain_roots_match_walk(spark, folders, table_set):
    folder = folders[table_set]
    expected = chain_roots(pd.read_parquet(f"{folder}/changes.parquet"))
    got = {r.revid: (r.root_revid, r.depth) for r in jobs.edit_chain_roots(spark, folder).collect()}
    assert got == expected


def test_chain_roots_long_chain_and_cycle(spark):
    # made-up revisions: a chain 1 <- 2 <- ... <- 40, a cycle 100 <-> 101 with 102 hanging off it
    rows = [(1, 0)] + [(i, i - 1) for i in range(2, 41)] + [(100, 101), (101, 100), (102, 101), (103, 999)]
    changes = spark.createDataFrame(rows, "revid bigint, old_revid bigint")
    got = {r.revid: (r.root_revid, r.depth) for r in revisions.edit_chain_roots(changes).collect()}
    assert got[40] == (1, 39) and got[1] == (1, 0)
    assert got[100] == (None, None) and got[102] == (None, None)
    assert got[103] == (103, 0)


def test_approx_distinct_within_bound(spark, folders):
    folder = folders["sf0.01"]
    pdf = pd.read_parquet(f"{folder}/changes.parquet")
    pdf["day"] = pd.to_datetime(pdf["timestamp"], format="%Y-%m-%dT%H:%M:%SZ").dt.date
    exact = pdf.dropna(subset=["pageid"]).groupby("day")["pageid"].nunique().to_dict()
    got = {r.day: r.distinct_pages for r in jobs.approx_distinct_pages_per_day(spark, folder).collect()}
    assert set(got) == set(pdf["day"])
    for day, est in got.items():
        assert abs(est - exact.get(day, 0)) <= 0.05 * exact.get(day, 0)


def test_heavy_pages_bounds(spark, folders):
    folder = folders["odd"]
    pdf = pd.read_parquet(f"{folder}/changes.parquet").dropna(subset=["pageid"])
    share = pdf.groupby("pageid").size() / len(pdf)
    got = {r.pageid: r.share for r in jobs.approx_top_pages(spark, folder).collect()}
    assert set(share[share >= 0.01].index) <= set(got)
    assert all(share[p] >= 0.005 for p in got)
    assert all(abs(got[p] - share[p]) <= 0.02 * share[p] for p in got)


def test_slot_quantiles_rank_bounds(spark, folders):
    folder = folders["sf0.01"]
    counts = sorted(r.num_changes for r in jobs.slot_counts(spark, folder).collect())
    n = len(counts)
    for row in jobs.approx_slot_quantiles(spark, folder).collect():
        lo = counts.index(row.value) + 1
        hi = n - counts[::-1].index(row.value)
        assert lo - 0.01 * n <= row.q * n <= hi + 0.01 * n


def test_bot_classifier_beats_majority(spark, folders):
    folder = folders["sf0.01"]
    scored = jobs.bot_change_classifier(spark, folder)
    stats = scored.agg(
        F.avg((F.col("bot") == F.col("predicted_bot")).cast("double")).alias("acc"),
        F.avg(F.col("bot").cast("double")).alias("bot_rate"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    majority = max(stats.bot_rate, 1 - stats.bot_rate)
    assert stats.n > 0
    assert stats.acc > majority


def test_unknown_bots_are_found_by_what_they_do(spark, folders):
    # without names, and each editor scored by a model that has not seen it
    changes = read_changes(spark, folders["sf0.01"])
    scored = learn.bot_change_classifier(changes, by_name=False).select(F.col("bot").cast("double").alias("label"), "bot_probability")
    area = BinaryClassificationEvaluator(rawPredictionCol="bot_probability").evaluate(scored)
    assert area > 0.6, area


def test_forecast_beats_yesterday(spark, folders):
    counts = jobs.slot_counts(spark, folders["sf0.01"]).select("time_slot_start", "num_changes")
    last = max(r.time_slot_start for r in counts.collect()).date()
    actual = {r.time_slot_start: r.num_changes for r in counts.collect()}
    seen = counts.where(F.col("time_slot_start") < F.lit(D.combine(last, dt.time())).cast("timestamp_ntz"))
    guesses = {r.time_slot_start: r.forecast for r in forecast.forecast_from_counts(seen).collect()}
    assert len(guesses) == 96
    error = sum(abs(n - actual.get(t, 0)) for t, n in guesses.items())
    yesterday = sum(abs(actual.get(t - dt.timedelta(days=1), 0) - actual.get(t, 0)) for t in guesses)
    assert error < yesterday


def test_split_by_key_keeps_copies_together(spark):
    df = spark.range(1000).select((F.col("id") % 300).alias("rcid"))
    train, test = learn.split_by_key(df, 1, 4, "rcid")
    assert train.join(test, "rcid").count() == 0
    assert train.count() + test.count() == 1000


def test_forecast_matches_weighted_mean(spark, folders):
    folder = folders["sf0.001"]
    got = {r.time_slot_start: r.forecast for r in jobs.slot_volume_forecast(spark, folder).collect()}
    counts = {(r.time_slot_start.date(), r.time_slot_start.hour * 4 + r.time_slot_start.minute // 15): r.num_changes
              for r in jobs.slot_counts(spark, folder).collect()}
    days = sorted({d for d, _ in counts})
    first, last = days[0], days[-1]
    all_days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    assert len(got) == 96
    for slot in range(96):
        w = [0.5 ** ((last - d).days / 7.0) for d in all_days]
        expected = sum(wi * counts.get((d, slot), 0) for wi, d in zip(w, all_days)) / sum(w)
        start = D.combine(last + dt.timedelta(days=1), dt.time()) + dt.timedelta(minutes=15 * slot)
        assert math.isclose(got[start], expected, rel_tol=1e-9)


def test_forecast_needs_counts_only(spark):
    counts = spark.createDataFrame(
        [(D(2025, 1, 1, 0, 0), 4), (D(2025, 1, 2, 0, 0), 8)], "time_slot_start timestamp_ntz, num_changes bigint"
    )
    out = {r.time_slot_start: r.forecast for r in forecast.forecast_from_counts(counts, half_life_days=1.0).collect()}
    assert math.isclose(out[D(2025, 1, 3, 0, 0)], (4 * 0.5 + 8) / 1.5)
    assert out[D(2025, 1, 3, 0, 15)] == 0.0


def test_estimates_reject_bad_threshold(spark):
    with pytest.raises(ValueError):
        estimates.heavy_pages(spark.range(1).select(F.col("id").alias("pageid")), 0.01, 0.02)


def test_key_batches_cover_every_key_once(spark, folders):
    folder = folders["odd"]
    keys = {int(k) for k in pd.read_parquet(f"{folder}/changes.parquet")["pageid"].dropna()}
    batches = jobs.key_batches(spark, folder).collect()
    seen = [i for b in batches for i in b.ids]
    assert sorted(seen) == sorted(keys)
    assert all(1 <= len(b.ids) <= 50 and len(set(b.ids)) == len(b.ids) for b in batches)
    assert len(batches) <= math.ceil(len(keys) / 50) + 64
    assert len({b.batch_id for b in batches}) == len(batches)
    assert all(b.request == "|".join(map(str, b.ids)) for b in batches)
