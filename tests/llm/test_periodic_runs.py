"""Runs of repeated words against a search of every lag."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.periodic_runs import find_runs, periodic_runs


def runs_by_hand(words, least=12):
    found, n = [], len(words)
    for lag in range(1, n // 2 + 1):
        start = 0
        while start + lag < n:
            end = start
            while end + lag < n and words[end] == words[end + lag]:
                end += 1
            stretch = words[start : end + lag]
            if len(stretch) >= max(least, 2 * lag) and not any(stretch[p:] == stretch[:-p] for p in range(1, lag)):
                found.append((start, len(stretch), lag))
            start = end + 1
    return sorted(found)


stretches = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=25), st.integers(1, 6))
texts = st.lists(st.lists(stretches, max_size=4).map(lambda parts: [w for words, n in parts for w in words * n]), max_size=4)


@settings(max_examples=150, deadline=None)
@given(texts, st.sampled_from([2, 5, 12, 20]))
def test_all_runs_of_several_texts(found, least):
    expected, words, sizes = [], [], []
    for k, text in enumerate(found):
        expected += [(len(words) + a, len(words) + a + n, p) for a, n, p in runs_by_hand(text, least)]
        words += [*text, 100 + k]
        sizes += [len(text)] * (len(text) + 1)
    assert sorted(find_runs(np.array(words, np.int64), np.array(sizes, np.int64), least)) == sorted(expected)


def test_rows_with_odd_texts(spark):
    # made-up texts: null, empty, a short one, a repeated line, one word very often, and two overlapping runs
    given_texts = [None, "", "a b a b", "x " + "one Two three\n" * 5 + "one two", "é " * 5000, "a b c a b c a b c a b c c c c c c c c c c c c c c"]
    rows = [(k, t, "kept") for k, t in enumerate(given_texts)] + [(None, given_texts[3], ""), (3, given_texts[3], "")]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (given_texts[3 if r.doc_id is None else r.doc_id] or "").split()
        runs = runs_by_hand(words) if len(words) < 1000 else [(0, len(words), 1)]
        repeated = {k for a, n, p in runs for k in range(a + p, a + n)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
