"""Finding stretches of text in which a sequence of words repeats itself.

A run is a stretch of consecutive words with smallest period q, at least ``least``
words and two periods long, that can't be extended.  It shows as a match on a
diagonal: from some word on, each word equals the one q places later.  Every run
matches over at least max(q, least - q) places, so it holds a seed, a short
sequence that recurs q places later, at one of a few fixed places.

Sequences of words are looked up in an index, for seeds at fixed places only,
and pairs of equal ones are extended along their diagonal.  Longer lags have
longer seeds, which keeps the pairs in proportion to the words for every range
of lags.  A table of how far each lag is covered spares repeated extensions, and
pairs inside a run of a shorter period are skipped, as they show only its
multiples.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.shingles import mixed
from tidemark.llm.tokens import slices

#: Text bytes searched at once; a longer text is searched alone.
AT_ONCE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


class Sequences:
    """Words as numbers, with hashes of all their sequences."""

    def __init__(self, words: np.ndarray):
        self.words = words
        up = np.cumprod(np.full(len(words), _STEP, np.uint64))
        self._back = np.cumprod(np.full(len(words) + 1, _BACK, np.uint64))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words.astype(np.uint64) + np.uint64(1)) * up)])

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the sequences of ``size`` words at ``starts``."""
        return (self._sums[starts + size] - self._sums[starts]) * self._back[starts]

    def _alike(self, x: int, y: int, size: int) -> bool:
        a, b = self.hashes(np.array([x, y]), size)
        return a == b

    def match(self, a: int, b: int, least: int) -> tuple[int, int]:
        """From where to where words equal those ``b - a`` places later, around place ``a``.

        Matches of fewer than ``least`` places are known by hashes only.
        """
        lag, n = b - a, len(self.words)
        end, start = a + self._equal(a, b, n - b, 1), a - self._equal(a, b, a, -1)
        if end - start >= least and not np.array_equal(self.words[start:end], self.words[start + lag : end + lag]):
            # two sequences with one hash; compare word by word
            differ = np.flatnonzero(self.words[: n - lag] != self.words[lag:])
            after = np.searchsorted(differ, a)
            start = int(differ[after - 1]) + 1 if after else 0
            end = int(differ[after]) if after < len(differ) else n - lag
        return start, end

    def _equal(self, a: int, b: int, most: int, way: int) -> int:
        """How many words from ``a`` and ``b`` on are equal, or before them where ``way`` is -1."""
        same, size = 0, 8
        while size:
            size = min(size, most - same)
            x, y = (a + same, b + same) if way > 0 else (a - same - size, b - same - size)
            if size and self._alike(x, y, size):
                same += size
                size *= 2
            else:
                # the first difference lies within these words
                return same + self._within(x, y, size, way)
        return same

    def _within(self, x: int, y: int, size: int, way: int) -> int:
        differ = self.words[x : x + size] != self.words[y : y + size]
        if way < 0:
            differ = differ[::-1]
        return int(np.argmax(differ)) if differ.any() else size


def _seeds(text: Sequences, sizes: np.ndarray, low: int, high: int, size: int, every: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places with equal sequences of ``size`` words, ``low`` to ``high - 1`` places apart, by lag and place.

    The first of a pair is a multiple of ``every``.
    """
    places = np.flatnonzero(sizes >= 2 * low)
    places = places[places + size <= len(text.words)]
    # hash and place in one number, so that sorting groups equal sequences by place
    shift = np.uint64((2 * len(text.words)).bit_length())
    index = np.sort(mixed(text.hashes(places, size)) >> shift << shift | places.astype(np.uint64))
    at = (index & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
    # an entry alone with its hash has no partner
    same = index[1:] >> shift == index[:-1] >> shift
    alike = np.append(same, False)
    fixed = np.flatnonzero(alike & (at % every == 0))
    a = np.searchsorted(index, index[fixed] + np.uint64(low))
    b = np.searchsorted(index, index[fixed] + np.uint64(high))
    pair = np.repeat(np.arange(len(fixed)), b - a)
    second = at[np.arange(len(pair)) - np.repeat(np.cumsum(b - a) - b, b - a)]
    first = at[fixed[pair]]
    order = np.lexsort((first, second - first))
    return first[order], second[order]


def _reach(runs: list[tuple[int, int, int]], n: int) -> np.ndarray:
    reach = np.zeros(n, np.int64)
    if runs:
        start, end, period = np.array(runs).T
        np.maximum.at(reach, start, end - period)
    return np.maximum.accumulate(reach)


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """All runs as (start, end, period), in no order.

    ``words`` are numbers, equal for equal words; a number of its own closes each
    text.  ``sizes`` holds the length of each word's text.
    """
    text, runs = Sequences(words), []
    # for each place, the furthest end of a run that holds it, less the run's period
    reach = np.zeros(len(words), np.int64)
    longest, low, high = int(sizes.max(initial=0)), 1, max(2, (least + 1) // 2)
    while 2 * low <= longest:
        # any match holds a seed of half the places that it has at least
        overlap = max(low, least - high + 1)
        size = (overlap + 1) // 2
        a, b = _seeds(text, sizes, low, high, size, overlap - size + 1)
        # seeds inside a run whose period is no longer than they are show multiples of it
        new = _reach([run for run in runs if run[2] <= size], len(words))[a] < b
        a, b = a[new], b[new]
        # a period may be a multiple of another one only if it is twice as long
        ends = np.searchsorted(b - a, np.arange(low, high) + 1) if 2 * low < high else [len(a)]
        for start_at, end_at in zip([0, *ends[:-1]], ends, strict=True):
            covered, found = {}, []
            for x, y in zip(a[start_at:end_at].tolist(), b[start_at:end_at].tolist(), strict=True):
                lag = y - x
                if covered.get(lag, 0) > x:
                    continue
                start, end = text.match(x, y, max(lag, least - lag))
                covered[lag] = end
                if end - start >= max(lag, least - lag) and reach[start] < start + lag:
                    found.append((start, end + lag, lag))
            if found:
                runs += found
                reach = np.maximum(reach, _reach(found, len(words)))
        low, high = high, 2 * high
    return runs


def _searched(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", AT_ONCE):
            texts = [(t or "").encode().split() for t in part["text"].to_pylist()]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            first = np.cumsum(sizes + 1) - sizes - 1
            numbers = {w: k for k, w in enumerate(set(chain.from_iterable(texts)))}
            # a number that no word has closes each text
            words = np.arange(len(numbers), len(numbers) + int(sizes.sum()) + len(texts))
            inside = np.ones(len(words), bool)
            inside[first + sizes] = False
            words[inside] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
            runs = np.array(sorted(find_runs(words, np.repeat(sizes, sizes + 1), least)), np.int64).reshape(-1, 3)
            start, end, period = runs.T
            # words after the first period of a run repeat it
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, end, -1)
            repeated = np.cumsum(edges) > 0
            bounds = np.searchsorted(start, np.append(first, len(words)))
            doc = np.searchsorted(first, start, side="right") - 1
            found = pa.StructArray.from_arrays(
                [pa.array(start - first[doc]), pa.array(end - start), pa.array(period)], ["start", "length", "period"]
            )
            kept = [
                b" ".join(compress(t, (~repeated[at : at + len(t)]).tolist()) if bounds[k] < bounds[k + 1] else t)
                for k, (t, at) in enumerate(zip(texts, first.tolist(), strict=True))
            ]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": part["id"],
                    "n_words": pa.array(sizes),
                    "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found),
                    "collapsed": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """The runs of each whole text, and the text without the repeats in them.

    Words are runs of anything but ASCII white space, compared exactly and numbered
    from 0.  Columns: ``id_col``, ``n_words``, ``runs`` (start, length and period, by
    start, then period) and ``collapsed``: the words joined by one space, without
    those that any run contains after its first period.

    A null text counts as empty: it has no runs and collapses to ``""``.  Every row
    is searched by itself, repeated and null ids included.  Other columns are not carried.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text").mapInArrow(
        lambda rows: _searched(rows, least),
        f"id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )
    return found.withColumnRenamed("id", id_col)
