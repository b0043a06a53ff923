"""Packing token sequences of bounded length with few gaps, by best-two-fit.

Only piece lengths decide a packing, and there are at most ``capacity`` of them.
So the packing is planned on the counts per length: a bin's pattern is filled
greedily, its smallest piece gives way to two pieces that fill the gap more
tightly, and the pattern is repeated while its pieces last.  Each piece then
finds its place from its length and its number among the pieces of that length,
without gathering pieces anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.tokens import encoded, id_bytes, library_table
from tidemark.session import fresh_dir

#: Rows of the numbering table that may be broadcast; a larger one is joined by shuffling.
BROADCAST_ROWS = 1_000_000


class Run(NamedTuple):
    """Pieces ``first`` to ``first + times - 1`` of one length, at ``offset`` in bins from ``bin`` on."""

    length: int
    first: int
    times: int
    bin: int
    offset: int


def fill(counts: np.ndarray, capacity: int) -> list[int]:
    """One bin's piece lengths, from the pieces left (``counts`` by length)."""
    left, gap, bin_ = counts.copy(), capacity, []
    while gap and len(fitting := np.flatnonzero(left[: gap + 1])):
        length = int(fitting[-1])
        take = min(int(left[length]), gap // length)
        bin_ += [length] * take
        left[length] -= take
        gap -= take * length
    if gap and bin_:
        smallest = bin_[-1]
        room = gap + smallest
        sizes = np.flatnonzero(left[: room + 1])
        sizes = sizes[sizes > 0]
        if len(sizes):
            at = np.searchsorted(sizes, room - sizes, side="right") - 1
            # a pair of equal lengths needs two pieces of it
            single = (at >= 0) & (sizes[at] == sizes) & (left[sizes] < 2)
            at = np.where(single, at - 1, at)
            total = np.where(at >= 0, sizes + sizes[at], 0)
            best = int(np.argmax(total))
            if total[best] > smallest:
                bin_[-1:] = [int(sizes[best]), int(sizes[at[best]])]
    return bin_


def plan(counts: np.ndarray, capacity: int) -> list[Run]:
    """Where all pieces go; ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    counts = counts.astype(np.int64).copy()
    used, bins, runs = np.zeros_like(counts), 0, []
    while counts.any():
        pattern = np.array(fill(counts, capacity))
        lengths, needed = np.unique(pattern, return_counts=True)
        times = int((counts[lengths] // needed).min())
        offset = 0
        for length in pattern.tolist():
            runs.append(Run(length, int(used[length]), times, bins, offset))
            used[length] += times
            offset += length
        counts[lengths] -= needed * times
        bins += times
    return runs


def pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encoded documents, each closed by ``end_id``, cut where longer than ``capacity``.

    Only a document's first piece may be shorter than ``capacity``.  ``part``
    and ``nth`` number the pieces of one length within a task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for keys, ids, sizes in encoded(batches, library_table(shared.value), end_id):
            number = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
            head = sizes - (number - 1) * capacity
            length = np.where(piece == 0, head[doc], capacity)
            start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
            order = np.argsort(length, kind="stable")
            found, first, count = np.unique(length[order], return_index=True, return_counts=True)
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.repeat(first, count) + seen[length[order]]
            seen[found] += count
            columns = [keys.take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length)]
            columns += [id_bytes(ids, length), pa.array(np.full(len(doc), part, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "piece", "start", "length", "ids", "part", "nth"])

    key = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {key}, piece int, start long, length long, ids binary, part int, nth long"
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    One row per piece: ``id_col``, ``piece``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset`` (its place there, without gaps).  Null and
    empty texts are the end token alone.  Repeated rows are packed each time; an
    empty table gives no rows; other columns are not carried.  The encoded
    pieces are stored once in the session's shared folder.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces")
    pieces(docs, tokenizer_json, capacity, end_id, id_col, text_col).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)

    per_part = stored.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_part.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    lengths = per_part.groupBy("length").agg(F.sum("count"), F.count("*")).collect()
    counts = np.zeros(capacity + 1, np.int64)
    for length, count, _ in lengths:
        counts[length] = count
    if sum(parts for _, _, parts in lengths) <= BROADCAST_ROWS:
        firsts = F.broadcast(firsts)

    runs = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 5)
    keys = runs[:, 0] << 48 | runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() << 48 | nth.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": runs[at, 3] + nth.to_numpy() - runs[at, 1], "offset": runs[at, 4]})

    numbered = stored.join(firsts, ["part", "length"]).withColumn("place", place("length", F.col("nth") + F.col("first")))
    return numbered.select(id_col, "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
