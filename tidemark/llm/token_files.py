"""Token ids of a corpus as ORC files ordered by document id.

ORC keeps the ids run-length encoded in stripes that tasks read in parallel.
Row indexes and Bloom filters on the document id let a lookup skip the stripes
and row groups that cannot hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.tokens import encoded, library_table


def write_tokens(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, close it with ``end_id``, and write ORC files in ascending id order.

    Null and empty texts are the end token alone.  Rows with a null id come
    first; rows of equal ids stay next to each other in any order.  Other
    columns are not written.  The texts are sorted before they are encoded, so
    they are encoded once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for keys, ids, sizes in encoded(batches, library_table(shared.value), end_id):
            ends = np.cumsum(sizes)
            tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids))
            columns = [keys, pa.array(np.full(len(sizes), part, np.int32)), pa.array(at + ends - sizes), pa.array(sizes), tokens]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "part", "part_start", "n_tokens", "ids"])
            at += int(ends[-1])

    key = docs.schema[id_col].dataType.simpleString()
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    tokens = ordered.mapInArrow(run, f"`{id_col}` {key}, part int, part_start long, n_tokens long, ids array<int>")
    tokens.write.options(**{"orc.bloom.filter.columns": id_col, "orc.create.index": "true"}).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids of all documents before each.

    A filter on the document id reaches the files' indexes and Bloom filters.
    """
    stored = spark.read.orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # one row per written file
    firsts = F.broadcast(parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    return stored.join(firsts, "part").withColumn("start", F.col("first") + F.col("part_start")).drop("part", "part_start", "first")


def token_checksums(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``start``, ``n_tokens`` and the CRC-32 of each document's ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            offsets = lists.offsets.to_numpy()
            ids = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<u4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], [*batch.schema.names[:3], "ids_crc32"])

    key = tokens.schema[id_col].dataType.simpleString()
    return tokens.select(id_col, "start", "n_tokens", "ids").mapInArrow(
        run, f"`{id_col}` {key}, start long, n_tokens long, ids_crc32 long"
    )
