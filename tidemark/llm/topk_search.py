"""Exact top-k search by inner product, accumulating scores term by term.

Vectors are sparse rows of integer weights per dimension.  Each block of
candidates holds a posting list per dimension.  For each query, the postings of
its own dimensions are scattered, weighted, into a dense score array; the
block's best k are selected by partitioning, and the blocks' answers are merged.
Queries and candidates meet in a grid of blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import fresh_dir

QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 16384


def quantized(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and integer ``weights``, floor(scale * x) of each component.

    Rows with a null id or vector, or with a null or non-finite component, are
    left out.  Of rows that repeat an id, the smallest vector counts.
    Components beyond the range of a long become its limits.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))

    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(vector_col, finite))
    weights = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return usable.groupBy(F.col(id_col).alias("id")).agg(F.min(weights).alias("weights"))


def _matrix(weights: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, zeros after its last component."""
    lists = weights.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones from the front."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Each query's k best candidates of one block: ``query_id``, ``id``, ``score``."""
    candidates = candidates.sort_by("id")
    ids, query_ids = candidates["id"].to_numpy(), queries["id"].to_numpy()
    found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 3]
    if len(ids) and len(query_ids):
        width = max(pa.compute.max(pa.compute.list_value_length(t["weights"])).as_py() for t in (queries, candidates))
        wanted, stored = _matrix(queries["weights"], width), _matrix(candidates["weights"], width)
        largest = float(np.abs(wanted.astype(float)).max(initial=0)) * float(np.abs(stored.astype(float)).max(initial=0)) * width
        kind = np.int32 if largest < 2**31 else np.int64
        wanted, postings = wanted.astype(kind), []
        for term in stored.T.astype(kind):
            docs = np.flatnonzero(term)
            # a list that names nearly every candidate is faster as a plain column
            postings.append((slice(None), np.ascontiguousarray(term)) if 2 * len(docs) > len(term) else (docs, term[docs]))
        own = np.searchsorted(ids, query_ids)
        for query_id, row, at in zip(query_ids, wanted, own, strict=True):
            scores = np.zeros(len(ids), kind)
            for term in np.flatnonzero(row):
                docs, weights = postings[term]
                scores[docs] += weights * row[term]
            others = np.arange(len(ids))
            if at < len(ids) and ids[at] == query_id:
                scores, others = np.delete(scores, at), np.delete(others, at)
            best = _best(scores, k)
            found.append((np.full(len(best), query_id), ids[others[best]], scores[best].astype(np.int64)))
    return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], ["query_id", "id", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query's k candidates of the highest inner product, ties to smaller ids.

    Both inputs hold ``id`` (long) and ``weights`` (array of long) with distinct
    ids; a candidate with the query's own id doesn't count.  Shorter vectors are
    taken as zero beyond their end.  Columns: ``query_id``, ``rank`` from 1,
    ``id``, ``score``.  A query without candidates gives no rows.
    """
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    candidate_blocks = -(-candidates.count() // CANDIDATE_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        return rows.select("id", "weights", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    left = dealt(queries, "q", query_blocks, "c", candidate_blocks)
    right = dealt(candidates, "c", candidate_blocks, "q", query_blocks)

    def search(wanted: pa.Table, stored: pa.Table) -> pa.Table:
        return search_block(wanted, stored, k)

    schema = "query_id long, id long, score long"
    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """Top k of all other vectors for each vector whose id is divisible by ``every``."""
    spark = vectors.sparkSession
    path = fresh_dir(spark, "weights")
    quantized(vectors).write.parquet(path)
    stored = spark.read.parquet(path)
    return top_k(stored.where(F.col("id") % every == 0), stored, k).withColumnRenamed("id", "vec_id")
