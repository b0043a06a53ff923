"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir


def unused_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have: ``name``, with underscores before it as needed."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def labelled_documents(docs: DataFrame, labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """At most ``limit`` documents with a known label, chosen by a hash of their ids, as stored rows.

    ``label`` is 0 or 1; other labels and null ids don't count.  Of rows that
    repeat an id in ``labels``, the largest label counts.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
    one_each = known.groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
    sample = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    path = fresh_dir(docs.sparkSession, "labelled")
    # at most ``limit`` rows of 12 bytes
    docs.drop("label").join(F.broadcast(sample), "doc_id").write.parquet(path)
    return docs.sparkSession.read.parquet(path)
