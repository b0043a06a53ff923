"""Keyed tables stored in hash buckets, of which a merge rewrites only those it touches.

Layout below the table's folder::

    data/write=<n>/hash_bucket=<k>   the rows of bucket k as merge n left them
    v=<n>                            after merge n: which write holds each bucket

The small ``v=<n>`` table is written last, so readers see the whole old or the
whole new table, and a merge that failed leaves no trace.  Files of replaced
buckets stay for those who still read them.  One writer at a time may merge.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sinks.tables import list_versions, subfolders

BUCKET = "hash_bucket"
# The bucket of a row and its part of the bucket, both found from its key.
PLACE = (BUCKET, "hash_part")
PARTS = 16


class BucketedTable:
    """A table with one column as its key, merged bucket by bucket.

    ``buckets`` counts for a new table only; a stored one keeps its own number.
    Choose it so that a bucket stays within some gigabytes.  Rows with a null
    key share a bucket.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 32):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets
        versions = list_versions(spark, self.root)
        self.version = versions[-1] if versions else -1
        self._writes: dict[int, int] = {}
        self._schema: StructType | None = None
        if versions:
            stored = spark.read.parquet(f"{self.root}/v={self.version}").first()
            self.buckets, self._writes = stored["buckets"], stored["writes"]
            self._schema = StructType.fromJson(json.loads(stored["schema"]))

    def current(self) -> DataFrame | None:
        """All rows as of the last merge; None before the first."""
        return None if self._schema is None else self._read(self._writes)

    def merge(self, batch: DataFrame, resolve: Callable[[DataFrame], DataFrame], version: int | None = None, in_place: bool = False) -> DataFrame:
        """Store ``resolve(stored rows ∪ batch)`` for the buckets that hold the batch's keys.

        ``resolve`` must treat each key by itself, and ``batch`` give the same rows
        each time it is read.  With a ``version``, such as a stream's batch
        number, a merge that is already stored is not repeated.

        With ``in_place``, rows come to ``resolve`` with the columns ``PLACE``, and
        it must keep these and leave the rows shuffled by them.  They are then
        stored as they lie, without another shuffle.
        """
        if version is not None and version <= self.version:
            return self.current()
        version = self.version + 1 if version is None else version
        # at most one row a bucket
        touched = {r[0] for r in batch.select(self._bucket()).distinct().collect()}
        if self._schema is not None:
            batch = self._read(self._writes.keys() & touched).unionByName(batch.select(*self._schema.names))
        if in_place:
            part = F.pmod(F.xxhash64(F.col(self.key).cast("string"), F.lit(PLACE[1])), F.lit(PARTS))
            placed = resolve(batch.withColumns({BUCKET: self._bucket(), PLACE[1]: part})).drop(PLACE[1])
            rows = placed.drop(BUCKET)
        else:
            rows = resolve(batch)
            # the rows of a bucket meet in few tasks, so each has few files; large ones are split
            placed = rows.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
        written = f"{self.root}/data/write={version}"
        placed.write.mode("overwrite").partitionBy(BUCKET).parquet(written)
        found = {int(name.partition("=")[2]) for name in subfolders(self.spark, written) if name.startswith(f"{BUCKET}=")}
        writes = {k: w for k, w in self._writes.items() if k not in touched} | dict.fromkeys(found, version)
        about = [(self.buckets, rows.schema.json(), writes)]
        about = self.spark.createDataFrame(about, "buckets int, schema string, writes map<int, int>")
        about.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/v={version}")
        self.version, self._writes, self._schema = version, writes, rows.schema
        return self.current()

    def _bucket(self) -> Column:
        # as text, whole numbers of any width share a bucket
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(self.buckets)).cast("int").alias(BUCKET)

    def _read(self, buckets) -> DataFrame:
        paths = [f"{self.root}/data/write={self._writes[k]}/{BUCKET}={k}" for k in sorted(buckets)]
        return self.spark.read.schema(self._schema).parquet(*paths) if paths else self.spark.createDataFrame([], self._schema)
