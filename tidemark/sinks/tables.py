"""Storing results: replace, append, merge, partitioned writes, tables and views.

Every writer takes the target folder as an argument.  Tables are Parquet;
when a catalog name is given the folder is also registered as an external
table in that schema, so SQL models can read it by name.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import shared_dir

log = logging.getLogger(__name__)


def _register(spark: SparkSession, name: str | None, path: str, schema: str | None) -> None:
    if not name:
        return
    if schema:
        # the schema's own folder sits beside the table, not in the working directory
        location = f"{path.rstrip('/').rsplit('/', 1)[0]}/{schema}.db"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}'")
        qualified = f"`{schema}`.`{name}`"
    else:
        qualified = f"`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")


def write_replace(
    df: DataFrame,
    path: str,
    name: str | None = None,
    schema: str | None = None,
    partition_by: Sequence[str] = (),
    log_rows: bool = False,
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (full refresh) and read it back.

    Each row is written once.  The written schema is the frame's own, so
    an empty frame gives an empty table with every column.  A failed write
    raises.  With ``log_rows`` the stored row count is logged, read from the
    Parquet footers rather than from another pass over the data.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    if log_rows:
        log.info("wrote %d rows to %s", spark.read.parquet(path).count(), path)
    _register(spark, name, path, schema)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def write_append(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` without comparing to stored rows."""
    df.write.mode("append").format("parquet").save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` as a session view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, path: str, name: str, schema: str) -> DataFrame:
    """Store a model's result as a table ``schema.name`` (full refresh)."""
    write_replace(df, path, name=name, schema=schema)
    return df.sparkSession.table(f"`{schema}`.`{name}`")


def partition_counts(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Rows per partition of a stored, partitioned table, read back from storage."""
    return spark.read.parquet(path).groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows"))


class VersionedTable:
    """A table kept as numbered snapshots ``<root>/v=<n>``.

    A merge reads the current snapshot, combines it with new rows and writes
    the next snapshot; the current one is never overwritten while it is
    being read, so a failed merge leaves the table as it was, and a rerun
    (even from a new driver) starts again from the last complete snapshot,
    found by its ``_SUCCESS`` marker.  As that marker is written last, readers
    see the whole old or the whole new table.  Snapshots stay for those who still
    read them; :meth:`drop_replaced` removes the ones that this object has written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # resume from the last complete snapshot already on storage, if any
        existing = list_versions(spark, self.root)
        self._version = existing[-1] if existing else -1
        self._written: set[int] = set()
        self._schema = spark.read.parquet(self._path(self._version)).schema if existing else None

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def current(self) -> DataFrame | None:
        if self._version < 0:
            return None
        return self.spark.read.schema(self._schema).parquet(self._path(self._version))

    def replace(self, df: DataFrame) -> DataFrame:
        nxt = self._version + 1
        df.write.mode("overwrite").parquet(self._path(nxt))
        self._written.add(nxt)
        self._version, self._schema = nxt, df.schema
        return self.current()

    def drop_replaced(self) -> list[int]:
        """Remove the snapshots that this object has written and replaced since; gives their numbers."""
        old = sorted(self._written - {self._version})
        for version in old:
            path, fs = _on_storage(self.spark, self._path(version))
            fs.delete(path, True)
            self._written.remove(version)
        return old

    def merge(self, batch: DataFrame, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write ``resolve(current ∪ batch)`` as the next snapshot."""
        cur = self.current()
        combined = batch if cur is None else cur.unionByName(batch.select(*cur.columns))
        return self.replace(resolve(combined))


def stored_table(spark: SparkSession, name: str) -> VersionedTable:
    """The table that is kept under a name in the shared folder, across runs."""
    return VersionedTable(spark, f"{shared_dir(spark)}/tables/{name}")


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Snapshot numbers present below ``root`` (folders named ``v=<n>``).

    Uses the Hadoop file-system API of the session, so it works on any
    storage the cluster can write to.
    """
    named = [name for name in subfolders(spark, root) if name.startswith("v=") and name[2:].isdigit()]
    return sorted(int(name[2:]) for name in named if is_complete(spark, f"{root}/{name}"))


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders right below ``root``; none if it doesn't exist."""
    path, fs = _on_storage(spark, root)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    marker, fs = _on_storage(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def _on_storage(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
