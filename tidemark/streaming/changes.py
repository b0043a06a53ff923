"""Structured Streaming forms of the slot counts, dedup and page upsert.

Sources are Parquet folders read as streams (new files become new
micro-batches).  Every query keeps its progress and state in a checkpoint
folder, and every sink is idempotent per micro-batch id, so a restart from
the checkpoint counts no row twice and none zero times.

No watermark is used: late rows must still count however late they come.
State stays bounded anyway where it is keyed by slot (96 keys a day).  The
dedup state is keyed by change id and grows with distinct changes, the
inherent cost of exact streaming dedup; a RocksDB state store suits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import parse_change_time, plus_minutes, slot_start
from tidemark.operators.cleaning import ARRIVAL_ORDER
from tidemark.operators.pages import latest_records
from tidemark.operators.ranking import top_k_with_ties
from tidemark.sinks.buckets import BucketedTable


def read_stream(
    spark: SparkSession, folder: str, table: str, schema, bytes_per_batch: int = 1 << 30
) -> DataFrame:
    """The Parquet table ``table`` of ``folder`` as a stream, be it one file or a folder of part files.

    Each micro-batch takes new files up to about ``bytes_per_batch``.
    """
    # braces make the name a pattern, which may match a file as well as a folder
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(f"{folder}/{{{table}}}")


def run_until_caught_up(writer, checkpoint: str, available_now: bool = True) -> None:
    """Start a streaming write with its checkpoint and wait until it has processed all input."""
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    handle.awaitTermination()
    if handle.exception() is not None:
        raise handle.exception()


def _overwrite_to(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_slot_counts(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep 15-minute slot counts of a change stream stored at ``out``.

    A stateful aggregate in complete mode: each micro-batch rewrites the
    whole (small) count table, so a replayed batch rewrites the same table.
    """
    counts = (
        stream.select(slot_start(parse_change_time("timestamp")).alias("time_slot_start"))
        .groupBy("time_slot_start")
        .agg(F.count(F.lit(1)).alias("num_changes"))
    )
    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_to(out)), checkpoint)


def read_slot_counts(spark: SparkSession, out: str) -> DataFrame:
    """Stored slot counts with the 30-minute end label."""
    stored = spark.read.parquet(out)
    return stored.select(
        "time_slot_start", plus_minutes("time_slot_start", 30).alias("time_slot_end"), "num_changes"
    )


def stream_rolling_windows(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep counts of 30-minute windows sliding by 15 minutes stored at ``out``."""
    start = slot_start(parse_change_time("timestamp"))
    starts = F.array(start, plus_minutes(start, -15))
    counts = (
        stream.select(F.explode(starts).alias("window_start"))
        .where(F.col("window_start").isNotNull())
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("num_changes"))
    )
    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_to(out)), checkpoint)


def read_rolling_windows(spark: SparkSession, out: str) -> DataFrame:
    """Stored rolling-window counts with window ends."""
    stored = spark.read.parquet(out)
    return stored.select("window_start", plus_minutes("window_start", 30).alias("window_end"), "num_changes")


def busiest_from_counts(counts: DataFrame, k: int = 3) -> DataFrame:
    """Rank stored slot counts (ranking is not a streaming operator)."""
    return top_k_with_ties(counts, "num_changes", k)


def stream_first_arrivals(stream: DataFrame, out: str, checkpoint: str, columns: list[str]) -> None:
    """Keep the first-arrived version of each change id.

    State per rcid is the minimum ``(range_start, page_no, pos, ...)`` struct
    seen so far, with the time of the micro-batch that brought it.  Update mode
    passes on every id that a micro-batch touches; only those whose first
    version came with this one are stored, in ``out/batch=<id>`` (overwritten if
    the batch is replayed), so copies that land again store nothing.  Readers
    take the minimum per id, so a version that arrives out of order is
    superseded and never wins.
    """
    others = [c for c in columns if c not in ("rcid", *ARRIVAL_ORDER)]
    # the same for all rows of a micro-batch, and when it is replayed; the earlier one wins among equal rows
    timed = stream.withColumn("batch_time", F.current_timestamp())
    first = F.min(F.struct(*ARRIVAL_ORDER, *others, "batch_time")).alias("first")
    best = timed.groupBy("rcid").agg(first, F.max("batch_time").alias("batch_time"))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.where(F.col("first.batch_time") == F.col("batch_time"))
        changed.select("rcid", F.col("first").dropFields("batch_time").alias("first")).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_until_caught_up(best.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_first_arrivals(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """The first-arrived version of each change id among everything the stream stored."""
    stored = spark.read.parquet(out)
    resolved = stored.groupBy("rcid").agg(F.min("first").alias("first"))
    return resolved.select("rcid", "first.*").select(*columns)


def stream_page_upsert(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> None:
    """Merge each micro-batch of page records into the stored page state.

    The state holds the latest record per page in hash buckets, and a
    micro-batch rewrites only the buckets of its pages.  A replayed batch that
    was already merged is skipped, so ``root`` and ``checkpoint`` belong
    together.  Markers stay in the state so an older record arriving later
    cannot revive a deleted page.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        BucketedTable(spark, root, "pageid").merge(batch, latest_records, version=batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)


def read_page_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The page state after the last complete merge, markers included (None if empty)."""
    return BucketedTable(spark, root, "pageid").current()
