"""Streaming ingest of landed feed responses.

Responses arrive as a stream of rows.  Each micro-batch:

1. parses its bodies once and lands response metadata (``meta``) and the
   records of good responses (``records``), partitioned by batch id, and the
   bad responses with their bodies (``quarantine``);
2. re-judges only the ranges this batch touched, over all metadata landed
   so far, and records every newly complete attempt in ``loaded``.

Every write goes to ``<table>/batch=<id>`` in overwrite mode, so a replayed
micro-batch replaces its own output and nothing is loaded twice.  The
change table is the records of each range's highest loaded attempt, rows
equal in every column kept once, null text filled; it is materialised when
the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.pipeline import clean_changes
from tidemark.sources.feed import ATTEMPT_KEY, RANGE_KEY, attempt_verdicts, pick_attempts
from tidemark.sources.responses import CHANGE_OUTPUT, change_record_columns, parse_feed_responses
from tidemark.streaming.changes import run_until_caught_up

META_COLUMNS = ["response_id", *ATTEMPT_KEY, "page_no", "http_status", "reason", "has_continue", "rccontinue"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_ingest_changes(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> None:
    """Run the streaming ingest until the landed responses are all processed."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed_responses(batch.withColumn("_raw", F.col("body"))).persist()
        try:
            parsed.select(*META_COLUMNS, F.size("records").alias("n_records")).write.mode("overwrite").parquet(
                f"{root}/meta/batch={batch_id}"
            )
            good = parsed.where(F.col("reason").isNull())
            records = good.select(*ATTEMPT_KEY, "page_no", F.posexplode("records").alias("pos", "_r")).select(
                *ATTEMPT_KEY, "page_no", "pos", *change_record_columns(F.col("_r"))
            )
            records.write.mode("overwrite").parquet(f"{root}/records/batch={batch_id}")
            parsed.where(F.col("reason").isNotNull()).select(
                "response_id", *ATTEMPT_KEY, "page_no", "http_status", "reason", F.col("_raw").alias("body")
            ).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        finally:
            parsed.unpersist()
        touched = spark.read.parquet(f"{root}/meta/batch={batch_id}").select(*RANGE_KEY).distinct()
        meta = spark.read.parquet(f"{root}/meta").where(F.col("batch") <= batch_id)
        relevant = meta.join(touched, RANGE_KEY, "left_semi")
        complete = attempt_verdicts(relevant).where("complete").select(*ATTEMPT_KEY)
        if _exists(spark, f"{root}/loaded"):
            done = spark.read.parquet(f"{root}/loaded").where(F.col("batch") < batch_id).select(*ATTEMPT_KEY)
            complete = complete.join(done, ATTEMPT_KEY, "left_anti")
        complete.write.mode("overwrite").parquet(f"{root}/loaded/batch={batch_id}")

    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)


def loaded_change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records of each range's highest loaded attempt, before cleaning."""
    loaded = spark.read.parquet(f"{root}/loaded").select(*ATTEMPT_KEY)
    best = loaded.groupBy(*RANGE_KEY).agg(F.max("attempt").alias("attempt"))
    records = spark.read.parquet(f"{root}/records").drop("batch")
    return records.join(best, ATTEMPT_KEY, "left_semi").select("wiki", *CHANGE_OUTPUT)


def materialize_changes(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the cleaned change table from what the stream loaded."""
    clean_changes(loaded_change_rows(spark, root)).write.mode("overwrite").parquet(f"{root}/changes")
    return spark.read.parquet(f"{root}/changes")


def incomplete_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Ranges still without a complete scan, with the attempts landed."""
    meta = spark.read.parquet(f"{root}/meta").drop("batch")
    picks = pick_attempts(meta)
    return picks.where(F.col("picked").isNull()).select(*RANGE_KEY, "attempts")
