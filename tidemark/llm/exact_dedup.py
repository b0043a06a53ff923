"""Exact deduplication by progressive refinement.

Texts can only be equal if they have equal lengths, and then equal beginnings.
Cheap keys for both are grouped first; the full text is hashed only for
documents that share them with another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.ids import stored, with_ids, without_ids
from tidemark.session import fresh_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalized(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return reduce(lambda rest, c: F.replace(rest, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _cheap_keys(text: Column, prefix: int) -> list[Column]:
    """What equal texts have in common: their length and a hash of how they begin."""
    return [F.length(text).alias("length"), F.xxhash64(F.substring(text, 1, prefix)).alias("beginning")]


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 256, digests: bool = False
) -> DataFrame:
    """For every document, the one that stays of its group of equal texts.

    Texts are equal when identical without ASCII white space.  Of equal texts,
    the one with the most code points stays, ties to the smallest id.  Columns:
    ``id_col``, ``keep_id``, ``group_size``, ``kept``, and with ``digests`` the
    SHA-256 of every text without white space, as ``text_sha256``.  Null texts
    equal empty ones.  There is one row for each row of ``docs``, also where
    ids repeat; rows of one id and equal texts are kept or dropped together.  A
    row with a null id is in no group and stays.  Other columns are not carried.
    """
    spark = docs.sparkSession
    text = normalized(F.col(text_col))
    path = fresh_dir(spark, "length-keys")
    docs.where(F.col(id_col).isNotNull()).select(*_cheap_keys(text, prefix)).write.parquet(path)
    keys = spark.read.parquet(path)
    # lists of common keys are short beside the documents, so that no length or beginning gathers its rows in one task
    lengths = keys.groupBy("length").count().where("count > 1").select("length")
    beginnings = with_ids(keys, lengths, "length").groupBy("length", "beginning").count().where("count > 1")
    shared = stored(beginnings.select("length", "beginning", F.lit(True).alias("shared")))

    rows = docs.select(
        F.col(id_col).alias("id"), F.length(F.coalesce(text_col, F.lit(""))).alias("n_chars"), text.alias("text"), *_cheap_keys(text, prefix)
    ).join(shared, ["length", "beginning"], "left")
    shared_text = F.col("shared").isNotNull() & F.col("id").isNotNull()
    digest = F.sha2(F.col("text").cast("binary"), 256)
    hashed_path = fresh_dir(spark, "full-hashes")
    rows.select(
        "id", "n_chars", shared_text.alias("shared"), (digest if digests else F.when(shared_text, digest)).alias("digest")
    ).write.parquet(hashed_path)
    hashed = spark.read.parquet(hashed_path)
    first = F.min(F.struct((-F.col("n_chars")).alias("size"), "id"))
    groups = hashed.where("shared").groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")).where("group_size > 1")
    groups = stored(groups.select(F.col("digest").alias("key"), F.col("first.id").alias("keep_id"), "group_size"))
    # rows in no group have keys of their own, which spread them
    key = F.when(F.col("shared"), F.col("digest")).otherwise(F.concat(F.lit("alone "), F.col("id").cast("string")))
    out = hashed.withColumn("key", key).join(groups, "key", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return out.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        *([F.col("digest").alias("text_sha256")] if digests else []),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the copies that ``duplicate_groups`` drops, all columns kept.

    Rows are dropped by id, so rows that repeat an id should repeat the text too.
    """
    groups = duplicate_groups(docs, id_col, text_col)
    return without_ids(docs, groups.where(~F.col("kept")).select(id_col), id_col)
