"""The text operators applied to the tables of a folder: jobs taking ``(spark, folder)``.

The folder holds ``documents``, ``embeddings``, ``pages``, ``labels`` and
``conversations`` as Parquet.  The tokenizer file is found in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, context_mixing, exact_dedup, ngram_join, packing, quality, token_files, topk_search, toxicity, warc
from tidemark.session import fresh_dir


def tokenizer_json(name: str = "byte_bpe_50k.json") -> str:
    """The contents of a tokenizer file."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of the highest inner product with every fiftieth one."""
    return topk_search.nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each encoded document lies in sequences of 1024 tokens."""
    packed = packing.pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_json())
    return packed.selectExpr("doc_id", "piece", "start", "length", "crc32(ids) as ids_crc32", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_json())


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's record, read back from the archives written of all pages."""
    return warc.archive_round_trip(spark.read.parquet(f"{folder}/pages.parquet"))


def token_files_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Position, number and checksum of each document's ids, read back from the token files."""
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_json())
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of its group of equal texts, and its text's digest."""
    return exact_dedup.duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), digests=True)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, and whether it was kept from the learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return toxicity.held_out_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by its text and its metadata."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality.quality_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of word shingles and its group of near copies."""
    return ngram_join.similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document's text is to a model that six sevenths of them trained."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = context_mixing.score_documents(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scores.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
