"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the labels to learn from.  All stages but
the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_dedup, ngram_join, packing, quality, toxicity
from tidemark.llm.queries import tokenizer_json
from tidemark.session import fresh_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of poor quality."""
    return quality.drop_poor(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal documents."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of similar documents."""
    return ngram_join.keep_one_each(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_poor),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents``, storing what each one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
