"""Flagging bot changes from a change's own features.

The feed marks bot edits with a ``bot`` flag; this learns that flag from
features every change carries (type, namespace, anonymity, sizes, comment
and tags, the editor name's shape, hour of day), so unflagged bot-like
activity can be scored.  Training and scoring run in Spark ML: features are
built with built-in expressions, the model is a logistic regression trained
by distributed L-BFGS.  Editors are dealt to folds, and each fold is scored by
a model that has seen none of its editors, so a score tells how well bots that
the feed doesn't know yet are found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import parse_change_time
from tidemark.operators.cleaning import dedup_keep_first
from tidemark.session import ensure_checkpoint_dir

NUMERIC_FEATURES = [
    "f_ns", "f_anon", "f_minor", "f_log_oldlen", "f_log_newlen", "f_log_delta", "f_comment_len",
    "f_tag_count", "f_hour_sin", "f_hour_cos", "f_no_comment",
]
NAME_FEATURES = ["f_name_bot", "f_name_digits"]


def change_features(changes: DataFrame) -> DataFrame:
    """One row per change (first-arrived version) with label and features."""
    firsts = dedup_keep_first(changes, ["rcid"])
    t = parse_change_time("timestamp")
    hour = F.hour(t) + F.minute(t) / 60.0
    user = F.coalesce(F.col("user"), F.lit(""))
    oldlen = F.coalesce(F.col("oldlen"), F.lit(0)).cast("double")
    newlen = F.coalesce(F.col("newlen"), F.lit(0)).cast("double")
    return firsts.select(
        "rcid",
        # a change by a hidden editor stands for itself
        F.coalesce("user", F.col("rcid").cast("string")).alias("editor"),
        F.coalesce(F.col("bot"), F.lit(False)).cast("double").alias("label"),
        F.coalesce(F.col("type"), F.lit("")).alias("f_type"),
        F.coalesce(F.col("ns"), F.lit(0)).cast("double").alias("f_ns"),
        (F.coalesce(F.col("userid"), F.lit(-1)) == 0).cast("double").alias("f_anon"),
        F.coalesce(F.col("minor"), F.lit(False)).cast("double").alias("f_minor"),
        F.log1p(oldlen).alias("f_log_oldlen"),
        F.log1p(newlen).alias("f_log_newlen"),
        (F.signum(newlen - oldlen) * F.log1p(F.abs(newlen - oldlen))).alias("f_log_delta"),
        F.log1p(F.length(F.coalesce(F.col("comment"), F.lit(""))).cast("double")).alias("f_comment_len"),
        F.coalesce(F.array_size("tags"), F.lit(0)).cast("double").alias("f_tag_count"),
        F.lower(user).rlike("bot").cast("double").alias("f_name_bot"),
        user.rlike("[0-9]").cast("double").alias("f_name_digits"),
        F.sin(hour * F.lit(3.141592653589793 / 12)).alias("f_hour_sin"),
        F.cos(hour * F.lit(3.141592653589793 / 12)).alias("f_hour_cos"),
        F.col("comment").isNull().cast("double").alias("f_no_comment"),
    )


def split_by_key(df: DataFrame, fold: int, folds: int, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows outside and inside of a fold, by a hash of ``key``."""
    dealt = F.pmod(F.xxhash64(key), F.lit(folds))
    return df.where(dealt != fold), df.where(dealt == fold)


def bot_pipeline(features: list[str]) -> Pipeline:
    """Feature encoding and a logistic regression, as one Spark ML pipeline."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="f_type", outputCol="f_type_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["f_type_idx"], outputCols=["f_type_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["f_type_vec", *features], outputCol="features"),
            LogisticRegression(maxIter=20, regParam=0.001, elasticNetParam=0.0),
        ]
    )


def bot_change_classifier(changes: DataFrame, folds: int = 3, by_name: bool = True) -> DataFrame:
    """Held-out predictions for every change: ``rcid, bot, predicted_bot, bot_probability``.

    ``by_name`` lets the editor's name count, beside what the change itself shows.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    # features are read by the indexer fit, every solver pass and the scoring:
    # compute the dedup and features once
    data = change_features(changes).checkpoint()
    pipeline = bot_pipeline(NUMERIC_FEATURES + NAME_FEATURES * by_name)

    def scored_fold(fold: int) -> DataFrame:
        others, own = split_by_key(data, fold, folds, "editor")
        return pipeline.fit(others).transform(own)

    scored = reduce(DataFrame.unionByName, map(scored_fold, range(folds)))
    return scored.select(
        "rcid",
        (F.col("label") == 1.0).alias("bot"),
        (F.col("prediction") == 1.0).alias("predicted_bot"),
        F.element_at(vector_to_array("probability"), 2).alias("bot_probability"),
    )
