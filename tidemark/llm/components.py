"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``): ``node``, ``component``.

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, so the rounds grow with the logarithm of a chain's
    length.  Labels are stored between rounds.  Nodes without edges don't appear.
    """
    spark = edges.sparkSession
    path = fresh_dir(spark, "edges")
    edges.select("a", "b").union(edges.select("b", "a")).distinct().write.parquet(path)
    both = spark.read.parquet(path)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    changed = 1
    while changed:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        lowered = labels.join(near, labels.node == near.a).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = lowered.select(F.col("node").alias("label"), F.col("label").alias("further"))
        path = fresh_dir(spark, "labels")
        lowered.join(jump, "label", "left").select(
            "node", F.coalesce("further", "label").alias("label"), (F.coalesce("further", "label") != F.col("old")).alias("changed")
        ).write.parquet(path)
        stored = spark.read.parquet(path)
        changed = stored.where("changed").limit(1).count()
        labels = stored.drop("changed")
    return labels.withColumnRenamed("label", "component")
