"""Revision chains: following parent links to the earliest revision held.

Pointer doubling: every node keeps a pointer to a known ancestor and its
distance; each round replaces the pointer by the pointer's own pointer, so
a chain of length L is resolved in about log2(L) rounds, each one equi-join.
Resolved nodes leave the working set.  As long as a chain is unresolved,
each round resolves some node of it, so once a round resolves none, all
that is left lies on or leads into a cycle, and gets null.  Each round is
written to the shared folder, so plans stay small and a lost executor costs
one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir


def revision_parents(changes: DataFrame) -> DataFrame:
    """Nodes (distinct ``revid > 0``) and their parent, if the parent is a node.

    A node's parent candidate is the smallest ``old_revid > 0`` among its rows.
    """
    cand = (
        changes.where(F.col("revid") > 0)
        .groupBy("revid")
        .agg(F.min(F.when(F.col("old_revid") > 0, F.col("old_revid"))).alias("cand"))
    )
    nodes = cand.select(F.col("revid").alias("cand"))
    known = cand.join(nodes, "cand", "left_semi").select("revid", F.col("cand").alias("parent"))
    return cand.select("revid").join(known, "revid", "left")


def chain_roots(parents: DataFrame) -> DataFrame:
    """``(revid, root_revid, depth)`` per node; null for nodes caught in a cycle."""
    spark = parents.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "chain-round")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    state = stored(
        parents.select(
            "revid",
            F.coalesce("parent", "revid").alias("ptr"),
            F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("dist"),
            F.col("parent").isNull().alias("fin"),
        )
    )
    done, todo, resolved = state.where("fin"), state.where("not fin"), True
    while resolved and not todo.isEmpty():
        ahead = done.unionByName(todo).select(
            F.col("revid").alias("ptr"), F.col("ptr").alias("next"), F.col("dist").alias("further"), F.col("fin").alias("ends")
        )
        stepped = stored(
            todo.join(ahead, "ptr").select(
                "revid", F.col("next").alias("ptr"), (F.col("dist") + F.col("further")).alias("dist"), F.col("ends").alias("fin")
            )
        )
        resolved = not stepped.where("fin").isEmpty()
        done, todo = done.unionByName(stepped.where("fin")), stepped.where("not fin")
    roots = done.select("revid", F.col("ptr").alias("root_revid"), F.col("dist").cast("int").alias("depth"))
    return roots.unionByName(todo.select("revid"), allowMissingColumns=True)


def edit_chain_roots(changes: DataFrame) -> DataFrame:
    """Root revision and depth of every revision of the feed."""
    return chain_roots(revision_parents(changes))
