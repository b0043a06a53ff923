"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Within a group, rows in order are the leaves of a tree: every eight consecutive
nodes have a parent, the digest of theirs, until one is left.  The groups' last
nodes, in the groups' order, are the leaves of one more tree, whose last node is
the root.

Builders each take an aligned block of nodes and append the block's nodes to a
log in the order in which they are complete, children before their parent.  The
place of any node in that log follows from the sizes of the subtrees before it, so
a row's siblings are read by their places.  The last nodes of all blocks are the
leaves of the next tier of builders, until each group has one.

Digests are lowercase hex SHA-256, and a parent's is that of its children's texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import number_rows
from tidemark.session import fresh_dir

#: Children of a node, and the levels above the leaves that a full block has.
FANOUT, LEVELS = 8, 4
BLOCK = FANOUT**LEVELS
DIGEST = 64

PATH = "array<struct<before: string, after: string>>"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def height(leaves: int, block: int) -> int:
    """Levels above a block's leaves; the only block of a group ends where one node is left."""
    return LEVELS if block else next(level for level in range(LEVELS + 1) if leaves <= FANOUT**level)


def place(level: int, k: int, leaves: int) -> int:
    """Where the ``k``-th node of a level lies in the log of a block, children first."""
    end = min((k + 1) * FANOUT**level, leaves)
    # complete by then: all nodes over the leaves so far, and higher ones wholly before them
    own = sum(-(-end // FANOUT**low) for low in range(level + 1))
    return own - 1 + sum(k // FANOUT**up for up in range(1, LEVELS + 1 - level))


def append_log(digests: list[str], levels: int) -> str:
    """All nodes over a block's leaves in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        node = _digest("".join(waiting[level]))
        waiting[level].clear()
        complete(node, level + 1)

    for digest in digests:
        complete(digest, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return "".join(log)


def siblings(log: str, leaves: int, levels: int) -> list[list[dict]]:
    """For each leaf of a block, the digests before and after it and each node above it."""
    paths = {(levels, 0): []}
    for level in range(levels - 1, -1, -1):
        count = -(-leaves // FANOUT**level)
        for first in range(0, count, FANOUT):
            at = [place(level, k, leaves) * DIGEST for k in range(first, min(first + FANOUT, count))]
            run = [log[a : a + DIGEST] for a in at]
            above = paths[level + 1, first // FANOUT]
            for k in range(len(run)):
                step = {"before": "".join(run[:k]), "after": "".join(run[k + 1 :])}
                paths[level, first + k] = [step, *above]
    return [paths[0, k] for k in range(leaves)]


def leaf_digest(*columns: Column | str) -> Column:
    """Digest of a row's values: each as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a leaf and its siblings; equal to the manifest's if the row is unaltered."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def path_digest(path: Column | str = "path") -> Column:
    """Digest of all siblings on a path, from the leaf to the root, left to right."""
    steps = F.transform(path, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(steps, "").cast("binary"), 256)


def _written(group: pa.Table) -> pa.Table:
    ordered = group.sort_by("_at")
    block = ordered["_at"][0].as_py() // BLOCK
    log = append_log(ordered["_digest"].to_pylist(), height(len(ordered), block))
    return pa.table({"_group": ordered["_group"][:1], "_at": [block], "_leaves": [len(ordered)], "_log": [log]})


def _with_paths(nodes: pa.Table, logs: pa.Table) -> pa.Table:
    log = logs.to_pylist()[0]
    paths = siblings(log["_log"], log["_leaves"], height(log["_leaves"], log["_at"]))
    own = [[*paths[at % BLOCK], *log["_above"]] for at in nodes["_at"].to_pylist()]
    steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    top = pa.array([log["_top"]] * len(nodes), pa.string())
    return nodes.append_column("_path", pa.array(own, steps)).append_column("_top", top)


def _proved(nodes: DataFrame, root: str, tier: int = 0) -> tuple[DataFrame, DataFrame]:
    """The nodes with their ``_path`` to the last node of their group and that node as ``_top``; and all last nodes.

    Nodes have ``_group``, their place ``_at`` in it from 0, and ``_digest``.
    The log of every tier is stored below ``root``.
    """
    block = F.floor(F.col("_at") / BLOCK)
    written = nodes.select("_group", "_at", "_digest").groupBy("_group", block.alias("_block")).applyInArrow(
        _written, "_group string, _at long, _leaves long, _log string"
    )
    written.write.parquet(f"{root}/log-{tier}")
    log = nodes.sparkSession.read.parquet(f"{root}/log-{tier}")
    last = log.select("_group", "_at", F.right("_log", F.lit(DIGEST)).alias("_digest"))
    if log.where("_at > 0").isEmpty():
        tops = last
        above = last.select("_group", "_at", F.array().cast(PATH).alias("_above"), F.col("_digest").alias("_top"))
    else:
        proved, tops = _proved(last, root, tier + 1)
        above = proved.select("_group", "_at", F.col("_path").alias("_above"), "_top")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    logs = log.join(above, ["_group", "_at"]).groupBy("_group", "_at")
    with_paths = nodes.groupBy("_group", block.alias("_block")).cogroup(logs).applyInArrow(
        _with_paths, f"{columns}, _path {PATH}, _top string"
    )
    return with_paths, tops


def prove(rows: DataFrame, group_col: str, id_col: str, leaf_col: str) -> DataFrame:
    """Build the manifest of ``rows`` and add each row's ``path``, its group's ``subroot``, and the ``root``.

    Leaves are the digests in ``leaf_col``, ordered by ``id_col`` within each value
    of ``group_col``, and groups by their text, null first.  Null ids come first,
    and rows that repeat an id are ordered by their leaf: each is a leaf of its
    own.  Columns named like the added ones are replaced, others are kept.  No rows
    give no manifest: the result is empty.
    """
    root = fresh_dir(rows.sparkSession, "manifest")
    # a mark before each text keeps null apart from empty
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    named = rows.drop("path", "subroot", "root").withColumn("_group", group).withColumn("_digest", F.col(leaf_col))
    leaves = number_rows(named, [id_col, "_digest"], ["_group"], out="_at").withColumn("_at", F.col("_at") - 1)
    proved, tops = _proved(leaves, f"{root}/rows")

    tops = number_rows(tops.select(F.col("_group").alias("_name"), "_digest"), ["_name"], out="_at")
    groups, _ = _proved(tops.withColumn("_at", F.col("_at") - 1).withColumn("_group", F.lit("")), f"{root}/groups")
    ends = groups.select(F.col("_name").alias("_group"), F.col("_path").alias("_end"), F.col("_top").alias("root"))
    return (
        proved.join(ends, "_group")
        .withColumn("path", F.concat("_path", "_end"))
        .withColumnRenamed("_top", "subroot")
        .select(*named.drop("_group", "_digest").columns, "path", "subroot", "root")
    )
