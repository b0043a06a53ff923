"""The Merkle manifest against a tree built by hand, and proofs of altered rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def last_node(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 513, 4096])
def test_nodes_lie_at_their_places(leaves):
    levels = manifest.height(leaves, 0)
    log = manifest.append_log([digest(str(k)) for k in range(leaves)], levels)
    nodes, level = [digest(str(k)) for k in range(leaves)], 0
    while True:
        at = [manifest.place(level, k, leaves) * 64 for k in range(len(nodes))]
        assert [log[a : a + 64] for a in at] == nodes
        if level == levels:
            break
        nodes, level = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)], level + 1
    assert len(nodes) == 1 and log.endswith(nodes[0])


def test_rows_lead_to_the_root_unless_altered(spark):
    # made-up rows: a group of more than one block, small ones, a null and an empty group, null and repeated ids, clashing names
    rows = [(k, "en", f"text {k}") for k in range(2 * manifest.BLOCK + 1)] + [(1, None, None), (1, "", ""), (None, "de", "x"), (4, "de", "y"), (4, "de", "y"), (4, "de", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, root string")
    leaf = manifest.leaf_digest("doc_id", "lang", "root")
    found = manifest.prove(docs.select("*", leaf.alias("leaf"), F.col("root").alias("text")), "lang", "doc_id", "leaf").select(
        "*", manifest.folded("leaf").alias("folded"), manifest.folded(manifest.leaf_digest("doc_id", "lang", F.lit("altered"))).alias("other")
    ).collect()

    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((-1 if doc_id is None else doc_id, digest(part(doc_id) + part(lang) + part(text))))
    tops = {lang: last_node([leaf for _, leaf in sorted(group)]) for lang, group in groups.items()}
    root = last_node([tops[lang] for lang in (None, "", "de", "en")])
    assert len(found) == len(rows)
    assert {(r.lang, r.subroot, r.root) for r in found} == {(lang, top, root) for lang, top in tops.items()}
    assert all(r.folded == root != r.other for r in found)


def test_no_rows_have_no_proofs(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.prove(rows, "lang", "doc_id", "leaf").count() == 0
