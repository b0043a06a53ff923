"""Jaccard similarity join of documents on their word shingles.

Documents link when their shingle sets have a Jaccard similarity of at least
``percent`` / 100.  Three steps keep the work small without losing a link:

1. *Repeated shingles.*  A linked document shares at least ``percent`` % of its
   shingles, so most documents drop out once shingles held by one document
   alone are set aside.  Shingles travel packed, by ranges of their hash, and a
   shingle that many documents of one task hold travels once.
2. *Leaders.*  Equal sets are joined into one class.  Each class is compared
   with the class that leads most of its smallest shingles, which joins most
   groups of near copies without looking at their pairs.
3. *Several global orders.*  For every order of the shingles, two linked sets
   share one within a short prefix.  Classes not joined yet are candidates only
   if that holds under each of several orders; candidates are then compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.ids import stored as stored_ids
from tidemark.llm.ids import with_ids, without_ids
from tidemark.llm.shingles import mixed, shingle_sets
from tidemark.llm.tokens import slices
from tidemark.session import fresh_dir

#: Shingles and documents that a task packs at once.
PACKED, PACKED_DOCS = 1_000_000, 60_000
#: From this number on, a document number stands for several documents of one pack: 2**k of them, plus k.
SEVERAL = 65500
ORDERS, LEADERS = 3, 4
#: Classes compared with each other in one task; larger groups are cut into blocks.
BLOCK = 1024


def _pack(hashes: np.ndarray, doc: np.ndarray) -> bytes:
    """The low 32 bits of hashes, and document numbers, in 6 bytes each."""
    return hashes.astype("<u4").tobytes() + doc.astype("<u2").tobytes()


def _unpack(part: int, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(data) // 6
    return np.uint64(part) << np.uint64(32) | np.frombuffer(data, "<u4", n), np.frombuffer(data, "<u2", n, 4 * n)


def _packs(part: int, nth: int, parts: int, keys: list[pa.Array], sets: list[np.ndarray]) -> pa.RecordBatch:
    """Rows for one pack of documents: packed shingles per hash range, and one row that describes the documents."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    # 32 bits tell the shingles of one range apart, and there are more ranges for larger inputs
    hashes = np.concatenate(sets) >> np.uint64(33 - parts.bit_length())
    doc = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, doc = hashes[order], doc[order]
    equal = hashes[1:] == hashes[:-1]
    starts, repeated = np.append(True, ~equal)[: len(hashes)], np.append(False, equal)[: len(hashes)]
    repeated[:-1] |= equal
    known, known_doc = hashes[repeated], doc[repeated]
    held = np.diff(np.append(np.flatnonzero(starts), len(hashes)))
    sent = np.where(held > 1, SEVERAL + np.log2(held).astype(np.int64), doc[starts])
    hashes = hashes[starts]
    cuts = np.searchsorted(hashes >> np.uint64(32), np.arange(parts + 1))
    ids = pa.concat_arrays(keys).fill_null(0)
    about = np.int64(len(sets)).tobytes() + np.asarray(ids, np.int64).tobytes() + sizes.tobytes() + known.tobytes() + known_doc.astype("<u2").tobytes()
    pack = part << 32 | nth
    rows = [(k, pack, k, _pack(hashes[a:b], sent[a:b])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    # packs of all partitions spread over the ranges
    rows.append((int(mixed(np.array([pack], np.uint64))[0] % np.uint64(parts)), pack, -1, about))
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["part", "pack", "range", "data"])


def _repeated(rows: pa.Table) -> pa.Table:
    """Of one hash range, each pack's shingles that several documents hold, with their frequency; other rows pass."""
    out = [pa.table([rows["pack"], rows["range"], rows["data"]], ["pack", "range", "data"]).filter(pc.less(rows["range"], 0))]
    packed = [(r["pack"], r["range"], *_unpack(r["range"], r["data"])) for r in rows.to_pylist() if r["range"] >= 0]
    if packed:
        hashes, doc = np.concatenate([p[2] for p in packed]), np.concatenate([p[3] for p in packed]).astype(np.int64)
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(hashes)])
        held = np.add.reduceat(np.where(doc >= SEVERAL, 2.0 ** np.maximum(0, doc - SEVERAL), 1.0)[order], starts)
        frequency = np.empty(len(hashes), np.uint8)
        frequency[order] = np.repeat(np.minimum(255, 8 * np.log2(held)), np.diff(np.append(starts, len(hashes))))
        at = 0
        found = []
        for pack, part, own, docs in packed:
            often = frequency[at : at + len(own)]
            keep = often > 0
            found.append((pack, part, _pack(own[keep], docs[keep]) + often[keep].tobytes()))
            at += len(own)
        out.append(pa.table([pa.array(c, t) for c, t in zip(zip(*found, strict=True), out[0].schema.types, strict=True)], out[0].schema.names))
    return pa.concat_tables(out)


def _documents(rows: pa.Table, percent: int) -> pa.Table:
    """The documents of one pack, with their repeated shingles where these are enough for a link."""
    about = next(r["data"] for r in rows.to_pylist() if r["range"] < 0)
    n = int(np.frombuffer(about, np.int64, 1)[0])
    ids, sizes = np.frombuffer(about, np.int64, n, 8), np.frombuffer(about, np.int64, n, 8 + 8 * n)
    known = (len(about) - 8 - 16 * n) // 10
    known_hashes, known_doc = np.frombuffer(about, np.uint64, known, 8 + 16 * n), np.frombuffer(about, "<u2", known, 8 + 16 * n + 8 * known)
    parts = [(np.empty(0, np.uint64), np.empty(0, np.uint16), np.empty(0, np.uint8))]
    for r in rows.to_pylist():
        if r["range"] >= 0:
            m = len(r["data"]) // 7
            parts.append((*_unpack(r["range"], r["data"][: 6 * m]), np.frombuffer(r["data"], np.uint8, m, 6 * m)))
    hashes, doc, frequency = (np.concatenate(x) for x in zip(*parts, strict=True))
    several = doc >= SEVERAL
    order = np.argsort(hashes[several])
    at = order[np.searchsorted(hashes[several], known_hashes, sorter=order)] if known else order
    hashes = np.concatenate([hashes[~several], known_hashes])
    frequency = np.concatenate([frequency[~several], frequency[several][at]])
    doc = np.concatenate([doc[~several], known_doc])
    order = np.lexsort((hashes, doc))
    hashes, frequency, cuts = hashes[order].astype(np.int64), frequency[order], np.searchsorted(doc[order], np.arange(n + 1))
    shingles: list[np.ndarray | None] = [None] * n
    frequencies: list[bytes | None] = [None] * n
    digests: list[bytes | None] = [None] * n
    for k in np.flatnonzero((100 * np.diff(cuts) >= percent * sizes) & (sizes > 0)):
        shingles[k], frequencies[k] = hashes[cuts[k] : cuts[k + 1]], frequency[cuts[k] : cuts[k + 1]].tobytes()
        if len(shingles[k]) == sizes[k]:
            digests[k] = hashlib.blake2b(shingles[k].tobytes(), digest_size=16).digest()
    columns = [pa.array(digests, pa.binary()), pa.array(frequencies, pa.binary()), pa.array(shingles, pa.list_(pa.int64()))]
    return pa.table([pa.array(ids), pa.array(sizes), *columns], ["id", "n_shingles", "digest", "frequencies", "shingles"])


def repeated_shingles(docs: DataFrame, percent: int, size: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_shingles``, and for documents that may have links their repeated ``shingles``.

    ``frequencies`` has a byte for each of these, greater for shingles of more
    documents.  ``digest`` tells sets apart; it is null if not all are repeated.
    """
    partitions = docs.rdd.getNumPartitions()
    parts = max(1024, 1 << (4 * partitions - 1).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth = TaskContext.get().partitionId(), 0
        keys: list[pa.Array] = []
        sets: list[np.ndarray] = []
        held = 0
        for whole in batches:
            for batch in slices(whole, text_col, 1 << 20):
                keys.append(batch[id_col])
                sets += shingle_sets(batch[text_col], size)
                held += sum(map(len, sets[-batch.num_rows :]))
                if held > PACKED or len(sets) > PACKED_DOCS - 10_000:
                    yield _packs(part, nth, parts, keys, sets)
                    keys, sets, held, nth = [], [], 0, nth + 1
        if sets:
            yield _packs(part, nth, parts, keys, sets)

    packed = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "part int, pack long, range int, data binary")
    repeated = packed.groupBy("part").applyInArrow(_repeated, "pack long, range int, data binary")
    return repeated.groupBy("pack").applyInArrow(
        lambda rows: _documents(rows, percent), "id long, n_shingles long, digest binary, frequencies binary, shingles array<long>"
    )


def _linked(a: str, b: str, percent: int) -> Column:
    """Whether two sets, given by ``n_`` and ``shingles_`` columns, reach the similarity."""
    shared = F.size(F.array_intersect(f"shingles_{a}", f"shingles_{b}"))
    return 100 * shared >= percent * (F.col(f"n_{a}") + F.col(f"n_{b}") - shared)


def _verified(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of class ids whose sets are similar enough."""
    pairs = stored_ids(pairs)
    first = with_ids(classes, pairs.select(F.col("a").alias("id")).distinct(), "id")
    first = first.select(F.col("id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("shingles").alias("shingles_a"))
    second = classes.join(pairs, classes.id == pairs.b)
    second = second.select("a", "b", F.col("n_shingles").alias("n_b"), F.col("shingles").alias("shingles_b"))
    return second.join(first, "a").where(_linked("a", "b", percent)).select("a", "b")


def _leader_pairs(classes: DataFrame) -> DataFrame:
    """Each class with the smallest class that shares its first shingle under most of several orders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = [[int(h[np.argmin(mixed(h.astype(np.uint64) + np.uint64(k << 50)))]) for k in range(LEADERS)] for h in _lists(batch["shingles"])]
            ids = np.repeat(np.asarray(batch["id"]), LEADERS)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.array(firsts, np.int64).ravel())], ["b", "first"])

    path = fresh_dir(classes.sparkSession, "first-shingles")
    classes.select("id", "shingles").mapInArrow(run, "b long, first long").write.parquet(path)
    firsts = classes.sparkSession.read.parquet(path)
    leaders = firsts.groupBy("first").agg(F.min("b").alias("a"))
    led = firsts.join(leaders, "first").where("a < b").groupBy("b", "a").count()
    return led.groupBy("b").agg(F.min_by("a", F.struct(-F.col("count"), "a")).alias("a"))


def _lists(column: pa.Array) -> list[np.ndarray]:
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def _prefixes(batch: pa.RecordBatch, percent: int, order: int) -> list[np.ndarray]:
    """The first shingles of each set in one global order, of which any linked set holds one.

    A linked set shares ``percent`` % of n shingles at least, so it holds one of
    the first n - shared + 1.  Rare shingles come first; those that no other
    document holds need no entry.  Orders differ among equally frequent ones.
    """
    out = []
    for hashes, n, often in zip(_lists(batch["shingles"]), batch["n_shingles"].to_pylist(), batch["frequencies"].to_pylist(), strict=True):
        length = len(hashes) - -(-percent * n // 100) + 1
        place = mixed(hashes.astype(np.uint64) + np.uint64(order << 50))
        out.append(hashes[np.lexsort((place, np.frombuffer(often, np.uint8)))[:length]])
    return out


def _shared_by_components(rows: pa.Table) -> pa.Table:
    """Of one hash range, each class with the smallest one that shares a shingle, if their components differ."""
    data = np.concatenate([np.frombuffer(x, np.int64).reshape(3, -1) for x in rows["data"].to_pylist()], axis=1)
    hashes, ids, components = data[:, np.lexsort((data[1], data[0]))]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    several = np.minimum.reduceat(components, starts) < np.maximum.reduceat(components, starts)
    length = np.diff(np.append(starts, len(hashes)))
    keep = np.repeat(several, length)
    pairs = np.unique(np.stack([np.repeat(ids[starts], length)[keep], ids[keep]]), axis=1)
    return pa.table(list(pairs), ["a", "b"])


def _compared(rows: pa.Table, percent: int) -> pa.Table:
    """Links between the classes of two blocks of one group (or within one), enough to connect all that are linked.

    Candidates share a prefix shingle under every order.  Two sets that are
    connected already are not compared again.
    """
    batch = rows.combine_chunks().to_batches()[0]
    ids, n, own = (np.asarray(batch[c], np.int64) for c in ("id", "n_shingles", "own"))
    sets = _lists(batch["shingles"])
    _, component = np.unique(np.asarray(batch["component"], np.int64), return_inverse=True)
    left = np.flatnonzero(own == batch["i"][0].as_py())
    right = np.flatnonzero(own == batch["j"][0].as_py())
    held = np.fromiter(map(len, sets), np.int64, len(sets))
    # two sets share at most the smaller number of repeated shingles
    most = np.minimum(held[left][:, None], held[right])
    possible = 100 * most >= percent * (n[left][:, None] + n[right] - most)
    possible &= component[left][:, None] != component[right]
    place = np.full((2, len(ids)), -1)
    place[0, left], place[1, right] = np.arange(len(left)), np.arange(len(right))
    for order in range(ORDERS):
        prefixes = _prefixes(batch, percent, order)
        entry = np.concatenate(prefixes)
        holder = np.repeat(np.arange(len(sets)), [len(p) for p in prefixes])
        by_entry = np.argsort(entry, kind="stable")
        entry, holder = entry[by_entry], holder[by_entry]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(entry)) + 1, [len(entry)]])
        share = np.zeros_like(possible)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if b - a > 1:
                x, y = place[0, holder[a:b]], place[1, holder[a:b]]
                share[np.ix_(x[x >= 0], y[y >= 0])] = True
        possible &= share
    found = []
    for x, y in zip(*np.nonzero(possible), strict=True):
        a, b = left[x], right[y]
        if component[a] != component[b]:
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * shared >= percent * (n[a] + n[b] - shared):
                found.append((ids[a], ids[b]))
                component[component == component[b]] = component[a]
    return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _prefix_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links between classes of different ``component``.

    Classes that share a prefix shingle under the first order, directly or by way
    of others, form a group.  Groups are compared block by block.
    """
    spark = classes.sparkSession
    ranges = max(64, 4 * classes.rdd.getNumPartitions())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _prefixes(batch, percent, 0)
            length = np.fromiter(map(len, entries), np.int64, len(entries))
            about = (np.repeat(np.asarray(batch[c], np.int64), length) for c in ("id", "component"))
            table = np.stack([np.concatenate([np.empty(0, np.int64), *entries]), *about])
            range_ = (mixed(table[0].astype(np.uint64)) % np.uint64(ranges)).astype(np.int32)
            order = np.argsort(range_, kind="stable")
            table, cuts = table[:, order], np.searchsorted(range_[order], np.arange(ranges + 1))
            rows = [(k, table[:, a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["part", "data"])

    entries = classes.select("id", "n_shingles", "component", "frequencies", "shingles").mapInArrow(packed, "part int, data binary")
    near = entries.groupBy("part").applyInArrow(_shared_by_components, "a long, b long")
    groups = stored_ids(connected_components(near))
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = groups.join(blocks, "component").select(F.col("node").alias("id"), F.col("component").alias("group"), own.alias("own"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.select("id", "group", "own", other.alias("other"))
    dealt = stored_ids(dealt.select("id", "group", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return classes.join(dealt, "id").groupBy("group", "i", "j").applyInArrow(lambda rows: _compared(rows, percent), "a long, b long")


def similar_documents(
    docs: DataFrame, percent: int = 75, size: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of linked documents that each document belongs to.

    Columns: ``id_col``, ``n_shingles`` (distinct shingles of ``size`` words;
    a shorter text is one shingle as a whole) and ``component_id``, the smallest
    id reachable by links.  Null and empty texts have no shingles and no links.
    Ids are whole numbers; rows with a null id have no links and no component.
    Rows that repeat an id must repeat the text too, and are repeated here.  ``docs`` must give the same rows
    each time it is read, as files do.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "repeated-shingles")
    repeated_shingles(docs.where(F.col(id_col).isNotNull()), percent, size, id_col, text_col).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)

    possible = stored.where(F.col("shingles").isNotNull())
    key = F.coalesce("digest", F.col("id").cast("string").cast("binary"))
    members = possible.select("id", key.alias("key"))
    first = members.groupBy("key").agg(F.min("id").alias("class"))
    path = fresh_dir(spark, "membership")
    members.join(first, "key").select("id", "class").distinct().write.parquet(path)
    membership = spark.read.parquet(path)
    first_of_each = membership.where("id = class").select("id")
    classes = with_ids(possible.select("id", "n_shingles", "frequencies", "shingles"), first_of_each, "id")

    path = fresh_dir(spark, "leader-links")
    _verified(_leader_pairs(classes), classes, percent).write.parquet(path)
    links = spark.read.parquet(path)
    joined = stored_ids(connected_components(links))
    labelled = classes.join(joined, classes.id == joined.node, "left").withColumn("component", F.coalesce("component", "id")).drop("node")
    path = fresh_dir(spark, "prefix-links")
    _prefix_links(labelled, percent).write.parquet(path)
    components = connected_components(links.union(spark.read.parquet(path)))

    found = membership.join(components, F.col("class") == components.node, "left").select("id", F.coalesce("component", "class").alias("component"))
    out = stored.select("id", "n_shingles").join(found, "id", "left")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def keep_one_each(docs: DataFrame, percent: int = 75, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are first of their group of linked ones, with all their columns; null ids stay."""
    groups = similar_documents(docs, percent, size, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return without_ids(docs, dropped, id_col)
