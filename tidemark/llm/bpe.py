"""Byte-level BPE encoding by a pair occurrence index, and decoding.

The distinct words of a partition lie in one row of symbols.  An index maps each
mergeable pair to all its positions there.  The active pairs are applied in
ascending rank; each merge touches only its own positions and enters the pairs
it creates into the index.  A merged pair's result always has a later rank than
the pair itself, so this gives every word the same ids as merging it alone.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import WordTable, encoded, id_bytes

NONE = np.int64(-1)


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class MergeTable:
    """The vocabulary and merge ranks of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = byte_symbols()
        self.first = np.zeros(256, np.int64)
        for char, byte in to_byte.items():
            self.first[byte] = vocab[char]
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.pieces = [b""] * size
        for token, k in vocab.items():
            self.pieces[k] = bytes(to_byte[c] for c in token) if token not in self.special else token.encode()
        for token, k in self.special.items():
            self.pieces[k] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([vocab[b] for _, b in merges], np.int64)
        self.product = np.array([vocab[a + b] for a, b in merges], np.int64)
        keys = self.left << 32 | self.right
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 where the pair never merges."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], NONE)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in a row, and each word's number of ids."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes)
        symbol = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        n = len(symbol)
        after = np.arange(1, n + 1)
        after[ends[sizes > 0] - 1] = NONE
        before = np.arange(-1, n - 1)
        before[(ends - sizes)[sizes > 0]] = NONE

        merged = np.zeros(n, bool)
        index: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            at = at[after[at] != NONE]
            ranks = self.rank(symbol[at], symbol[after[at]])
            at, ranks = at[ranks != NONE], ranks[ranks != NONE]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(ranks)) + 1, [len(at)]])
            for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(at[a:b])

        enter(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            at = np.concatenate(found)
            left, right = self.left[rank], self.right[rank]
            at = at[(symbol[at] == left) & (after[at] != NONE)]
            at = at[symbol[after[at]] == right]
            if len(found) > 1:
                # a place can have been entered twice
                at = np.sort(at)
                at = at[np.append(True, at[1:] != at[:-1])[: len(at)]]
            if left == right and len(at) > 1:
                at = _without_overlaps(np.sort(at), after)
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.product[rank], NONE
            after[at] = after[gone]
            linked = after[at] != NONE
            before[after[at[linked]]] = at[linked]
            previous = before[at]
            merged[at] = True
            previous = previous[(previous != NONE) & ~merged[previous]]
            merged[at] = False
            enter(np.concatenate([at, previous]))
        kept = symbol != NONE
        bounds = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
        ids, sizes = symbol[kept], np.diff(bounds)
        for k in [k for k, word in enumerate(words) if word in self.special][::-1]:
            ids = np.concatenate([ids[: bounds[k]], [self.special[words[k]]], ids[bounds[k + 1] :]])
            sizes[k] = 1
        return ids, sizes


def _without_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of the places of a pair of equal symbols, those that merge going left to right."""
    touching = np.concatenate([[False], after[at[:-1]] == at[1:]])
    starts = np.maximum.accumulate(np.where(touching, 0, np.arange(len(at))))
    return at[(np.arange(len(at)) - starts) % 2 == 0]


@lru_cache(maxsize=1)
def _merge_table(tokenizer_json: str) -> tuple[MergeTable, WordTable]:
    merges = MergeTable(tokenizer_json)
    return merges, WordTable(merges.encode_words)


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col``, ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Null and empty texts
    have no ids.  Every input row gives one row, repeated rows too; other
    columns are not carried.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = _merge_table(shared.value)
        for keys, ids, sizes in encoded(batches, table):
            yield pa.RecordBatch.from_arrays([keys, pa.array(sizes), id_bytes(ids, sizes)], [id_col, "n_tokens", "ids"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(run, f"`{id_col}` {key}, n_tokens long, ids binary")


def decode(tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    """``tokens`` with a ``text`` column decoded from ``ids``, special tokens included.

    Bytes that are no valid UTF-8 become U+FFFD.  Null ids decode to the empty text.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = _merge_table(shared.value)[0].pieces.__getitem__
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [
                    b"".join(map(piece, np.frombuffer(x or b"", "<u4").tolist())).decode("utf-8", "replace")
                    for x in batch["ids"].to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{fields}, text string")


def round_trip_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document, digests of its token ids and of the text decoded from them."""
    decoded = decode(encode(docs, tokenizer_json), tokenizer_json)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )
