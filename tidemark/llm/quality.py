"""Document quality by co-training two classifiers on separate views.

The text view sees a document's characters, the metadata view its source,
language, size, line layout and repeated words.  Both start from labelled documents.  In each
round every document is scored; those that one view is sure of teach the other.
Both views' scores are calibrated on the labelled documents and joined by a
logistic regression.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import labelled_documents, unused_name
from tidemark.llm.tokens import slices

#: Character classes: a to z, each ASCII punctuation mark, space, line break, capitals, digits, other letters, controls.
KINDS = 64
_KIND = np.full(256, 63, np.int64)
_KIND[97:123] = np.arange(26)
_KIND[[ord(c) for c in string.punctuation]] = 26 + np.arange(len(string.punctuation))
_KIND[32], _KIND[10], _KIND[65:91], _KIND[48:58], _KIND[128:] = 58, 59, 60, 61, 62
#: The metadata view's columns, each with this many values.
VALUES = 64
METADATA = ("source", "lang", "size", "lines", "line_length", "repeats")


@dataclass(frozen=True)
class Model:
    """Weights of both views and of their calibration; positive means good."""

    text: np.ndarray = field(default_factory=lambda: np.zeros(KINDS**2))
    metadata: np.ndarray = field(default_factory=lambda: np.zeros(len(METADATA) * VALUES))
    text_line: tuple[float, ...] = (0.0, 0.0)
    metadata_line: tuple[float, ...] = (0.0, 0.0)
    joint: tuple[float, ...] = (0.0, 0.0, 0.0)

    def scores(self, texts: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Uncalibrated log-odds of each view."""
        return texts @ self.text, self.metadata[metadata].sum(axis=1)


def _hashed(column: pa.Array) -> np.ndarray:
    encoded = column.dictionary_encode()
    values = [1 + zlib.crc32(str(v).encode()) % (VALUES - 1) for v in encoded.dictionary.to_pylist()]
    at = np.asarray(encoded.indices.fill_null(len(values)), np.int64)
    return np.array([*values, 0])[at]


def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Shares of character pairs, and numbers of the metadata values, per row of ``text``, ``source``, ``lang``."""
    raw = [(t or "").encode() for t in batch["text"].to_pylist()]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    kinds = _KIND[np.frombuffer(b"".join(raw), np.uint8)]
    doc = np.repeat(np.arange(len(raw)), sizes)
    pairs = (doc[1:] * KINDS + kinds[:-1]) * KINDS + kinds[1:]
    pairs = pairs[doc[1:] == doc[:-1]]
    counts = np.bincount(pairs, minlength=len(raw) * KINDS**2).reshape(len(raw), -1)
    lines = 1 + np.bincount(doc[kinds == 59], minlength=len(raw))
    words = [t.split() for t in raw]
    repeats = np.array([int(32 * sum(map(eq, w, w[1:])) / max(1, len(w))) for w in words], np.int64)
    steps = [np.log2(1 + x).astype(np.int64) for x in (sizes, lines, sizes / lines)]
    metadata = np.stack([_hashed(batch["source"]), _hashed(batch["lang"]), *steps, repeats], axis=1)
    return counts / np.maximum(1, sizes - 1)[:, None], metadata + np.arange(len(METADATA)) * VALUES


def logistic(x: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> tuple[float, ...]:
    """Weights of a logistic regression on the columns of ``x``; the last is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), slope)
    return tuple(weights.tolist())


def _sums(docs: DataFrame, model: Model | None, sure: float) -> tuple[np.ndarray, np.ndarray]:
    """Summed features per class of each view: from ``label``, or from documents that the other view is sure of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, metadata = np.zeros((2, KINDS**2)), np.zeros((2, len(METADATA) * VALUES))
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20, KINDS**2):
                pairs, values = features(batch)
                if model is None:
                    by_text = by_metadata = np.asarray(batch["label"])[:, None] == [0, 1]
                else:
                    a, b = model.scores(pairs, values)
                    a, b = np.polyval(model.text_line, a), np.polyval(model.metadata_line, b)
                    by_text, by_metadata = (np.stack([s < -sure, s > sure], axis=1) for s in (a, b))
                texts += by_metadata.T.astype(float) @ pairs
                for c in (0, 1):
                    metadata[c] += np.bincount(values[by_text[:, c]].ravel(), minlength=metadata.shape[1])
        total = np.concatenate([texts.ravel(), metadata.ravel()])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "total"])

    columns = ["text", "source", "lang", *(["label"] if model is None else [])]
    summed = docs.select(*columns).mapInArrow(run, "at long, total double").groupBy("at").agg(F.sum("total")).collect()
    out = np.zeros(2 * KINDS**2 + 2 * len(METADATA) * VALUES)
    for at, total in summed:
        out[at] = total
    return out[: 2 * KINDS**2].reshape(2, -1), out[2 * KINDS**2 :].reshape(2, -1)


def _weights(sums: np.ndarray, smoothing: float) -> np.ndarray:
    """Naive Bayes log-odds of each feature."""
    share = (sums + smoothing) / (sums + smoothing).sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def _calibrated(model: Model, labelled: DataFrame) -> Model:
    """The model with its views' scores fitted to the labels; the labelled sample is bounded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20, KINDS**2):
                a, b = model.scores(*features(batch))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), batch["label"]], ["a", "b", "label"])

    rows = np.array(labelled.select("text", "source", "lang", "label").mapInArrow(run, "a double, b double, label int").collect())
    a, b, labels = rows.reshape(-1, 3).T
    text_line, metadata_line = logistic(a[:, None], labels), logistic(b[:, None], labels)
    both = np.column_stack([np.polyval(text_line, a), np.polyval(metadata_line, b)])
    return replace(model, text_line=text_line, metadata_line=metadata_line, joint=logistic(both, labels))


def train(docs: DataFrame, labelled: DataFrame, rounds: int = 2, sure: float = 3.0) -> Model:
    """Co-train on ``labelled`` (with ``label``) and all of ``docs``.

    In each round, documents whose calibrated log-odds exceed ``sure`` in one
    view are added to the other view's class, with as much weight in all as the
    labelled ones of that class.  Without labels of both kinds, nothing is learned.
    """
    texts, metadata = _sums(labelled, None, sure)
    if not (metadata.sum(axis=1) > 0).all():
        return Model()
    model = _calibrated(Model(_weights(texts, 0.01), _weights(metadata, 1.0)), labelled)
    for _ in range(rounds):
        more = _sums(docs, model, sure)
        own = (texts, metadata)
        joined = [a + b * np.minimum(1, a.sum(axis=1) / np.maximum(b.sum(axis=1), 1e-9))[:, None] for a, b in zip(own, more, strict=True)]
        model = _calibrated(Model(_weights(joined[0], 0.01), _weights(joined[1], 1.0)), labelled)
    return model


def score_documents(docs: DataFrame, model: Model, score_col: str = "quality") -> DataFrame:
    """``docs`` with the probability that a document is good in ``score_col``.

    Every whole text is scored, null as empty; null sources and languages are
    values of their own.  A model without labels gives 0.5.  All rows and
    columns stay; a column named ``score_col`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20, KINDS**2):
                a, b = model.scores(*features(batch))
                odds = np.column_stack([np.polyval(model.text_line, a), np.polyval(model.metadata_line, b), np.ones(len(a))]) @ model.joint
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds)))], [*batch.schema.names, score_col])

    docs = docs.drop(score_col)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, `{score_col}` double")


def quality_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Quality of every document: ``doc_id``, ``score``, ``predicted``; learned from at most ``max_labelled`` labels."""
    docs = docs.select("doc_id", "text", "source", "lang")
    model = train(docs, labelled_documents(docs, labels, "quality", max_labelled))
    scored = score_documents(docs, model)
    return scored.select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def drop_poor(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """The documents whose quality is at least ``threshold``, with all their columns."""
    model = train(docs, labelled_documents(docs.select("doc_id", "text", "source", "lang"), labels, "quality", max_labelled))
    score = unused_name(docs, "quality")
    return score_documents(docs, model, score).where(F.col(score) >= threshold).select(*docs.columns)
