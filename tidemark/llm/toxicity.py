"""Toxicity scores of whole texts, seen through leetspeak, spacing and repetition.

Disguised words are restored first.  A token spans a lattice: each character may
stand for the letters it resembles, be a stray separator, or repeat its
neighbour.  Viterbi decoding finds the likeliest word under a character trigram
model, counted over all documents and mixed with the trigrams of the learned
terms.  Letters spaced out in a row may hold several words, so that their
lattice also places word ends, by how common the words between them are.  What a token says as written counts too.  Terms are words and word beginnings that occur in far more toxic
documents than chance allows; a logistic regression on them gives the score.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import labelled_documents, unused_name
from tidemark.llm.tokens import slices
from tidemark.session import fresh_dir

#: Letters that digits and symbols are written for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "¡": "i",
}
#: Log-probabilities of a lookalike, of a symbol dropped at an end or inside, and of one repeat less.
SWAPPED, OUTER, INNER, REPEATED = -1.5, -3.0, -8.0, -1.0
#: Log-probability that a word between two placed ends is none of the common ones.
UNKNOWN = -5.0
SYMBOLS = 28
#: Words and terms that a task holds at once.
SEEN_WORDS, COUNTED_TERMS = 250_000, 200_000

# three letters or more with white space between them; each may have a few symbols around it
_LETTER = r"[^\w\s]{0,3}\S[^\w\s]{0,3}"
_SPACED = re.compile(rf"(?<!\S){_LETTER}(?:\s+{_LETTER}){{2,}}(?!\S)")
_SYMBOLS = string.punctuation + "€£¡"
_SEPARATORS = re.compile(r"[\W_]+")
_LONG_RUN = re.compile(r"(.)\1{3,}")
_TRIPLE = re.compile(r"(.)\1\1")
# a letter or lookalike twice, also across separators
_DOUBLE = re.compile(rf"([^\W_]|[{re.escape(''.join(c for c in LOOKALIKES if not c.isalnum()))}])[\W_]*\1")

# 0: between words; 1 to 26: a to z in either case; 27: part of another letter
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27


def symbol(letter: str) -> int:
    """The trigram model's number of a lower-case letter."""
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def trigram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Character trigrams of all documents, as counts[first, second, third]."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for whole in batches:
            for batch in slices(whole, text_col, 1 << 20):
                data = " ".join(filter(None, batch[text_col].to_pylist())).encode()
                c = np.concatenate([[0], _CLASS[np.frombuffer(data, np.uint8)], [0]])
                total += np.bincount((c[:-2] * SYMBOLS + c[1:-1]) * SYMBOLS + c[2:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["trigram", "n"])

    counted = docs.select(text_col).mapInArrow(run, "trigram long, n long").groupBy("trigram").agg(F.sum("n")).collect()
    counts = np.zeros(SYMBOLS**3)
    for trigram, n in counted:
        counts[trigram] = n
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def log_probabilities(counts: np.ndarray, terms: Iterable[str] = ()) -> np.ndarray:
    """Log-probability of each third character; ``terms`` weigh as much as all of ``counts``."""
    probability = (counts + 0.1) / (counts + 0.1).sum(axis=2, keepdims=True)
    own = np.zeros_like(counts)
    for term in terms:
        c = [0, *map(symbol, term), 0]
        for a, b, d in zip(c, c[1:], c[2:], strict=False):
            own[a, b, d] += 1
    known = own.sum(axis=2, keepdims=True)
    share = np.divide(own, known, out=np.zeros_like(own), where=known > 0)
    return np.log(np.where(known > 0, (probability + share) / 2, probability))


class Restorer:
    """Viterbi decoding of tokens into the words they stand for."""

    def __init__(self, log_probability: np.ndarray, common: dict[str, int] | None = None, terms: Iterable[str] = ()):
        """``common`` words with their frequency, and ``terms``, together as likely as these, help to place word ends."""
        self._next = log_probability.tolist()
        likely = {w: n / (2 * sum(common.values())) for w, n in common.items()} if common else {}
        for term in (known := set(terms)):
            likely[term] = likely.get(term, 0.0) + 1 / (2 * len(known))
        self._beginnings = {w[:k] for w in likely for k in range(len(w) + 1)}
        self._gain = {w: max(UNKNOWN, math.log(p) - self._log_probability(w)) for w, p in likely.items()}

    def _log_probability(self, word: str) -> float:
        c = [0, 0, *map(symbol, word), 0]
        return sum(self._next[a][b][d] for a, b, d in zip(c, c[1:], c[2:], strict=False))

    def word(self, token: str, doubled: bool = False, ends: bool = False) -> str:
        """The likeliest letters of one lower-case token.

        Runs of three may stand for fewer letters, and with ``doubled`` runs of
        two as well.  With ``ends``, words may end at separators; spaces part them.
        """
        token = _LONG_RUN.sub(r"\1\1\1", token)
        if doubled:
            letters = [k for k, char in enumerate(token) if char.isalpha() or char in LOOKALIKES]
            repeats = {k for j, k in zip(letters, letters[1:], strict=False) if token[j] == token[k]}
        else:
            repeats = {k for m in _TRIPLE.finditer(token) for k in (m.start() + 1, m.start() + 2)}
        inner = range(len(token) - len(token.lstrip(_SYMBOLS)), len(token.rstrip(_SYMBOLS)))
        # the last two letters and, if a known word begins so, the word so far; its score and its letters, last one first
        start = (0, 0, "" if ends else None)
        best: dict[tuple[int, int, str | None], tuple[float, tuple | None]] = {start: (0.0, None)}
        for k, char in enumerate(token):
            if char.isalpha():
                options = [(char, symbol(char), 0.0)]
            elif char in LOOKALIKES:
                options = [(letter, symbol(letter), SWAPPED) for letter in LOOKALIKES[char]] + [("", 0, INNER if k in inner else OUTER)]
            else:
                if ends:
                    ended = [(self._ended(state, score), (path, " ")) for state, (score, path) in best.items() if state[1]]
                    best[start] = max([*ended, *([best[start]] if start in best else [])], key=lambda e: e[0])
                continue
            if k in repeats:
                options.append(("", 0, REPEATED))
            reached: dict[tuple[int, int, str | None], tuple[float, tuple | None]] = {}
            for state, (score, path) in best.items():
                a, b, begun = state
                for letter, c, cost in options:
                    if letter:
                        longer = None if begun is None or begun + letter not in self._beginnings else begun + letter
                        to, total = (b, c, longer), score + cost + self._next[a][b][c]
                    else:
                        to, total = state, score + cost
                    if to not in reached or total > reached[to][0]:
                        reached[to] = (total, (path, letter) if letter else path)
            best = reached
        path = max(((self._ended(state, score), path) for state, (score, path) in best.items()), key=lambda e: e[0])[1]
        found = []
        while path:
            path, letter = path
            found.append(letter)
        return "".join(reversed(found))

    def _ended(self, state: tuple[int, int, str | None], score: float) -> float:
        a, b, begun = state
        return score + self._next[a][b][0] + self._gain.get(begun, UNKNOWN)

    def _readings(self, token: str) -> list[str]:
        """A token as it is or decoded, and once more with doubled letters taken for one where that is likelier."""
        found = [token if token.isalpha() and not _TRIPLE.search(token) else self.word(token)]
        return [*found, self.word(token, doubled=True)] if _DOUBLE.search(token) else found

    def words(self, token: str) -> list[str]:
        """The restored words of a token, which may hold separators."""
        if token.isalpha():
            return self._readings(token)
        parts = [p for p in _SEPARATORS.split(token) if p]
        found = [] if " " in token else self._readings(token)
        if len(parts) > 1 and max(map(len, parts)) > 1:
            found += [w for p in parts for w in self._readings(p)]
        if len(parts) > 2 or " " in token:
            found += self.word(token, doubled=True, ends=True).split()
        return found


def tokens(text: str) -> set[str]:
    """The distinct lower-case tokens of a text; letters spaced out in a row are one token, with and without spaces."""
    text = text.lower()
    found = set(text.split())
    for m in _SPACED.finditer(text):
        letters = m[0].strip(_SYMBOLS).split()
        found |= {"".join(letters), " ".join(letters)}
    return found


def terms(word: str) -> tuple[str, ...]:
    """What a word is looked up by: itself and its first four and five letters."""
    return (word, f"{word[:4]}*", f"{word[:5]}*") if len(word) > 4 else (word,)


def document_terms(text: str, words: Callable[[str], list[str]]) -> set[str]:
    """All terms of a text's restored words, which ``words`` gives for each token."""
    return {t for token in tokens(text) for w in words(token) for t in terms(w)}


def telling_terms(labelled: DataFrame, restorer: Restorer, text_col: str, common_words: int) -> tuple[list[str], dict[str, int]]:
    """Terms most of whose documents are toxic, and the ``common_words`` most common words with their number of documents.

    More of them must be than chance would show for any of the terms tried
    (Chernoff bound, 5%).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        words = lru_cache(COUNTED_TERMS)(restorer.words)

        def counted() -> pa.RecordBatch:
            names = list(both[0].keys() | both[1].keys())
            columns = [pa.array(names, pa.string()), *(pa.array([c[t] for t in names], pa.int64()) for c in both)]
            return pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])

        for batch in batches:
            for text, label in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                both[label].update(document_terms(text or "", words))
                if len(both[0]) > COUNTED_TERMS:
                    yield counted()
                    both = (Counter(), Counter())
        yield counted()

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    prior = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if not 0 < prior < 1:
        return [], {}
    counted = labelled.select(text_col, "label").mapInArrow(run, "term string, clean long, toxic long")
    path = fresh_dir(labelled.sparkSession, "terms")
    counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).write.parquet(path)
    summed = labelled.sparkSession.read.parquet(path)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    other = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - prior))).otherwise(0.0)
    evidence = (F.col("toxic") + F.col("clean")) * (share * F.log(share / prior) + other)
    likely = summed.where("toxic > clean").select("term", evidence.alias("evidence"))
    words = summed.where("term not like '%*' and length(term) < 40").select("term", (F.col("toxic") + F.col("clean")).alias("n"))
    common = {r["term"]: r["n"] for r in words.orderBy(F.desc("n"), "term").limit(common_words).collect()}
    # few enough to collect: each needs several toxic documents of the bounded sample
    return sorted(r["term"] for r in likely.where(F.col("evidence") > math.log(summed.count() / 0.05)).collect()), common


def fit_weights(held: list[list[int]], labels: np.ndarray, terms_: int, penalty: float = 0.1, rounds: int = 600) -> np.ndarray:
    """Logistic regression on which terms each document holds; the last weight is the constant."""
    doc = np.repeat(np.arange(len(held)), [len(h) + 1 for h in held])
    term = np.fromiter((t for h in held for t in (*h, terms_)), np.int64, len(doc))
    most = max((len(h) + 1 for h in held), default=1)
    curvature = np.bincount(term, minlength=terms_ + 1) * most / 4 + penalty
    weights = ahead = np.zeros(terms_ + 1)
    for k in range(rounds):
        odds = np.bincount(doc, ahead[term], minlength=len(held))
        error = 1 / (1 + np.exp(-odds)) - labels
        slope = np.bincount(term, error[doc], minlength=terms_ + 1) + penalty * np.append(ahead[:-1], 0)
        stepped = ahead - slope / curvature
        weights, ahead = stepped, stepped + k / (k + 3) * (stepped - weights)
    return weights


def learn(labelled: DataFrame, restorer: Restorer, text_col: str, common_words: int) -> tuple[dict[str, float], float, dict[str, int]]:
    """The weight of each telling term, the constant, and common words with their frequency."""
    telling, common = telling_terms(labelled, restorer, text_col, common_words)
    known = {t: k for k, t in enumerate(telling)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = lru_cache(COUNTED_TERMS)(restorer.words)
        for batch in batches:
            held = [[known[t] for t in document_terms(x or "", words) & known.keys()] for x in batch[0].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[1], pa.array(held, pa.list_(pa.int32()))], ["label", "held"])

    # the labelled sample is bounded
    rows = labelled.select(text_col, "label").mapInArrow(run, "label int, held array<int>").collect()
    if not rows:
        return {}, 0.0, common
    weights = fit_weights([r["held"] for r in rows], np.array([r["label"] for r in rows]), len(known))
    return dict(zip(known, weights.tolist(), strict=False)), float(weights[-1]), common


def score_documents(
    docs: DataFrame, labelled: DataFrame, text_col: str = "text", score_col: str = "toxicity", common_words: int = 20_000
) -> DataFrame:
    """``docs`` with their toxicity in ``score_col``, from 0 to 1, learned from ``labelled`` (``text_col`` and ``label``).

    Every whole text is scored.  Null and empty texts, and texts without any
    telling term, get the score of the constant alone, which is 0.5 without any
    labels.  The ``common_words`` most common words of ``labelled`` help to find
    where words end in letters that are spaced out.  All columns and rows of ``docs`` stay; a column named
    ``score_col`` is replaced.
    """
    counts = trigram_counts(docs, text_col)
    weights, constant, common = learn(labelled, Restorer(log_probabilities(counts)), text_col, common_words)
    telling = {t for t, w in weights.items() if w > 1 and not t.endswith("*")}
    restorer = Restorer(log_probabilities(counts, telling), common, telling)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        marks: dict[str, set[str]] = {}
        for whole in batches:
            for batch in slices(whole, text_col):
                odds = []
                for text in batch[text_col].to_pylist():
                    found = tokens(text or "")
                    if new := found - seen:
                        if len(seen) > SEEN_WORDS:
                            seen, marks, new = set(), {}, found
                        seen |= new
                        for token in new:
                            if held := {t for w in restorer.words(token) for t in terms(w)} & weights.keys():
                                marks[token] = held
                    held = set().union(*(marks[t] for t in found & marks.keys()))
                    odds.append(constant + sum(weights[t] for t in held))
                scores = 1 / (1 + np.exp(-np.array(odds)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, score_col])

    docs = docs.drop(score_col)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, `{score_col}` double")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def held_out_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Toxicity of every document, learned from at most ``max_labelled`` labels outside the held-out fifth."""
    texts = docs.select("doc_id", "text")
    labelled = labelled_documents(texts, labels.where(~held_out()), "toxic", max_labelled)
    scored = score_documents(texts, labelled)
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    labelled = labelled_documents(docs.select("doc_id", "text"), labels, "toxic", max_labelled)
    score = unused_name(docs, "toxicity")
    return score_documents(docs, labelled, score_col=score).where(F.col(score) < threshold).select(*docs.columns)
