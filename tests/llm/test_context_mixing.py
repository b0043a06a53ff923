"""Language-model scores on made-up texts: counts by hand, a whole code, and scores that tell texts apart."""

import math
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import context_mixing
from tidemark.session import fresh_dir

WORDS = [a + b for a in ("ka", "lo", "mi", "tu") for b in ("ra", "sen", "", "do", "pi")]
random.seed(3)


def sentence():
    """Sixty words of which most call for the one after them."""
    at = [random.randrange(20)]
    while len(at) < 60:
        at.append((3 * at[-1] + 1) % 20 if random.random() < 0.8 else random.randrange(20))
    return " ".join(WORDS[k] for k in at)


TEXTS = [sentence() for _ in range(80)]
# null, empty, white space only, unseen words, repeated rows, letters beyond ASCII, one very long word
ODD = [None, "", " \t\n", "zxq zxq wvv", TEXTS[0], TEXTS[0].upper(), "漢字 naïve 'n", "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, k % 7 != 2, "kept") for k, t in enumerate(TEXTS)] + [(None, None, None, "")] + [(5, t, False, "") for t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, known boolean, score string").repartition(3)


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*lower.split(), None]


@pytest.mark.parametrize("frequent", [3, 1 << 20])
def test_counts_and_base_scores(docs, monkeypatch, frequent):
    monkeypatch.setattr(context_mixing, "FREQUENT", frequent)
    counts = Counter(w for r in docs.collect() if r.known for w in words(r.text))
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter()
    for r in docs.collect():
        tokens = words(r.text)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        expected[r.doc_id, bool(r.known), len(tokens), sum(counts[w] > 0 for w in tokens), total, round(base, 6)] += 1
    found = context_mixing.score_documents(docs, F.col("known")).collect()
    assert Counter((r.doc_id, r.learned, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected


def test_scores_tell_known_language_from_noise(spark):
    plain, noise = TEXTS[2], "".join(random.sample(TEXTS[2], len(TEXTS[2])))
    rows = [(k, t, True) for k, t in enumerate(TEXTS) if k != 2] + [(-1, plain, False), (-2, noise, False), (-3, plain, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    runs = []
    for parts in (1, 4):
        found = context_mixing.score_documents(docs.repartition(parts, "doc_id"), F.col("known"))
        runs.append({r.doc_id: r for r in found.collect()})
    one, four = runs
    assert one[-1].score == pytest.approx(one[-3].score)
    # held-out text of the same language costs fewer bits than by word counts alone, and far fewer than its letters shuffled
    assert one[-1].score > one[-1].base_score and one[-1].bits_per_byte < one[-2].bits_per_byte / 2
    assert {k: pytest.approx(r.score, rel=1e-3) for k, r in one.items()} == {k: r.score for k, r in four.items()}


def test_nothing_to_learn_from_and_no_rows(docs):
    found = context_mixing.score_documents(docs, F.lit(False)).collect()
    assert len(found) == docs.count() and {(r.train_tokens, r.n_known, r.base_score) for r in found} == {(0, 0, 0.0)}
    assert all(r.score < 0 for r in found)
    assert context_mixing.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_every_branch_leads_to_a_leaf():
    empty = pa.table({"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
    coder = context_mixing.Coder(np.arange(context_mixing.CLASSES), empty)
    classes, letters = coder.length[: context_mixing.ESCAPE + 1], coder.length[context_mixing.ESCAPE + 1 :]
    assert sum(2.0**-classes) == pytest.approx(1) and sum(2.0**-letters) <= 1
    paths = {tuple(zip(coder.node[a : a + n].tolist(), coder.bit[a : a + n].tolist())) for a, n in zip(coder.start, coder.length)}
    assert len(paths) == len(coder.length)


def test_repeated_symbols_are_coded_once_with_all_their_counts(monkeypatch):
    monkeypatch.setattr(context_mixing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    # made-up documents that say the same
    texts = pa.RecordBatch.from_pydict({"id": [1, 2, 3], "learned": [True] * 3, "text": ["one two three"] * 3})
    (row,) = context_mixing._tokenized([texts])
    known = pa.array([[]], pa.list_(pa.struct([("at", pa.int64()), ("n", pa.int64())])))
    row = pa.RecordBatch.from_arrays([*row.columns[:-1], known], [*row.schema.names[:-1], "known"])
    words = pa.table({"word": pa.array([b"one", b"two", b"three", b"\n"], pa.binary()), "n": [3] * 4})
    coder = context_mixing.Coder(np.arange(context_mixing.CLASSES), words)
    times = np.concatenate([n for *_, n in context_mixing.Pack(row, coder).learned_bits()])
    assert len(times) and set(times.tolist()) == {3}
    # so are those of two packs
    packs = [context_mixing.Pack(row, coder) for _ in range(2)]
    both = np.concatenate([n for *_, n in packs[0].learned_bits(packs[1:])])
    assert len(both) == len(times) and set(both.tolist()) == {6}


def test_stored_packs_take_little_room(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    # made-up documents of many different words
    texts = [" ".join(f"w{int(random.paretovariate(0.3)) % 50_000}" for _ in range(500)) for _ in range(100)]
    (row,) = context_mixing._tokenized([pa.RecordBatch.from_pydict({"id": [0] * 100, "learned": [True] * 100, "text": texts})])
    tokens = context_mixing._split(pa.array(texts))[1]
    packed = row["tokens"][0].as_py()
    assert len(packed) < 0.9 * len(pa.compress(tokens, "zstd", asbytes=True))
    assert (context_mixing._unpacked(packed, len(tokens), np.int32) == tokens).all()
    # a list of words takes three times their letters in a shuffle
    stored = []
    monkeypatch.setattr(context_mixing, "fresh_dir", lambda *names: stored.append(fresh_dir(*names)) or stored[0])
    context_mixing.score_documents(spark.createDataFrame([(1, "One two"), (2, None)], "doc_id int, text string"), F.lit(True))
    counted = spark.read.parquet(f"{stored[0]}/counted")
    assert {w for r in counted.collect() for w in r.words.split(" ")} == {"one", "two", "\n"}


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_words_lie_between_ascii_white_space(kind):
    # made-up texts with white space at both ends, controls and spaces beyond ASCII
    texts = ["", " \n", " One\ttwo  ONE ", "\x1ca\x0bb\x0c", "\x85É\xa0é\r\n", "\u2003x"]
    distinct, tokens, sizes = context_mixing._split(pa.array(texts, kind))
    expected = [[(w or "\n").encode() for w in words(t)] for t in texts[:3]]
    assert [distinct[k].as_py() for k in tokens[:6]] == sum(expected, [])
    assert [distinct[k].as_py() for k in tokens[6:]] == [
        w for t in texts[3:] for w in (*t.encode().lower().split(), b"\n")
    ]
    assert sizes.tolist() == [len(t.encode().split()) + 1 for t in texts] and len(set(distinct.to_pylist())) == len(distinct)
