"""The text operators on small made-up rows, against plain Python."""

import hashlib
import re

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import bpe, chat, exact_dedup, ngram_join, packing, quality, token_files, tokens, topk_search, toxicity, warc
from tidemark.llm.queries import tokenizer_json

WORDS = [f"w{k}" for k in range(120)]
LONG = " ".join(WORDS)
# made-up texts: null, empty, spaces only, near copies, repeated and odd characters, a special token, a long one
TEXTS = [
    None, "", " \t\n", "One two", "one  TWO", LONG, LONG.replace("w60 ", "x "), " ".join(WORDS[:60]), "It's 'sx  \n naïve “漢字” 3×4",
    "a<|endoftext|>b", "aaaaaaa ======= hahahaha", LONG.upper(), "long " * 3000, LONG + " ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "kept", -1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, id int")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_json())


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def from_bytes(ids):
    return [int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4)]


def test_bpe_round_trip(docs, tokenizer):
    rows = bpe.decode(bpe.encode(docs, tokenizer_json()), tokenizer_json()).collect()
    assert {r.doc_id: (from_bytes(r.ids), r.text) for r in rows} == {k: (expected_ids(tokenizer, t), t or "") for k, t in enumerate(TEXTS)}


def test_word_table_with_few_places(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "SLOTS", 4)
    table = tokens.library_table.__wrapped__(tokenizer_json())
    for k in range(0, 120, 10):
        # words of earlier calls beside new ones, which take their places
        texts = [" ".join(WORDS[: k + 10]), " ".join(reversed(WORDS[: k + 5]))]
        ids = [i for _, found, _ in table.encode(pa.array(texts)) for i in found.tolist()]
        assert ids == [i for t in texts for i in expected_ids(tokenizer, t)]


def test_packing_is_gapless_and_whole(docs, tokenizer):
    rows = packing.pack(docs, tokenizer_json(), capacity=64).collect()
    texts, bins = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(texts.setdefault(r.doc_id, []))
        texts[r.doc_id] += from_bytes(r.ids)
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert texts == {k: [*expected_ids(tokenizer, t), 2] for k, t in enumerate(TEXTS)}
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack(docs.limit(0), tokenizer_json()).count() == 0


def test_smallest_piece_gives_way_to_two():
    counts = packing.np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert sorted(packing.fill(counts, 10)) == [2, 2, 6]


def test_token_files_in_order(spark, docs, tokenizer, tmp_path):
    token_files.write_tokens(docs, f"{tmp_path}/tokens", tokenizer_json())
    at = 0
    for r in token_files.read_tokens(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect():
        ids = [*expected_ids(tokenizer, TEXTS[r.doc_id]), 2]
        assert (r.start, r.n_tokens, r.ids) == (at, len(ids), ids)
        at += len(ids)


def test_exact_duplicates(docs):
    groups = {}
    for k, t in enumerate(TEXTS):
        groups.setdefault(re.sub("[ \t-\r]", "", t or ""), []).append((-len(t or ""), k))
    expected = {k: (min(g)[1], len(g)) for g in groups.values() for _, k in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.duplicate_groups(docs).collect()} == expected
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {keep for keep, _ in expected.values()}


def test_exact_duplicates_where_ids_repeat(spark):
    # made-up rows: one twice, one id with two texts, and rows without an id
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (3, "x"), (3, "y"), (None, "ab"), (None, None), (4, "x ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_dedup.duplicate_groups(docs, digests=True).collect()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert sorted(map(tuple, found), key=str) == sorted(
        [
            (1, 1, 3, True, digest("ab")), (1, 1, 3, True, digest("ab")), (2, 1, 3, False, digest("ab")),
            (3, 4, 2, False, digest("x")), (3, 3, 1, True, digest("y")), (4, 4, 2, True, digest("x")),
            (None, None, 1, True, digest("ab")), (None, None, 1, True, digest("")),
        ],
        key=str,
    )


def test_similar_documents(docs):
    def shingles(text):
        words = re.findall("[^ \t-\r]+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    component = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = min(component[a], component[b])
    rows = ngram_join.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(s), component[k]) for k, s in enumerate(sets)}


def test_first_packs_of_partitions_spread_over_ranges():
    sets = [ngram_join.np.arange(3, dtype="uint64")]
    about = [ngram_join._packs(part, 0, 1024, [pa.array([1])], sets).to_pylist()[-1] for part in range(100)]
    assert {r["range"] for r in about} == {-1}
    assert len({r["part"] for r in about}) > 80


def test_top_k_with_ties_and_bad_vectors(spark):
    # made-up vectors: ties, an opposite, a shorter one, and three that don't count
    vectors = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [1.0, 0.5]), (3, [-1.0, 0.0]), (4, [0.25]), (5, None), (6, [None, 1.0]), (7, [float("nan"), 1.0])]
    table = topk_search.quantized(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    rows = topk_search.top_k(table.where("id = 1"), table, 3).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 0, 81920), (1, 2, 2, 81920), (1, 3, 4, 16384)]


def test_archives(spark, tmp_path):
    # made-up pages: two equal, two without a payload, a URL with a line break
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/\n", None), (4, "http://c/", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(table, f"file://{tmp_path}/archives")
    rows = {r.page_id: r for r in warc.read_archives(index, f"file://{tmp_path}/archives").collect()}
    assert {k: (r.record_type, r.refers_to, r.html, r.payload_bytes) for k, r in rows.items()} == {
        1: ("revisit", 2, None, 9), 2: ("response", None, "<p>é</p>", 9), 3: ("revisit", 4, None, 0), 4: ("response", None, "", 0)
    }
    assert warc.read_archives(index.where("page_id = 2"), f"file://{tmp_path}/archives").count() == 1


def test_archives_where_ids_repeat(spark, tmp_path):
    # made-up pages: one id with two payloads, one row twice, and pages without an id
    pages = [(1, "A"), (1, "B"), (2, "A"), (3, "C"), (3, "C"), (None, "A"), (None, "D")]
    table = spark.createDataFrame([(k, None, html) for k, html in pages], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    found = warc.read_archives(warc.write_archives(table, folder), folder).collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.html) for r in found), key=str) == sorted(
        [
            (1, "revisit", 2, None), (1, "response", None, "B"), (2, "response", None, "A"), (3, "response", None, "C"),
            (3, "response", None, "C"), (None, "response", None, "A"), (None, "response", None, "D"),
        ],
        key=str,
    )


def test_chat_format_reads_back(spark):
    # made-up turns with control strings, roles in a row, and nulls
    turns = [(1, 0, "user", "<|end|> <\\|x"), (1, 1, "user", None), (1, 2, "assistant", "yes<"), (1, 3, "assistant", "<|next|>"), (2, None, None, "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(table)).collect()}
    assert [tuple(t) for t in rows[1].turns] == [(role, text or "") for _, _, role, text in turns[:4]]
    assert rows[1].loss_text == "yes<<|next|>"
    assert [tuple(t) for t in rows[2].turns] == [("", "x")]


def test_disguised_words_are_restored():
    restorer = toxicity.Restorer(toxicity.log_probabilities(toxicity.np.zeros((28, 28, 28)), ["idiot", "loser"]))
    assert [restorer.words(t)[0] for t in ("1d10t", "i.d.i.o.t", "looooser", "l0$er!!")] == ["idiot", "idiot", "loser", "loser"]
    assert "idiot" in toxicity.tokens("an I D I O T here")


@pytest.fixture(scope="module")
def restorer(spark, data_root):
    known = ["idiot", "moron", "stupid", "loser", "ass"]
    counts = toxicity.trigram_counts(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    common = {"a": 2000, "you": 900, "are": 600, "such": 90, "class": 9, "closer": 5}
    return toxicity.Restorer(toxicity.log_probabilities(counts, known), common, known)


# insults disguised for the test
@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("id-iot", {"idiot"}), ("stu.pid", {"stupid"}), ("you-id-iot", {"idiot"}),
        ("stuupid", {"stupid"}), ("morron", {"moron"}), ("lo$$er", {"loser"}), ("id-diot", {"idiot"}),
        ("you are a s t u p i d", {"stupid"}), ("i d i o t m o r o n", {"idiot", "moron"}), ("a 1 d 1 0 t", {"idiot"}),
        ("what an i d i o t!", {"idiot"}), ("you s t u p i d, go", {"stupid"}), ("he (m o r o n) said", {"moron"}),
        ("l  o  s  e  r", {"loser"}), ("i\nd\ni\no\nt", {"idiot"}), ("s\xa0t\xa0u\xa0p\xa0i\xa0d.", {"stupid"}), ("i, d, i, o, t", {"idiot"}),
    ],
)
def test_words_disguised_by_separators_doubling_and_spacing(restorer, text, words):
    assert words <= toxicity.document_terms(text, restorer.words)


def test_words_as_written_stay(restorer):
    found = toxicity.document_terms("a good well-known book, c l a s s", restorer.words)
    assert {"good", "well", "known", "book", "class"} <= found and "ass" not in found
    assert not {"idiot", "moron", "stupid", "loser", "ass"} & toxicity.document_terms("parts a, b, c and (d) - e - f; 1. 2. 3.", restorer.words)


@pytest.mark.parametrize(("column", "score"), [("toxic", toxicity.held_out_scores), ("quality", quality.quality_scores)])
def test_classifiers_on_held_out_documents(spark, data_root, column, score):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, labels.where(~toxicity.held_out()))
    rows = scored.join(labels.where(toxicity.held_out()), "doc_id").select("predicted", column).collect()
    right = sum(r.predicted == r[column] for r in rows) / len(rows)
    usual = max(sum(r[column] == c for r in rows) for c in (0, 1)) / len(rows)
    assert right > max(0.9, usual)


def test_digest_of_shingles_is_stable():
    ids = hashlib.sha256(b"".join(s.tobytes() for s in ngram_join.shingle_sets(ngram_join.pa.array(["a b", "A\nb"])))).hexdigest()
    assert ids == hashlib.sha256(2 * next(ngram_join.shingle_sets(ngram_join.pa.array(["a b"]))).tobytes()).hexdigest()
