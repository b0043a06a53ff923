"""Byte-level BPE over whole texts: splitting into words and mapping words to token ids.

Texts repeat their words, so an encoder turns only words it hasn't met into ids
and gathers each text's ids from a table of words, known by their 64-bit hashes.
The table is kept between batches of one Python worker and dropped when it holds
``MAX_WORDS`` words, which bounds its memory and changes no result.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm.shingles import span_hashes, text_bytes

MAX_WORDS, SLOTS = 1_000_000, 1 << 21
#: Characters or bytes split at once; longer texts are cut between two words.
CUT = 1 << 20
#: Texts that the tokenizers library encodes in one call: joined words, and single ones.
JOINED_TEXTS, SINGLE_WORDS = 32, 20_000
SPECIAL = b"<|endoftext|>"

_LATIN = "A-Za-zÀ-ÖØ-öø-ſ"
#: The byte-level BPE word pattern, for texts of Latin letters and ASCII only.
_WORD = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LATIN}]+| ?[0-9]+| ?[^\s{_LATIN}0-9]+|\s+(?!\S)|\s+")
_OTHER = re.compile(rf"[^\t-\r\x20-\x7e{_LATIN}]")
_BETWEEN_WORDS = re.compile(r"(?<=[a-z])(?= [a-z])")
# kinds of bytes in plain texts: letters, digits, white space, anything else
LETTER, DIGIT, WHITE, OTHER = range(4)
_KIND = np.full(256, OTHER, np.uint8)
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = LETTER
_KIND[48:58] = DIGIT
_KIND[[32, *range(9, 14)]] = WHITE
# bytes that plain texts lack: controls and the first bytes of letters beyond U+017F or below U+00C0
_UNUSUAL = np.zeros(256, bool)
_UNUSUAL[[*range(9), *range(14, 32), 127, *range(192, 195), *range(198, 256)]] = True
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
_SPLITTER = ByteLevel(add_prefix_space=False, use_regex=True)


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of about ``CUT`` characters, cut only where two words meet."""
    at = 0
    while len(text) - at > CUT and (cut := _BETWEEN_WORDS.search(text, at + CUT)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def split_words(text: str, special: str = "<|endoftext|>") -> Iterator[list[str]]:
    """The words that byte-level BPE merges within, in order, as lists; special tokens stay whole."""
    for k, part in enumerate(text.split(special)):
        if k:
            yield [special]
        for piece in _pieces(part):
            if _OTHER.search(piece):
                yield [piece[a:b] for _, (a, b) in _SPLITTER.pre_tokenize_str(piece)]
            else:
                yield _WORD.findall(piece)


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the words of plain texts begin; every byte belongs to one word."""
    if not len(data):
        return np.empty(0, np.int64)
    kind = _KIND[data]
    begins = np.zeros(len(data) + 3, bool)
    begins[bounds] = True
    new_text = begins.copy()
    begins[1 : len(data)] |= kind[1:] != kind[:-1]
    runs = begins.copy()
    white = kind == WHITE
    # the last character of white space before a word stands apart, and a space joins the word
    begins[: len(data) - 1] |= white[:-1] & ~white[1:] & ~new_text[1 : len(data)]
    begins[1 : len(data)] &= new_text[1 : len(data)] | white[1:] | (data[:-1] != 32)
    at = np.flatnonzero(data == 39)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    at = at[begins[at] & runs[at + 1] & ~new_text[at + 1] & (padded[at + 1] >= 97)]
    for ending in (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll"):
        found = at[padded[at + 1] == ending[0]]
        if len(ending) == 2:
            found = found[(padded[found + 2] == ending[1]) & ~new_text[found + 2]]
        begins[found + 1] = False
        after = found + 1 + len(ending)
        begins[after[~runs[after]]] = True
    return np.flatnonzero(begins[: len(data)])


class WordTable:
    """Token ids of texts, through a table of the words met so far."""

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode_words
        self._reset()

    def _reset(self) -> None:
        self._hashes = np.zeros(1, np.uint64)
        self._starts, self._sizes = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self._ids = np.empty(0, np.int32)
        # two places for each word's number; a word that finds both taken replaces one
        self._slots = np.zeros((2, SLOTS), np.int32)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes & np.uint64(SLOTS - 1)).astype(np.int64), (hashes >> np.uint64(40) & np.uint64(SLOTS - 1)).astype(np.int64)

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 if it isn't in the table."""
        first, second = self._places(hashes)
        number = self._slots[0][first]
        missed = np.flatnonzero(self._hashes[number] != hashes)
        number[missed] = self._slots[1][second[missed]]
        missed = missed[self._hashes[number[missed]] != hashes[missed]]
        number[missed] = 0
        return number

    def _add(self, words: dict[int, bytes]) -> None:
        ids, sizes = self._encode([w.decode() for w in words.values()])
        hashes = np.fromiter(words, np.uint64, len(words))
        number = np.arange(len(self._hashes), len(self._hashes) + len(words), dtype=np.int32)
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
        self._sizes, self._hashes = np.concatenate([self._sizes, sizes]), np.concatenate([self._hashes, hashes])
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        first, second = self._places(hashes)
        taken = self._slots[0][first] > 0
        self._slots[0][first[~taken]] = number[~taken]
        self._slots[1][second[taken]] = number[taken]
        # words that lost their place to another of this call
        lost = self._hashes[self._slots[0][first]] != hashes
        self._slots[1][second[lost]] = number[lost]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Slices of the texts in order: number of texts, all their ids in a row, and each text's number of ids.

        Null counts as empty.
        """
        for group in _cut(texts, 8 * CUT):
            yield from self._encode_group(group)

    def _encode_group(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find all new words of the texts first, so that they are encoded at once."""
        if len(self._hashes) > MAX_WORDS:
            self._reset()
        slices_, new = [], {}
        for part in _cut(texts):
            hashes, sizes, word = _hashed_words(part)
            number = self._numbers(hashes)
            unknown = np.flatnonzero(number == 0)
            distinct, first = np.unique(hashes[unknown], return_index=True)
            for h, k in zip(distinct.tolist(), unknown[first].tolist(), strict=True):
                if h not in new:
                    new[h] = word(k)
            slices_.append((number, unknown, hashes[unknown], sizes))
        # new words may take the places of known ones, whose numbers stay valid
        before = len(self._hashes)
        if new:
            self._add(new)
        added = np.fromiter(new, np.uint64, len(new))
        order = np.argsort(added)
        added = added[order]
        for number, unknown, hashes, sizes in slices_:
            if len(unknown):
                number[unknown] = before + order[np.searchsorted(added, hashes)]
            length = self._sizes[number]
            ends = np.cumsum(length)
            ids = self._ids[np.repeat(self._starts[number] - (ends - length), length) + np.arange(length.sum())]
            yield len(sizes), ids, np.diff(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])])


def _cut(texts: pa.Array, most_bytes: int = CUT, row_bytes: int = 0) -> Iterator[pa.Array]:
    """The texts in slices of at most ``most_bytes``, with ``row_bytes`` more for each text, or one text."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64) + row_bytes)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most_bytes, side="right")))
        yield texts.slice(at, end - at)
        at = end


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Callable[[int], bytes]]:
    """Hashes of all words in a row, each text's number of words, and the bytes of the k-th word."""
    data, bounds = text_bytes(texts)
    plain = len(data) <= 2 * CUT and not _UNUSUAL[data].any() and SPECIAL not in (raw := data.tobytes())
    if plain and not (b"\xc3\x97" in raw or b"\xc3\xb7" in raw):
        starts = _word_starts(data, bounds)
        sizes = np.diff(np.searchsorted(starts, bounds))
    else:
        words = [[w.encode() for part in split_words(t or "") for w in part] for t in texts.to_pylist()]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        length = np.fromiter((len(w) for row in words for w in row), np.int64, sizes.sum())
        starts = np.cumsum(length) - length
    ends = np.append(starts[1:], len(data))
    hashes = np.concatenate(
        [np.empty(0, np.uint64)]
        + [
            span_hashes(_BYTE[data[starts[a] : ends[b - 1]]], starts[a:b] - starts[a], ends[a:b] - starts[a])
            for a, b in _windows(starts, len(data))
        ]
    )
    return hashes, sizes, lambda k: data[starts[k] : ends[k]].tobytes()


def _windows(starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of words that span about ``CUT`` bytes."""
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + CUT))) if size > 2 * CUT else len(starts)
        yield a, b
        a = b


@lru_cache(maxsize=1)
def library_table(tokenizer_json: str) -> WordTable:
    """A word table filled by the tokenizers library, one per Python worker."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    spaced = np.zeros(tokenizer.get_vocab_size(), bool)
    spaced[[k for token, k in tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def ids_of(texts: list[str], at_once: int) -> list[list[int]]:
        # encodings hold far more than the ids, so few live at a time
        parts = (texts[k : k + at_once] for k in range(0, len(texts), at_once))
        return [e.ids for part in parts for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # words of a space and letters stay apart when joined, and each begins with a token that has the space
        joins = np.fromiter((w[0] == " " and w[1:].isalpha() for w in words), bool, len(words))
        together = [w for w, j in zip(words, joins.tolist(), strict=True) if j]
        texts = ids_of(["".join(together[k : k + 1000]) for k in range(0, len(together), 1000)], JOINED_TEXTS)
        joined = np.fromiter((i for t in texts for i in t), np.int64)
        others = ids_of([w for w, j in zip(words, joins.tolist(), strict=True) if not j], SINGLE_WORDS)
        ids = np.concatenate([joined, np.fromiter((i for t in others for i in t), np.int64)])
        sizes = np.empty(len(words), np.int64)
        sizes[joins] = np.diff(np.append(np.flatnonzero(spaced[joined]), len(joined)))
        sizes[~joins] = np.fromiter(map(len, others), np.int64, len(others))
        # back to the order of the words
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        ends = np.cumsum(sizes)
        return ids[np.repeat(starts - (ends - sizes), sizes) + np.arange(len(ids))], sizes

    return WordTable(encode)


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers live on through later stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20, row_bytes: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds at most ``most_bytes`` of text, with ``row_bytes`` more a row, or one row."""
    at = 0
    for part in _cut(batch[column], most_bytes, row_bytes):
        yield batch.slice(at, len(part))
        at += len(part)
    release_memory()


def encoded(
    batches: Iterator[pa.RecordBatch], table: WordTable, end_id: int | None = None
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode batches of (id, text): the ids column, all token ids in a row, and each text's number of them.

    With ``end_id``, that id closes every text.
    """
    for batch in batches:
        at = 0
        for n, ids, sizes in table.encode(batch.column(1)):
            if end_id is not None:
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            yield batch.column(0).slice(at, n), ids, sizes
            at += n
        release_memory()


def id_bytes(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian unsigned 32-bit integers, one binary value per text."""
    offsets = np.concatenate([[0], np.cumsum(sizes * 4)])
    data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), data]).cast(pa.binary())
