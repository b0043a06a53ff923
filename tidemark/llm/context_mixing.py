"""Language-model scores of documents by online logistic mixing of hashed-context bit predictors.

A text is a row of words and an end mark.  Every word is coded as bits, and the
score is the sum of the log probabilities of these bits:

- A word that the training texts hold is coded by its class, a bucket of words
  that begin alike, along a Huffman tree over the classes.  Its share of the
  class then tells it from the others there.
- Any other word is coded by an escape and its letters, five bits for common
  ones and thirteen for others.

Each bit is predicted from how often the training texts took either branch after
the same context: none, the word before, the one before that, and both (in
spelled words: the last two, three and four letters).  Counts of the last three
lie in hashed tables of fixed size.  A logistic mixer adds the predictions up with weights chosen
by how much each context has seen, and refines them as it reads on in a document.

Words are counted by Spark over all training texts.  The counts of the most
frequent ones, a table of fixed size, are sent to every task; each pack of documents is
joined with those of its other words, so that no task needs the vocabulary.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import mixed, span_hashes
from tidemark.llm.tokens import release_memory, slices
from tidemark.session import fresh_dir

#: Classes of words, a prime number, and slots of each hashed table.
CLASSES, SLOTS = 16381, 1 << 20
#: The leaf that announces a spelled word; the leaves after it are the letters.
ESCAPE = CLASSES
#: Text bytes of a pack, and words after which a document's weights are refined.
PACK_BYTES, BLOCK = 4 << 20, 64
#: Symbols made at once when texts are learned and scored, and different symbols coded at once.
LEARNED_AT_ONCE, SCORED_AT_ONCE, CODED_AT_ONCE = 1 << 18, 1 << 16, 1 << 14
#: Symbols of a task's training texts among which repeated ones are found.
COMPARED_AT_ONCE = 1 << 21
#: A symbol as a number: its leaf in the lowest bits, above them the words before it, or the letters with a mark.
LEAF_BITS, LEAF, IN_WORD = 15, (1 << 15) - 1, 1 << 44
#: Packs in one stored file; the reader holds all rows of a small file at once.
PACKS_A_FILE = 4
#: Words whose counts every task holds.
FREQUENT = 1 << 18
#: How strongly a context's prediction leans on the one without context, and the step of refinement.
PRIOR, RATE = 4.0, 0.5
CONTEXTS, LEVELS = 3, 4
GATES = LEVELS**CONTEXTS
END = b"\n"
#: Letters of five bits, the end of a word first; the 32nd code announces another letter's eight bits.
COMMON = b" etaonirshldcumfpgwybvkxjqz'-.,"

_BYTE = np.random.default_rng(23).integers(1, 2**63, 256, np.uint64)
_FACTOR, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - SLOTS.bit_length() + 1)
#: Slots that one row of counts holds, and rows of one slot range that a task adds up at most.
RANGE, ROWS_ADDED = 1 << 12, 1000


def _heap_path(value: int, bits: int, root: int) -> list[tuple[int, int]]:
    """The nodes and branches to a value in a complete binary tree, whose nodes are numbered from ``root``."""
    marked = 1 << bits | value
    return [(root - 1 + (marked >> k + 1), value >> k & 1) for k in range(bits - 1, -1, -1)]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of the texts, each text's words as places in that list, and their numbers; the end counts as a word."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # a space after the last word leaves one empty word behind it, which stands for the end
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " "))
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    words = pc.if_else(pc.equal(coded.dictionary, ""), END.decode(), coded.dictionary)
    return words.cast(pa.binary()), coded.indices.to_numpy(), pc.list_value_length(split).to_numpy().astype(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, the lowest bytes of all of them first; the high ones, mostly zero, then take next to nothing."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` numbers of type ``kind`` that :func:`_packed` was given, in a row."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs of documents: their distinct words, and each text as places in that list."""
    pack = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text", PACK_BYTES, 64):
            texts = part["text"].fill_null("")
            words, tokens, sizes = _split(texts)
            learned = part["learned"].to_numpy(zero_copy_only=False)
            counts = np.bincount(tokens[np.repeat(learned, sizes)], minlength=len(words))
            yield pa.RecordBatch.from_pydict(
                {
                    "pack": pa.array([pack]),
                    "ids": pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["id"]),
                    "learned": pa.array([learned]),
                    "sizes": pa.array([sizes]),
                    "n_bytes": pa.array([pc.binary_length(texts).to_numpy().astype(np.int64)]),
                    "tokens": pa.array([_packed(tokens)], pa.binary()),
                    "words": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
                    "counts": pa.array([counts]),
                }
            )
            pack += 1


def _word_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words in a row, where each word begins, with the end, and 64-bit hashes of the words."""
    words = words.cast(pa.large_binary())
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    return letters, bounds, span_hashes(_BYTE[letters], bounds[:-1], bounds[1:])


class Coder:
    """The bits of each leaf: of a class of words, the escape, or a letter; and the counts of frequent words."""

    def __init__(self, class_totals: np.ndarray, frequent: pa.Table):
        self.totals = class_totals
        words = frequent["word"].combine_chunks()
        hashes = _word_hashes(words)[2] if len(words) else np.empty(0, np.uint64)
        order = np.argsort(hashes)
        # a last entry that no word has
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.counts = np.append(frequent["n"].to_numpy()[order], 0)
        # a class is as likely as its words together; the escape counts as one of the classes
        heap = [(int(n) + 1, k) for k, n in enumerate(np.append(class_totals, class_totals.mean()))]
        heapq.heapify(heap)
        above, inner = {}, 0
        while len(heap) > 1:
            (n, a), (m, b) = heapq.heappop(heap), heapq.heappop(heap)
            above[a], above[b] = (inner, 0), (inner, 1)
            heapq.heappush(heap, (n + m, ESCAPE + 1 + inner))
            inner += 1
        paths = []
        for at in range(ESCAPE + 1):
            path = []
            while at in above:
                path.append(above[at])
                at = ESCAPE + 1 + path[-1][0]
            paths.append(path[::-1])
        other = _heap_path(31, 5, ESCAPE + 1)
        for letter in range(256):
            known = COMMON.find(letter)
            paths.append(_heap_path(known, 5, ESCAPE + 1) if known >= 0 else other + _heap_path(letter, 8, ESCAPE + 33))
        self.length = np.array([len(p) for p in paths])
        self.start = np.cumsum(self.length) - self.length
        self.node, self.bit = (np.array(x) for x in zip(*(step for p in paths for step in p), strict=True))
        self.spread = self.node.astype(np.uint64) * _FACTOR * _FACTOR

    def bits(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each symbol's number of bits, and each bit's slots in the four tables, and value."""
        leaf, both = symbols & LEAF, symbols >> LEAF_BITS
        in_word = both >= IN_WORD
        contexts = [
            np.where(in_word, both >> 18 & 0x3FFFF | 1 << 42, both >> 20 & 0xFFFFF),
            np.where(in_word, both >> 9 & 0x7FFFFFF | 1 << 43, both & 0xFFFFF | 1 << 20),
            np.where(in_word, both, both | 1 << 41),
        ]
        length = self.length[leaf]
        ends = np.cumsum(length)
        step = np.arange(length.sum()) + np.repeat(self.start[leaf] - ends + length, length)
        spread = self.spread[step]
        slots = np.empty((CONTEXTS + 1, len(step)), np.int64)
        slots[0] = self.node[step]
        for k, c in enumerate(contexts, 1):
            # a product for each symbol and one for each node make the hash of both
            hashed = np.repeat(mixed(c.astype(np.uint64)) * _FACTOR, length)
            hashed += spread
            hashed >>= _SHIFT
            np.add(hashed.view(np.int64), k * SLOTS, out=slots[k])
        return length, slots, self.bit[step]

    def distinct_bits(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Slots and values of the different symbols' bits, and how often each symbol occurs."""
        distinct, times = np.unique(symbols, return_counts=True)
        for at in range(0, len(distinct), CODED_AT_ONCE):
            length, slots, bit = self.bits(distinct[at : at + CODED_AT_ONCE])
            yield slots, bit, np.repeat(times[at : at + CODED_AT_ONCE], length)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pack, its joined words as a list again."""
    for batch in batches:
        at = batch.schema.get_field_index("words")
        for k in range(len(batch)):
            row = batch.slice(k, 1)
            yield row.set_column(at, "words", pc.split_pattern(row["words"], " "))
        release_memory()


class Pack:
    """The words of some documents with their counts in the training texts."""

    def __init__(self, row: pa.RecordBatch, coder: Coder):
        self.coder, known = coder, row["known"].flatten()
        self.letters, bounds, hashes = _word_hashes(row["words"].flatten())
        self.sizes, self.learned = (row[c].flatten().to_numpy(zero_copy_only=False) for c in ("sizes", "learned"))
        self.tokens = _unpacked(row["tokens"][0].as_py(), int(self.sizes.sum()), np.int32)
        at = np.searchsorted(coder.hashes, hashes)
        self.counts = np.where(coder.hashes[at] == hashes, coder.counts[at], 0)
        self.counts[known.field("at").to_numpy()] = known.field("n").to_numpy()
        # the end of a word counts as a letter
        self.first_letter, self.spelled = bounds[:-1], np.diff(bounds) + 1
        # a class holds the words that begin with the same three bytes, and maybe others
        start = np.zeros(len(hashes), np.int64)
        for k in range(3):
            longer = self.spelled > k + 1
            start[longer] = start[longer] << 8 | self.letters[bounds[:-1][longer] + k]
        self.classes = start % CLASSES
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.place = np.arange(len(self.tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)

    def parts(self, docs: np.ndarray, least: int, at_once: int) -> Iterator[tuple[np.ndarray, ...]]:
        """The symbols of the chosen documents, in parts that end where a block of words does.

        Gives each word's document, block, place in the list, whether it is coded
        by its class, and number of symbols; and the symbols.  Words with fewer
        than ``least`` counts are spelled.
        """
        chosen = docs[self.doc]
        tokens, doc, place = self.tokens[chosen], self.doc[chosen], self.place[chosen]
        before = np.concatenate([[CLASSES], self.classes[tokens][:-1]]) if len(tokens) else tokens
        one = np.where(place > 0, before, CLASSES + 1)
        two = np.where(place > 1, np.concatenate([[CLASSES], before[:-1]]) if len(tokens) else tokens, CLASSES + 1)
        known = self.counts[tokens] >= least
        symbols = np.where(known, 1, 1 + self.spelled[tokens])
        sums = np.concatenate([[0], np.cumsum(symbols)])
        cuts = np.append(np.flatnonzero(place % BLOCK == 0), len(tokens))
        at = 0
        while at < len(tokens):
            fits = cuts[np.searchsorted(sums[cuts], sums[at] + at_once, side="right") - 1]
            end = fits if fits > at else cuts[np.searchsorted(cuts, at, side="right")]
            # the same block of all documents together
            part = at + np.argsort(place[at:end] // BLOCK, kind="stable")
            yield doc[part], place[part] // BLOCK, tokens[part], known[part], symbols[part], self._symbols(
                tokens[part], one[part], two[part], known[part], symbols[part]
            )
            at = end

    def _symbols(self, tokens, one, two, known, symbols) -> np.ndarray:
        """Each symbol's leaf and what came before it, as one number."""
        word = np.repeat(np.arange(len(tokens)), symbols)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(symbols) - symbols, symbols)
        found = ((one << 20 | two) << LEAF_BITS | np.where(known, self.classes[tokens], ESCAPE))[word]
        inside = np.flatnonzero(nth)
        if len(inside):
            nth = nth[inside] - 1
            spelled = tokens[word[inside]]
            letter = self.first_letter[spelled] + nth
            at_end = nth == self.spelled[spelled] - 1
            leaf = np.where(at_end, 32, self.letters[np.where(at_end, 0, letter)]).astype(np.int64) + ESCAPE + 1
            last = [np.where(nth >= k, self.letters[letter - k].astype(np.int64), 256) for k in (1, 2, 3, 4)]
            found[inside] = (last[0] << 27 | last[1] << 18 | last[2] << 9 | last[3] | IN_WORD) << LEAF_BITS | leaf
        return found

    def learned_bits(self, more: Iterable[Pack] = ()) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Slots and values of the bits in the training texts of this pack and ``more``, and how often each occurs.

        A symbol that comes again after the same ones is coded once, also when another pack holds it.
        """
        waiting, n = [], 0
        for pack in chain([self], more):
            # a word that occurs once was unknown when it came
            for *_, symbols in pack.parts(pack.learned, 2, LEARNED_AT_ONCE):
                if waiting and n + len(symbols) > COMPARED_AT_ONCE:
                    yield from self.coder.distinct_bits(np.concatenate(waiting))
                    waiting, n = [], 0
                waiting.append(symbols)
                n += len(symbols)
        if waiting:
            yield from self.coder.distinct_bits(np.concatenate(waiting))


class Evidence:
    """What the counts of each table say for a 1, in log odds.

    With ``unseen``, a bit's own count is left out.
    """

    def __init__(self, table: np.ndarray, coder: Coder, unseen: bool = False):
        # both counts of a slot are fetched as one number
        self.table, self.unseen = table.view(np.int64)[:, 0], int(unseen)
        # for each node and each value that the bit may have
        own = np.eye(2, dtype=np.float32) * unseen
        seen = (table[: coder.node.max() + 1, None] - own).clip(0)
        self.alone = np.log((seen[..., 1] + np.float32(0.4)) / (seen[..., 0] + np.float32(0.4)))
        ones = np.float32(PRIOR) / (1 + np.exp(-self.alone))
        # what is added to the counts of zeros and ones
        self.more = np.stack([np.float32(PRIOR) - ones - own[:, 0], ones - own[:, 1]])

    def of(self, slots: np.ndarray, bit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log odds, the first without context, the others beyond it; and the gates."""
        x, gate = np.empty(slots.shape, np.float32), np.zeros(slots.shape[1], np.uint8)
        branch = slots[0] * 2 + bit
        x[0] = self.alone.ravel()[branch]
        more_zeros, more_ones = (m.ravel()[branch] for m in self.more)
        for k in range(1, CONTEXTS + 1):
            zeros, ones = np.ascontiguousarray(self.table[slots[k]].view(np.float32).reshape(-1, 2).T)
            gate *= LEVELS
            total = zeros + ones
            for least in (0, 3, 31):
                gate += total > least + self.unseen
            ones += more_ones
            zeros += more_zeros
            ones /= zeros
            np.subtract(np.log(ones, out=ones), x[0], out=x[k])
        return x, gate


def _counted(batches: Iterator[pa.RecordBatch], coder: Coder) -> Iterator[pa.RecordBatch]:
    """How often the training texts took either branch after each context, in ranges of slots."""
    # adding numbers of the table's own type is many times faster than adding others
    table = np.zeros((CONTEXTS + 1) * SLOTS * 2, np.int32)
    packs = (Pack(row, coder) for row in _rows(batches))
    for first in packs:
        for slots, bit, times in first.learned_bits(packs):
            times = times.astype(np.int32)
            for branches in slots * 2 + bit:
                np.add.at(table, branches, times)
    for k, part in enumerate(table.reshape(-1, RANGE * 2)):
        if part.any():
            yield _slot_range(k, part.astype(np.int64))


def _slot_range(k: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"slots": pa.array([k], pa.int64()), "counts": pa.array([_packed(counts)], pa.binary())})


def _branches(counts: bytes) -> np.ndarray:
    """The counts of a range of slots, two for each."""
    return _unpacked(counts, RANGE * 2, np.int64)


def _added(group: pa.Table) -> pa.Table:
    total = sum(_branches(c.as_py()) for c in group["counts"])
    return pa.Table.from_batches([_slot_range(group["slots"][0].as_py(), total)])


def _fitted(batches: Iterator[pa.RecordBatch], coder: Coder, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums for one Newton step of each gate's weights: the gradient and the upper half of the curvature."""
    start, evidence = _starting_weights()[0].astype(np.float32), Evidence(table, coder, unseen=True)
    k = CONTEXTS + 1
    gradient, curvature = np.zeros((GATES, k)), np.zeros((GATES, k, k))
    packs = (Pack(row, coder) for row in _rows(batches))
    for first in packs:
        for slots, bit, times in first.learned_bits(packs):
            x, gate = evidence.of(slots, bit)
            # bits of one gate together
            order = np.argsort(gate, kind="stable")
            x, bit, times = x[:, order], bit[order].astype(np.float32), times[order].astype(np.float32)
            p = 1 / (1 + np.exp(-(start @ x)))
            miss, weighted = (bit - p) * times, x * (p * (1 - p) * times)
            ends = np.cumsum(np.bincount(gate, minlength=GATES))
            for g, (a, b) in enumerate(zip(np.append(0, ends[:-1]), ends, strict=True)):
                gradient[g] += x[:, a:b] @ miss[a:b]
                curvature[g] += weighted[:, a:b] @ x[:, a:b].T
    upper = np.triu_indices(k)
    sums = np.concatenate([gradient.T, curvature[:, upper[0], upper[1]].T])
    yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.ravel()])})


def _starting_weights() -> np.ndarray:
    return np.tile([1.0, 0.6, 0.6, 0.3], (GATES, 1))


def _weights(sums: np.ndarray) -> np.ndarray:
    """The starting weights after the Newton step; gates with few bits stay near where they were."""
    k = CONTEXTS + 1
    upper = np.triu_indices(k)
    curvature = np.zeros((GATES, k, k))
    curvature[:, upper[0], upper[1]] = curvature[:, upper[1], upper[0]] = sums[k:].T
    return _starting_weights() + np.linalg.solve(curvature + 100 * np.eye(k), sums[:k].T[..., None])[..., 0]


def _scored(
    batches: Iterator[pa.RecordBatch], coder: Coder, table: np.ndarray, weights: np.ndarray, total: int, distinct: int
) -> Iterator[pa.RecordBatch]:
    evidence, weights = Evidence(table, coder), weights.astype(np.float32)
    for row in _rows(batches):
        pack = Pack(row, coder)
        counts, n_docs = pack.counts[pack.tokens], len(pack.sizes)
        starts = np.cumsum(pack.sizes) - pack.sizes
        base = np.add.reduceat(np.log10((counts + 1) / (total + distinct + 1)), starts)
        score, refined = np.zeros(n_docs), np.zeros((CONTEXTS + 1, n_docs), np.float32)
        for doc, block, tokens, known, n_symbols, symbols in pack.parts(np.ones(n_docs, bool), 1, SCORED_AT_ONCE):
            share = (pack.counts[tokens] + 1) / coder.totals[pack.classes[tokens]].clip(1)
            score += np.bincount(doc[known], np.log(share[known]), n_docs)
            # repeated symbols have the same evidence, and differ by the refined weights only
            alike, at = np.unique(symbols, return_inverse=True)
            length, signed = _signed(alike, coder, evidence, weights)
            first, length = (np.cumsum(length) - length)[at], length[at]
            ends = np.cumsum(length)
            signed = signed.take(np.arange(ends[-1]) + np.repeat(first - ends + length, length), axis=1)
            bits = np.add.reduceat(length, np.cumsum(n_symbols) - n_symbols)
            score += _mixed(signed[:-1], signed[-1], doc, block, bits, refined)
        yield pa.RecordBatch.from_pydict(
            {
                **{name: row[column].flatten() for name, column in (("id", "ids"), ("learned", "learned"), ("n_bytes", "n_bytes"))},
                "n_tokens": pa.array(pack.sizes),
                "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                "base_score": pa.array(base),
                "score": pa.array(score / np.log(10)),
            }
        )


def _signed(symbols: np.ndarray, coder: Coder, evidence: Evidence, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol's number of bits; and the evidence for what each bit is, the last row its sum by the fitted weights."""
    lengths, found = [], []
    for at in range(0, len(symbols), CODED_AT_ONCE):
        length, slots, bit = coder.bits(symbols[at : at + CODED_AT_ONCE])
        x, gate = evidence.of(slots, bit)
        x = np.concatenate([x, sum(w[gate] * v for w, v in zip(weights.T, x, strict=True))[None]])
        x *= (2 * bit - 1).astype(np.float32)
        lengths.append(length)
        found.append(x)
    return np.concatenate(lengths), np.concatenate(found, axis=1)


def _mixed(x, fixed, doc, block, bits, refined) -> np.ndarray:
    """Each document's log probability of its bits; ``refined`` holds what it has added to the weights so far.

    ``x`` is the evidence for what each bit is, ``fixed`` its sum by the fitted weights.
    """
    # words come ordered by block, so that the same block of all documents is refined at once
    runs = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
    docs, lengths = doc[runs], np.add.reduceat(bits, runs)
    starts, losses = np.cumsum(lengths) - lengths, np.empty(len(runs))
    cuts = np.append(np.flatnonzero(np.diff(block[runs], prepend=-1)), len(runs))
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        here, length, first = docs[i:j], lengths[i:j], starts[i:j] - starts[i]
        a, b = starts[i], starts[j - 1] + lengths[j - 1]
        part = x[:, a:b]
        z = fixed[a:b] + sum(np.repeat(w[here], length) * v for w, v in zip(refined, part, strict=True))
        odds = 1 + np.exp(np.minimum(-z, 60))
        losses[i:j] = np.add.reduceat(np.log(odds), first, dtype=np.float64)
        miss = 1 - 1 / odds
        refined[:, here] += np.float32(RATE) * np.add.reduceat(part * miss, first, axis=1) / length
    return -np.bincount(docs, losses, refined.shape[1])


def score_documents(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How probable each whole text is to a model of the rows where ``learned`` holds.

    Words are runs of anything but ASCII white space, A-Z lower-cased; the end of a
    text counts as one more.  Columns: ``id_col``, ``learned``, ``n_bytes``,
    ``n_tokens``, ``n_known`` (words that the training texts hold),
    ``train_tokens`` (their number of words), ``base_score`` and ``score``
    (log10 probabilities by smoothed word counts, and by the mixed model),
    and ``bits_per_byte`` of the latter, null for empty texts.

    A null text is empty, and null in ``learned`` counts as false.  Every row is
    scored, repeated and null ids included.  Other columns are not carried.
    With nothing to learn from, every word is unknown.
    """
    spark = docs.sparkSession
    root = fresh_dir(spark, "context-mixing")

    def stored(df: DataFrame, name: str, rows_a_file: int = 0) -> DataFrame:
        df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_a_file).parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"), F.col(text_col).alias("text"))
    packs = stored(
        rows.mapInArrow(
            _tokenized,
            f"pack long, ids array<{id_type}>, learned array<boolean>, sizes array<long>, n_bytes array<long>, "
            "tokens binary, words array<binary>, counts array<long>",
        ),
        "packs",
        PACKS_A_FILE,
    )
    found = packs.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select("w.*").where("counts > 0")
    vocabulary = stored(found.groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n")), "vocabulary")
    group = (F.conv(F.hex(F.substring("word", 1, 3)), 16, 10).cast("long") % CLASSES).alias("class")
    classes = np.zeros((CLASSES, 2), np.int64)
    # at most one row a class
    for r in vocabulary.groupBy(group).agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect():
        classes[r["class"]] = r["n"], r["distinct"]
    total, distinct = classes.sum(0).tolist()
    # most words occur once; leaving them out saves sorting them
    frequent = stored(vocabulary.where("n > 1").orderBy(F.desc("n"), "word").limit(FREQUENT), "frequent")
    coder = spark.sparkContext.broadcast(Coder(classes.sum(1), frequent.toArrow()))

    # of every pack, the other words that the training texts hold; what is broadcast has FREQUENT rows at most
    known = (
        packs.select("pack", F.posexplode("words").alias("at", "word"))
        .join(F.broadcast(frequent.select("word")), "word", "left_anti")
        .join(vocabulary, "word")
        .groupBy("pack")
        .agg(F.collect_list(F.struct("at", "n")).alias("known"))
    )
    # no word holds a space; a joined text takes far less room in the shuffle than a list
    joined = F.array_join(F.col("words").cast("array<string>"), " ").alias("words")
    rows = packs.select("pack", "ids", "learned", "sizes", "n_bytes", "tokens", joined)
    packs = stored(rows.join(known, "pack", "left"), "counted", PACKS_A_FILE)

    parts = packs.mapInArrow(lambda rows: _counted(rows, coder.value), "slots long, counts binary")
    some = parts.withColumn("some", F.floor(F.monotonically_increasing_id() / 2**33 / ROWS_ADDED))
    added = some.groupBy("slots", "some").applyInArrow(_added, "slots long, counts binary")
    table = np.zeros(((CONTEXTS + 1) * SLOTS, 2), np.float32)
    # tables of fixed size, whatever the number of documents
    for r in added.groupBy("slots").applyInArrow(_added, "slots long, counts binary").toLocalIterator():
        table[r["slots"] * RANGE : (r["slots"] + 1) * RANGE] = _branches(r["counts"]).reshape(-1, 2)
    shared = spark.sparkContext.broadcast(table)

    # one sum for each gate and term, over every training text
    parts = packs.mapInArrow(lambda rows: _fitted(rows, coder.value, shared.value), "sums array<double>")
    sums = parts.select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("sum")).orderBy("at").collect()
    weights = _weights(np.array([r["sum"] for r in sums]).reshape(-1, GATES)) if sums else _starting_weights()

    scores = packs.mapInArrow(
        lambda rows: _scored(rows, coder.value, shared.value, weights, total, distinct),
        f"id {id_type}, learned boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double",
    )
    bits = -F.col("score") * float(np.log2(10)) / F.nullif("n_bytes", F.lit(0))
    return scores.select(
        F.col("id").alias(id_col), "learned", "n_bytes", "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"), "base_score", "score", bits.alias("bits_per_byte"),
    )
