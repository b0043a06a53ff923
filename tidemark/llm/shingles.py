"""Hashed word shingles of whole texts, computed on the bytes of Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; a window ends where a word does.
WINDOW = 1 << 20
#: An odd multiplier and its inverse modulo 2**64.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
# a number for each byte, the same for A-Z as for a-z
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]


def mixed(h: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(n - 1, 0), base, np.uint64))])


_UP, _DOWN = _powers(_STEP, 2 * WINDOW), _powers(_BACK, 2 * WINDOW)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``values``, which hold a number for each byte."""
    n = len(values)
    up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_STEP, n), _powers(_BACK, n))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:n])])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _words(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and hashes of the words in ``data``; ``bounds`` are places where a word cannot go on."""
    at = 0
    while at < len(data):
        end = at + WINDOW
        if end < len(data):
            next_text = int(bounds[np.searchsorted(bounds, end)])
            while end < next_text and not _SPACE[data[end : end + 4096]].any():
                end += 4096
            end = min(next_text, end + int(np.argmax(_SPACE[data[end : end + 4096]])) if end < next_text else end)
        part = data[at:end]
        inside = ~_SPACE[part]
        cuts = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, at + len(part))] - at
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        first[cuts] = inside[cuts]
        before = cuts[cuts > 0] - 1
        last[before] = inside[before]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        yield starts + at, span_hashes(_BYTE[part], starts, ends)
        at = end


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A text
    of fewer words has its whole sequence as one shingle; null and empty texts
    have none.
    """
    data, bounds = text_bytes(texts)
    found = list(_words(data, bounds)) or [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    starts, words = (np.concatenate(x) for x in zip(*found, strict=True))
    cuts = np.searchsorted(starts, bounds)
    factors = mixed(np.arange(1, size + 2, dtype=np.uint64))
    whole = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        whole += words[k : k + len(whole)] * factors[k]
    whole = mixed(whole)
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(whole[a : b - size + 1])
        elif b > a:
            length = np.array([b - a], np.uint64)
            yield mixed((words[a:b] * factors[: b - a]).sum(dtype=np.uint64) + factors[size:] * length)
        else:
            yield np.empty(0, np.uint64)
