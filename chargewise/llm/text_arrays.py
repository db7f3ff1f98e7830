"""Texts as flat arrays: word boundaries, word hashes and shingles without a Python object per word.

Spark hands each task Arrow batches; `text_blocks` cuts them into blocks of a
bounded number of bytes (a longer text is a block of its own), and the other
functions work on a whole block at once.  Words are maximal runs of bytes
other than space and \\t \\n \\v \\f \\r, the same in UTF-8 as over characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
# Words longer than this are hashed by digest, so that the power tables stay small.
LONG_WORD = 4096

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SPAN = BLOCK_BYTES + 2 * LONG_WORD


def _powers(base: int) -> np.ndarray:
    out = np.full(_SPAN, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES, most: int = 1 << 30) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) for runs of texts; a null text is empty.

    A run has at most `size` bytes, or one text, and at most `most` texts.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        hi = min(hi, lo + most)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (one more at the end)."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~IS_SPACE[data]
    starts = word[1:] & ~word[:-1]
    ends = word[:-1] & ~word[1:]
    # A text boundary inside a run of word bytes ends one word and starts the next.
    inner = offsets[1:-1]
    touching = inner[word[inner] & word[inner + 1]]
    starts[touching] = True
    ends[touching] = True
    s, e = np.flatnonzero(starts), np.flatnonzero(ends)
    return s, e, np.searchsorted(s, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    long = np.flatnonzero(ends - starts > LONG_WORD)
    lo = 0
    while lo < len(starts):
        base = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(starts, base + BLOCK_BYTES)))
        at = min(int(ends[hi - 1] - base), _SPAN - 1)
        total = np.zeros(at + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[base:base + at]] * _POWER[:at], out=total[1:])
        s, e = starts[lo:hi] - base, np.minimum(ends[lo:hi] - base, at)
        out[lo:hi] = (total[e] - total[s]) * _INVERSE[s]
        lo = hi
    for i in long:
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return mix(out)


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a text, and each text's first index among them.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    n = np.diff(first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    at = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(n)), count)
    start = first[:-1][text] + np.arange(at[-1]) - at[text]
    end = first[1:][text]
    h = np.zeros(at[-1], np.uint64)
    for k in range(size):
        inside = start + k < end
        word = words[np.minimum(start + k, max(len(words) - 1, 0))] if len(words) else h
        h = np.where(inside, mix(h + np.uint64(k + 1)) + word, h)
    return mix(h), at


def distinct_sorted(values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct values in ascending order."""
    out = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        v = np.sort(values[lo:hi])
        if len(v) > 1:
            keep = np.empty(len(v), bool)
            keep[0] = True
            np.not_equal(v[1:], v[:-1], out=keep[1:])
            v = v[keep]
        out.append(v)
    return out


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending; A-Z count as a-z."""
    for _, _, data, offsets in text_blocks(texts):
        data = LOWER[data]
        starts, ends, first = word_bounds(data, offsets)
        yield from distinct_sorted(*shingles(span_hashes(data, starts, ends), first, size))
