"""Hashes of words and word shingles, computed for a whole Arrow batch at once.

A word is a run of characters other than the ASCII white space U+0020 and
U+0009 to U+000D; only A-Z are lower-cased.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
BLOCK_BYTES = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.ones(256, dtype=bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets where each begins and ends (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return (data[offsets[0]: offsets[-1]], offsets - offsets[0]) if len(texts) else (data[:0], np.zeros(1, np.int64))


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word in ``data``."""
    inside = _WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return np.empty(0, np.uint64), begins
    size = max(BLOCK_BYTES * 2, 1 << int(len(data)).bit_length())
    # A word's sum of byte * base**place is moved to place 0, so it does not depend on where the word stands.
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(int(BASE), size)[: len(data)], out=total[1:])
    return mixed((total[ends] - total[begins]) * _powers(int(INVERSE), size)[begins]), begins


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and the offsets of each text's words in them."""
    data, offsets = text_bytes(texts)
    hashes, counts, first = [], [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        last = min(last, len(offsets) - 1)
        base = offsets[first]
        block = data[base: offsets[last]]
        limits = offsets[first: last + 1] - base
        # Two texts may touch without white space between them, so each text is set apart by one blank.
        apart = np.full(len(block) + last - first, 32, dtype=np.uint8)
        shift = np.repeat(np.arange(last - first), np.diff(limits))
        apart[np.arange(len(block)) + shift] = block
        h, begins = _hash_block(apart)
        hashes.append(h)
        counts.append(np.diff(np.searchsorted(begins, limits + np.arange(last - first + 1))))
        first = last
    counts = np.concatenate(counts) if counts else np.empty(0, np.int64)
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), np.concatenate(([0], np.cumsum(counts)))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words (at least that many words are given)."""
    n = len(words) - width + 1
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out = (out + words[i: i + n]) * BASE
        out ^= out >> np.uint64(29)
    return mixed(out)


def shingle_set(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct shingles of one text; a shorter text is one shingle, a text without words has none."""
    if not len(words):
        return words
    h = np.sort(shingle_hashes(words, min(width, len(words))))
    return h[np.concatenate(([True], h[1:] != h[:-1]))]
