"""Executor-side computation of word shingle sets and their MinHash signatures (Broder, 1997)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from loanlens.llm.arrays import iter_text_slices
from loanlens.llm.words import WordMapper

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hash shingles in small batches so that the intermediate products fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 128


def _hash_words(texts: list[bytes]) -> list[bytes]:
    return [
        b"".join(map(xxhash.xxh3_64_digest, text.lower().split())) for text in texts
    ]


class Shingler:
    """Hash shingles of ``width`` words to 64 bits. Text is split on ASCII whitespace, and only A-Z is lowercased.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """

    def __init__(self, width: int):
        self._width = width
        self._words = WordMapper(_hash_words, "<u8")

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        for rows in iter_text_slices(texts):
            word_hashes, offsets = self._words(texts[rows])
            shingle_hashes = _rolling_hash(word_hashes, self._width)
            for start, end in pairwise(offsets.tolist()):
                if end - start < self._width:
                    yield _rolling_hash(word_hashes[start:end], max(end - start, 1))
                else:
                    sorted_hashes = np.sort(
                        shingle_hashes[start : end - self._width + 1]
                    )
                    yield sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]


def _rolling_hash(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-dependent hash of each sliding window of ``width`` word hashes."""
    window_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        window_hashes += word_hashes[shift : shift + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 29
    return window_hashes


class MinHasher:
    """Compute MinHash signatures using ``count`` multiply-add-shift hash functions.

    This hash family is strongly universal on 32-bit keys (Dietzfelbinger, 1996).
    """

    def __init__(self, count: int, seed: int):
        self._factors, self._addends = np.random.default_rng(seed).integers(
            1 << 64, size=(2, count), dtype=np.uint64
        )

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum value of each hash function over the shingle set."""
        min_hashes = np.full(len(self._factors), np.iinfo(np.uint64).max, np.uint64)
        keys = shingles >> 32
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashes = keys[start : start + _SHINGLE_BATCH_SIZE, None] * self._factors
            hashes += self._addends
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (min_hashes >> 32).astype(np.uint32)
