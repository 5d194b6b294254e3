"""Word-level text conversion with caching, so each distinct word is converted only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa

from loanlens.llm.arrays import unpack

Converter = Callable[[list[bytes]], Iterable[bytes]]

MAX_CACHE_BYTES = 64 << 20

_ENTRY_OVERHEAD = 130
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class WordMapper:
    """Applies ``convert`` to each word of a text and concatenates the results, which are raw ``dtype`` array bytes.

    Texts are split before any space or line feed that follows a non-whitespace character, so each word includes
    its leading whitespace and no bytes are lost. No split is made if the preceding character might be non-ASCII
    whitespace, so one token can span several words. ``cut_at_punctuation`` also splits between an ASCII letter and
    any character that sorts before the digits, which greatly reduces the number of distinct words. Results are
    cached up to ``MAX_CACHE_BYTES``.
    """

    def __init__(
        self,
        convert: Converter,
        dtype: np.typing.DTypeLike,
        cut_at_punctuation: bool = False,
    ):
        self._convert = convert
        self._dtype = dtype
        self._cut_at_punctuation = cut_at_punctuation
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the converted values of all texts as one flat array, and each text's offset into it."""
        data, text_offsets = unpack(texts, np.uint8)
        word_offsets = _word_offsets(data, text_offsets, self._cut_at_punctuation)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        encoded_words = words.dictionary_encode()
        converted = self._look_up(
            encoded_words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        values, value_offsets = unpack(
            pa.array(converted, pa.large_binary()).take(encoded_words.indices),
            self._dtype,
        )
        return values, value_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        converted = list(map(self._known.get, words))
        uncached_indices = [
            index for index, value in enumerate(converted) if value is None
        ]
        uncached_words = [words[index] for index in uncached_indices]
        new_entries = dict(
            zip(uncached_words, self._convert(uncached_words), strict=True)
        )
        for index, value in zip(uncached_indices, new_entries.values()):
            converted[index] = value
        self._known |= new_entries
        self._known_bytes += _estimate_cache_bytes(new_entries)
        while self._known_bytes > MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_bytes = _estimate_cache_bytes(self._known)
        return converted


def _estimate_cache_bytes(entries: dict[bytes, bytes]) -> int:
    return (
        sum(map(len, entries))
        + sum(map(len, entries.values()))
        + _ENTRY_OVERHEAD * len(entries)
    )


def _word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, cut_at_punctuation: bool
) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    before_previous = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    may_follow_unicode_space = (previous > 0x7F) & np.logical_or.reduce(
        [before_previous == byte for byte in _WIDE_SPACE_BYTES]
    )
    is_boundary[2:-1] = (
        ((current == 0x20) | (current == 0x0A))
        & (previous > 0x20)
        & ~may_follow_unicode_space
    )
    if cut_at_punctuation:
        previous_lower = previous | 0x20
        is_boundary[2:-1] |= (
            (current < ord("0"))
            & (previous_lower >= ord("a"))
            & (previous_lower <= ord("z"))
        )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
