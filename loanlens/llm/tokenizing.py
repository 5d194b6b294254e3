"""Encode text with a Hugging Face ``tokenizers`` vocabulary file, for sequence packing and token files."""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loanlens.errors import MissingInputError
from loanlens.llm.arrays import lengths_to_offsets, iter_text_slices
from loanlens.llm.words import WordMapper

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Binary columns of token ids hold little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 512
_WORDS_PER_RUN = 32
_WORD_BOUNDARY = re.compile(r"\s|[A-Za-z][\x00-/]")

# Latin and Cyrillic letters with an optional leading space. These are letters in every Unicode version, so the
# pre-tokenizer never splits them.
_UNSPLIT_WORD = re.compile(r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u017f\u0410-\u044f]+")

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
# This byte never occurs in valid UTF-8, so a vocabulary trained on text has no merges that contain it.
_SEPARATOR_BYTE = 0xFF


def read_vocabulary(path: str | None = None) -> dict:
    """Load a tokenizer config, by default from ``TOKENIZER_DIR``. The file is only read on the driver."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError(
                f"Name a tokenizer file, or a TOKENIZER_DIR that holds {DEFAULT_VOCABULARY}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return json.loads(Path(path).read_text(encoding="utf-8"))


def is_plain_byte_level(config: dict) -> bool:
    """Check for unnormalised byte-level BPE with the default pre-tokenizer, which can be encoded word by word."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _WORD_BOUNDARY.search(token["content"])
            for token in config["added_tokens"]
        )
    )


def _can_encode_in_runs(config: dict) -> bool:
    """Check that BPE merges alone determine an unsplit word's ids and that no merge crosses ``_SEPARATOR_BYTE``."""
    model = config["model"]
    return not (
        model.get("ignore_merges")
        or any(token["content"].isalpha() for token in config["added_tokens"])
        or any(
            _BYTE_TO_UNICODE[_SEPARATOR_BYTE] in token
            for token in model["vocab"]
            if len(token) > 1
        )
    )


class DocumentTokenizer:
    """Encode whole texts without special tokens, truncation or padding, appending ``end_id`` to each.

    Plain byte-level tokenizers encode each distinct word only once, which produces the same ids much faster.
    """

    def __init__(self, config: dict, end_id: int):
        self._tokenizer = Tokenizer.from_str(
            json.dumps(config | {"truncation": None, "padding": None})
        )
        self._by_word = None
        if is_plain_byte_level(config):
            encode_fn = (
                self._encode_words
                if _can_encode_in_runs(config)
                else self._split_and_merge
            )
            self._by_word = WordMapper(encode_fn, TOKEN_DTYPE, cut_at_punctuation=True)
        self._end_id = end_id
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(end_id, *vocabulary.values())
        self._spelled_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._spelled_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            self._spelled_bytes[token["id"]] = len(token["content"].encode())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts, returning a flat array of token ids and the per-text offsets."""
        encoded_slices = [
            (self._by_word or self._by_text)(texts[rows])
            for rows in iter_text_slices(texts)
        ]
        ids = np.concatenate(
            [
                np.insert(ids, offsets[1:], self._end_id)
                for ids, offsets in encoded_slices
            ]
        )
        return ids, lengths_to_offsets(
            np.concatenate([np.diff(offsets) + 1 for _, offsets in encoded_slices])
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        ids = [_encode(self._tokenizer, [text]) for text in decoded]
        return np.concatenate(ids), lengths_to_offsets(np.array(list(map(len, ids))))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words, skipping the pre-tokenizer where possible. Most need only BPE merges, which is twice as fast."""
        unsplit_mask = [
            bool(_UNSPLIT_WORD.fullmatch(word.decode("utf-8", "replace")))
            for word in words
        ]
        unsplit_ids = self._merge(compress(words, unsplit_mask))
        split_ids = self._split_and_merge(
            word for word, is_unsplit in zip(words, unsplit_mask) if not is_unsplit
        )
        return [
            next(unsplit_ids if is_unsplit else split_ids)
            for is_unsplit in unsplit_mask
        ]

    def _merge(self, words: Iterable[bytes]) -> Iterator[bytes]:
        """Apply BPE merges only, passing each run of separator-terminated words to the model as a single input."""
        bpe_tokenizer = Tokenizer(self._tokenizer.model)
        separator = bytes([_SEPARATOR_BYTE])
        separator_id = bpe_tokenizer.token_to_id(_BYTE_TO_UNICODE[_SEPARATOR_BYTE])
        for batch in batched(words, _WORDS_PER_CALL):
            runs = (
                separator.join(run) + separator
                for run in batched(batch, _WORDS_PER_RUN)
            )
            ids = _encode(
                bpe_tokenizer,
                [
                    codecs.charmap_decode(run, "strict", _BYTE_TO_UNICODE)[0]
                    for run in runs
                ],
            )
            word_ends, id_bytes = (
                np.flatnonzero(ids == separator_id) - np.arange(len(batch)),
                ids[ids != separator_id].tobytes(),
            )
            yield from [
                id_bytes[start:end]
                for start, end in pairwise(
                    [0, *(word_ends * TOKEN_DTYPE.itemsize).tolist()]
                )
            ]

    def _split_and_merge(self, words: Iterable[bytes]) -> Iterator[bytes]:
        for batch in batched(
            (word.decode(errors="replace") for word in words), _WORDS_PER_CALL
        ):
            ids = _encode(self._tokenizer, list(batch))
            word_offsets = lengths_to_offsets(
                np.array([len(word.encode()) for word in batch])
            )
            token_offsets, id_bytes = (
                np.searchsorted(
                    lengths_to_offsets(self._spelled_bytes[ids]), word_offsets
                ),
                ids.tobytes(),
            )
            yield from [
                id_bytes[start:end]
                for start, end in pairwise(
                    (token_offsets * TOKEN_DTYPE.itemsize).tolist()
                )
            ]


def _encode(tokenizer: Tokenizer, segments: list[str]) -> np.ndarray:
    """Encode each segment independently and return the concatenated token ids."""
    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    [encoding] = tokenizer.encode_batch_fast(
        [segments], is_pretokenized=True, add_special_tokens=False
    )
    return np.array(encoding.ids, TOKEN_DTYPE)
