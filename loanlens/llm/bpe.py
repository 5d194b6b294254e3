"""Byte-level BPE without a merge loop: one left-to-right pass finds the last token of every prefix.

A token sequence is a valid BPE encoding if and only if every pair of adjacent tokens is a valid BPE encoding
(Berglund and van der Merwe, 2023). So among the tokens that end at a position, exactly one is compatible with the
last token of the preceding prefix. An Aho-Corasick automaton lists those suffix matches, a pairwise compatibility
check selects one, and the encoding is recovered by backtracking from the end. Runtime is linear in word length.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from loanlens.llm.arrays import pack, iter_text_slices, unpack
from loanlens.llm.frames import column, broadcast_with_code, select_texts
from loanlens.llm.tokenizing import TOKEN_DTYPE, is_plain_byte_level, read_vocabulary
from loanlens.llm.words import WordMapper

# Vocabulary files map these bytes to the matching Latin-1 characters, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_NO_MERGE_RANK = 1 << 62


def encode(
    docs: DataFrame,
    *,
    tokenizer_path: str | None = None,
    with_decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row into (doc_id, ids) without a shuffle, optionally adding the round-tripped ``decoded`` text.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding; a special
    token that appears literally in a text is mapped to its id. Null or empty texts produce no ids, and long
    texts are encoded in full. Duplicate rows and null document ids are preserved, an empty input returns no
    rows, and other columns are ignored.
    """
    codec = broadcast_with_code(
        docs.sparkSession, BytePairCodec(read_vocabulary(tokenizer_path))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                ids, offsets = codec.value.encode(batch["text"][rows])
                decoded = (
                    {"decoded": codec.value.decode(ids, offsets)}
                    if with_decoded
                    else {}
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "ids": pack(ids, offsets),
                        **decoded,
                    }
                )

    schema = "doc_id long, ids binary" + ", decoded string" * with_decoded
    return select_texts(docs, id_column, text_column).mapInArrow(encode_batches, schema)


def decode(
    encoded: DataFrame,
    *,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's token ids into (doc_id, text), keeping special tokens.

    Null token ids decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = broadcast_with_code(
        encoded.sparkSession, BytePairCodec(read_vocabulary(tokenizer_path))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["ids"]):
                texts = codec.value.decode(*unpack(batch["ids"][rows], TOKEN_DTYPE))
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    projected = encoded.select(
        column(id_column).cast("long"), F.coalesce(column(ids_column), F.lit(b""))
    )
    return projected.toDF("doc_id", "ids").mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class PrefixEncoder:
    """BPE encoder for strings that are already mapped to the vocabulary's alphabet."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        vocab_size = max(vocabulary.values()) + 1
        # For each token, the rank of the merge that forms it and its left and right parts; -1 for base symbols.
        self._formed = [-1] * vocab_size
        self._left = [-1] * vocab_size
        self._right = [-1] * vocab_size
        self._ranks: dict[tuple[int, int], int] = {}
        reachable = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        for rank, (first, second) in enumerate(merges):
            if (
                first not in reachable
                or second not in reachable
                or first + second in reachable
            ):
                raise ValueError(
                    f"Merge {rank} repeats a token or uses one that no earlier merge forms"
                )
            left, right = reachable[first], reachable[second]
            token = reachable[first + second] = vocabulary[first + second]
            self._formed[token], self._left[token], self._right[token] = (
                rank,
                left,
                right,
            )
            self._ranks[left, right] = rank
        self._suffixes = ahocorasick.Automaton()
        valid_tokens: set[int] = set()
        for text, token in reachable.items():
            # A token whose text does not encode back to that token can never appear in an encoding.
            left = self._left[token]
            right = self._right[token]
            if left < 0 or (
                {left, right} <= valid_tokens
                and self._stay_apart(left, right, self._formed[token])
            ):
                valid_tokens.add(token)
                self._suffixes.add_word(text, (token, len(text)))
        self._suffixes.make_automaton()

    def __call__(self, word: str) -> list[int]:
        last_token = [-1] * (len(word) + 1)
        backpointers = [0] * (len(word) + 1)
        for position, (token, length) in self._suffixes.iter(word):
            end = position + 1
            if last_token[end] < 0 and (
                end == length or self._stay_apart(last_token[end - length], token)
            ):
                last_token[end], backpointers[end] = token, end - length
        ids, end = [], len(word)
        while end:
            ids.append(last_token[end])
            end = backpointers[end]
        return ids[::-1]

    def _stay_apart(
        self, left: int, right: int, rank_limit: int = _NO_MERGE_RANK
    ) -> bool:
        """Return whether BPE forms two adjacent tokens with no merge below ``rank_limit`` crossing their boundary.

        Merges are undone in reverse order. For each pair that met at the boundary, another merge must have consumed
        one of its tokens before the pair itself could merge. Merges of equal rank are applied left to right.
        """
        token_ranks = self._formed
        pair_ranks = self._ranks
        while pair_ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = self._right[left]
            elif token_ranks[right] >= 0:
                rank_limit = token_ranks[right] + 1
                right = self._left[right]
            else:
                return True
        return False


class BytePairCodec:
    """Encodes text to token ids and decodes it back, using a byte-level BPE vocabulary file."""

    def __init__(self, tokenizer_config: dict):
        model = tokenizer_config["model"]
        if model.get("ignore_merges") or not is_plain_byte_level(tokenizer_config):
            raise ValueError("Only plain byte-level BPE vocabularies are supported")
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self._encode_word = PrefixEncoder(model["vocab"], merges)
        # Use the library's pre-tokenizer, because the letter and digit classes vary with the Unicode version.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._special = {
            token["content"]: token["id"] for token in tokenizer_config["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({longest_first or '(?!)'})")
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in model["vocab"].items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        # An extra empty entry at the end is the fallback for out-of-vocabulary ids.
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )
        self.encode = WordMapper(
            partial(map, self._encode), TOKEN_DTYPE, cut_at_punctuation=True
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, token_offsets = unpack(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1)), np.uint8
        )
        spans = pairwise(token_offsets[offsets].tolist())
        return pa.array(
            [str(data[start:end], "utf-8", "replace") for start, end in spans],
            pa.string(),
        )

    def _encode(self, text: bytes) -> bytes:
        ids: list[int] = []
        for part in self._special_pattern.split(text.decode(errors="replace")):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._encode_word(word)
        return struct.pack(f"<{len(ids)}I", *ids)
