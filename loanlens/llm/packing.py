"""Pack documents into training sequences using first-fit decreasing bin packing (Johnson, 1974).

A single shuffle hash-partitions documents into groups of a fixed expected size. Each group is tokenised and
packed independently, so the work per task does not depend on corpus size and any task can be safely retried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrays import lengths_to_offsets, pack
from loanlens.llm.frames import SEED, broadcast_with_code, select_texts
from loanlens.llm.tokenizing import TOKEN_DTYPE, DocumentTokenizer, read_vocabulary

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)

# Minimum size counted per document when sizing groups, which also bounds the number of documents per group.
_MIN_DOCUMENT_BYTES = 512
_GROUP_SHIFT = 32


class DocumentSpan(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the document at index ``row`` of a group."""

    row: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 1024,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    pad_id: int = 0,
    pad_powers_of_two: bool = True,
    max_padding: float = 0.01,
    group_bytes: int = 4 << 20,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise and pack documents, returning one ``SEQUENCE_SCHEMA`` row per sequence.

    Every document token belongs to exactly one entry of ``pieces``. ``ids`` holds ``n_tokens`` contiguous token
    ids, right-padded with ``pad_id`` to ``sequence_length``. If ``pad_powers_of_two`` is false, sequences whose
    ``n_tokens`` is a power of two are not padded. A document is split only if it exceeds ``sequence_length`` or
    its group's padding ratio is still above ``max_padding``. Sequence ids are unique but not consecutive.

    Null or empty text encodes to just ``end_id``, and long text spans multiple sequences. All rows are packed,
    including duplicates and rows with a null id. Pieces of equal length are placed in document id order.
    Empty input produces no sequences. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    texts = select_texts(docs, id_column, text_column)
    corpus_bytes = texts.agg(
        F.sum(F.greatest(F.octet_length("text"), F.lit(_MIN_DOCUMENT_BYTES)))
    ).first()[0]
    num_groups = math.ceil((corpus_bytes or 1) / group_bytes)
    tokenizer_bc = broadcast_with_code(
        docs.sparkSession, DocumentTokenizer(read_vocabulary(tokenizer_path), end_id)
    )

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # A group fits in one batch unless it is skewed by duplicate rows, in which case each batch is packed separately.
        next_id = key[0].as_py() << _GROUP_SHIFT
        for batch in batches:
            batch = batch.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            ids, offsets = tokenizer_bc.value(batch["text"])
            bins = first_fit_decreasing(
                split_into_spans(np.diff(offsets).tolist(), sequence_length),
                sequence_length,
            )
            bins = fill_gaps(bins, sequence_length, max_padding)
            n_tokens = np.array([_bin_token_count(pieces) for pieces in bins])
            padded_lengths = np.where(
                pad_powers_of_two | (n_tokens & (n_tokens - 1) != 0),
                sequence_length,
                n_tokens,
            )
            columns = _build_sequence_columns(
                bins, padded_lengths, batch["doc_id"], ids, offsets, pad_id
            )
            yield pa.record_batch(
                {
                    "sequence_id": next_id + np.arange(len(bins)),
                    "n_tokens": n_tokens,
                    **columns,
                }
            )
            next_id += len(bins)

    grouped = texts.withColumn(
        "group",
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(num_groups)).cast(
            "int"
        ),
    )
    # Partition directly by group id: hash partitioning would give some tasks several times more groups than others.
    num_partitions = min(
        num_groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        grouped.repartitionById(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(pack_group, SEQUENCE_SCHEMA)
    )


class CapacityTree:
    """Tournament tree over remaining bin capacities, where each internal node stores the maximum of its subtree."""

    def __init__(self, bins: int, capacity: int):
        self._first_leaf = 1 << max(bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> int:
        """Allocate ``length`` in the first bin with enough capacity and return the bin index, in O(log n) time."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        bin_index = node - self._first_leaf
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_index


def split_into_spans(lengths: list[int], capacity: int) -> list[DocumentSpan]:
    """Split each document into spans of ``capacity`` tokens, followed by any remainder."""
    return [
        DocumentSpan(row, start, min(capacity, length - start))
        for row, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]


def first_fit_decreasing(
    pieces: list[DocumentSpan], capacity: int
) -> list[list[DocumentSpan]]:
    """Assign each piece, longest first, to the first bin with enough remaining capacity."""
    tree = CapacityTree(len(pieces), capacity)
    bins: dict[int, list[DocumentSpan]] = {}
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        bins.setdefault(tree.place(piece.length), []).append(piece)
    return list(bins.values())


def fill_gaps(
    bins: list[list[DocumentSpan]], capacity: int, max_padding: float
) -> list[list[DocumentSpan]]:
    """Redistribute the least-filled bins into the largest gaps, removing only as many as ``max_padding`` requires.

    Pieces may be split, because whole pieces cannot always avoid padding, e.g. when every document is just over
    half the sequence length.
    """
    total_tokens = sum(map(_bin_token_count, bins))
    num_bins = len(bins)
    while (num_bins - 1) * capacity >= total_tokens and 1 - total_tokens / (
        num_bins * capacity
    ) > max_padding:
        num_bins -= 1
    sorted_bins = sorted(bins, key=_bin_token_count, reverse=True)
    retained_bins = sorted_bins[:num_bins]
    unassigned = [piece for pieces in sorted_bins[num_bins:] for piece in pieces]
    for pieces in reversed(retained_bins):
        while unassigned and (remaining := capacity - _bin_token_count(pieces)):
            row, start, length = unassigned.pop()
            pieces.append(DocumentSpan(row, start, min(length, remaining)))
            if length > remaining:
                unassigned.append(
                    DocumentSpan(row, start + remaining, length - remaining)
                )
    return retained_bins


def _bin_token_count(pieces: list[DocumentSpan]) -> int:
    return sum(piece.length for piece in pieces)


def _build_sequence_columns(
    bins: list[list[DocumentSpan]],
    padded_lengths: np.ndarray,
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    pad_id: int,
) -> dict[str, pa.Array]:
    sequence_offsets = lengths_to_offsets(padded_lengths)
    sequences = np.full(sequence_offsets[-1], pad_id, TOKEN_DTYPE)
    placements = []
    for sequence_start, pieces in zip(sequence_offsets.tolist(), bins):
        offset = 0
        for row, start, length in pieces:
            sequences[sequence_start + offset :][:length] = ids[offsets[row] + start :][
                :length
            ]
            placements.append((row, start, length, offset))
            offset += length
    rows, starts, lengths, offsets_in_sequence = map(np.array, zip(*placements))
    fields = [
        doc_ids.take(rows),
        starts,
        lengths,
        np.diff(offsets)[rows],
        offsets_in_sequence,
    ]
    piece_structs = pa.StructArray.from_arrays(
        fields, ["doc_id", "start", "length", "doc_tokens", "offset"]
    )
    piece_offsets = lengths_to_offsets(
        np.array([len(pieces) for pieces in bins])
    ).astype(np.int32)
    return {
        "ids": pack(sequences, sequence_offsets),
        "pieces": pa.ListArray.from_arrays(piece_offsets, piece_structs),
    }
