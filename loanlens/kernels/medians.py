"""Kernels for the two-pass exact median; see ``loanlens.operators.quantiles``.

Both passes take batches of ``(fold, numbers)`` and, for each given fold, process the rows *outside* that fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, product

import numpy as np
import pyarrow as pa

MEDIAN_BOUNDS_SCHEMA = "fold long, slot long, low double, high double"
CLAMPED_SCHEMA = "fold long, slot long, value double, copies long"

_VALUES_PER_CHUNK = 1 << 22
_SLOTS_PER_SORT = 16

# The fold id of each row in a batch, and the batch's numeric feature matrix.
FoldArrays = tuple[np.ndarray, np.ndarray]


def compute_median_bounds(
    folds: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the lower and upper median of every feature in each large chunk of rows."""
    return chain.from_iterable(
        map(
            partial(_chunk_median_bounds, folds),
            _coalesce_batches(map(_batch_to_numpy, batches)),
        )
    )


def clamp_to_brackets(
    brackets: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the values strictly inside each feature's ``(low, high)`` bounds, and counts of those clamped to each."""
    for fold_ids, matrix in map(_batch_to_numpy, batches):
        for fold, (low, high) in brackets.items():
            values = matrix[fold_ids != fold]
            all_slots = np.arange(len(low))
            above_low = values > low
            rows, slots = np.nonzero(above_low & (values < high))
            for slot, value, counts in (
                (all_slots, low, np.count_nonzero(values <= low, axis=0)),
                (slots, values[rows, slots], np.ones_like(slots)),
                (
                    all_slots,
                    high,
                    np.count_nonzero(above_low & (values >= high), axis=0),
                ),
            ):
                columns = {
                    "fold": np.full(len(slot), fold),
                    "slot": slot,
                    "value": value,
                    "copies": counts,
                }
                yield pa.record_batch(columns).filter(counts > 0)


def _chunk_median_bounds(
    folds: Sequence[int], chunk: Sequence[FoldArrays]
) -> Iterator[pa.RecordBatch]:
    """Compute one chunk's median bounds, sorting a few features at a time to avoid copying the whole chunk."""
    for fold, start in product(folds, range(0, chunk[0][1].shape[1], _SLOTS_PER_SORT)):
        slot_slice = slice(start, start + _SLOTS_PER_SORT)
        sorted_values = np.concatenate(
            [matrix[fold_ids != fold, slot_slice] for fold_ids, matrix in chunk]
        ).T.copy()
        sorted_values.sort()
        valid_counts = np.count_nonzero(~np.isnan(sorted_values), axis=1)
        slots = np.flatnonzero(valid_counts)
        low = sorted_values[slots, (valid_counts[slots] - 1) // 2]
        high = sorted_values[slots, valid_counts[slots] // 2]
        yield pa.record_batch(
            {
                "fold": np.full(len(slots), fold),
                "slot": start + slots,
                "low": low,
                "high": high,
            }
        )


def _coalesce_batches(batches: Iterator[FoldArrays]) -> Iterator[list[FoldArrays]]:
    """Group batches into chunks of bounded size.

    A remainder of less than half a chunk is merged into the previous chunk to avoid small chunks.
    """
    pending_chunk = []
    current_chunk = []
    value_count = 0
    for fold_ids, matrix in batches:
        current_chunk.append((fold_ids, matrix))
        value_count += matrix.size
        if pending_chunk and 2 * value_count >= _VALUES_PER_CHUNK:
            yield pending_chunk
            pending_chunk = []
        if value_count >= _VALUES_PER_CHUNK:
            pending_chunk = current_chunk
            current_chunk = []
            value_count = 0
    if pending_chunk or current_chunk:
        yield pending_chunk + current_chunk


def _batch_to_numpy(batch: pa.RecordBatch) -> FoldArrays:
    return batch["fold"].to_numpy(), batch["numbers"].flatten().to_numpy(
        zero_copy_only=False
    ).reshape(len(batch), -1)
