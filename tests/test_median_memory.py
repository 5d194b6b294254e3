"""Test per-task memory usage when computing median bounds on synthetic data."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from loanlens.kernels.medians import compute_median_bounds

ROWS, INPUTS = 10_000, 256


def test_large_partition_buffers_only_a_few_batches():
    values = np.random.default_rng(0).random(ROWS * INPUTS)
    numbers = pa.ListArray.from_arrays(
        np.arange(ROWS + 1) * INPUTS, pa.array(values, mask=values < 0.2)
    )
    batch = pa.record_batch({"fold": np.full(ROWS, -1), "numbers": numbers})
    slots = set()
    peak_arrow_bytes = 0
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for bounds in compute_median_bounds([0], iter([batch] * 11)):
            slots.update(bounds["slot"].to_pylist())
            peak_arrow_bytes = max(
                peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
            )
        _, peak_numpy_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert slots == set(range(INPUTS))
    assert peak_numpy_bytes + peak_arrow_bytes < 5 * values.nbytes
