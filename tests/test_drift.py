"""Test the population drift report against a row-by-row reference implementation."""

from __future__ import annotations

import math
from collections import Counter

from loanlens.queries import quality
from tests.brute_force import ReferenceModel
from tests.compare import assert_rows_equal, enriched_rows


def reference_psi(train_values: list, test_values: list) -> dict:
    numeric_values = sorted(
        float(value)
        for value in train_values
        if value is not None and not isinstance(value, str)
    )
    edges = (
        [
            numeric_values[math.ceil(k * len(numeric_values) / 10) - 1]
            for k in range(1, 10)
        ]
        if numeric_values
        else []
    )

    def assign_bin(value):
        if value is None or isinstance(value, str):
            return value
        return sum(value - edge > 1e-9 * max(1, abs(edge)) for edge in edges)

    train_counts = Counter(map(assign_bin, train_values))
    test_counts = Counter(map(assign_bin, test_values))
    bins, psi = train_counts | test_counts, None
    if train_values and test_values:
        proportions = [
            (
                max(train_counts[key] / len(train_values), 1e-4),
                max(test_counts[key] / len(test_values), 1e-4),
            )
            for key in bins
        ]
        psi = sum((q - p) * math.log(q / p) for p, q in proportions)
    return {
        "bin_count": len(bins),
        "psi": psi,
        "unseen_rows": sum(test_counts[key] for key in bins if not train_counts[key]),
    }


def test_population_drift_report(spark, data_dir):
    model = ReferenceModel.stored(data_dir, "baseline")
    datasets = [
        [
            row | {"baseline_margin": model.margin(row)}
            for row in enriched_rows(data_dir, f"dataset = '{name}'")
        ]
        for name in ("train", "test")
    ]
    expected = [
        {"feature": feature}
        | reference_psi(*([row[feature] for row in rows] for rows in datasets))
        for feature in [
            *ReferenceModel.stored(data_dir, "mixed").inputs,
            "baseline_margin",
        ]
    ]
    assert_rows_equal(
        quality.population_drift_report(spark, data_dir), expected, "feature"
    )
