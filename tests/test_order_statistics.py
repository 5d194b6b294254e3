"""Test ranking, sampling, folds, medians, binning and ROC-AUC on data spread across many partitions."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlens.errors import SchemaError
from loanlens.operators.matrix import FeatureMatrix
from loanlens.operators.quantiles import NO_FOLD, exact_medians, quantile_bins
from loanlens.operators.ranking import add_running_total
from loanlens.operators.sampling import (
    SampleSpec,
    allocate_class_quotas,
    flag_samples,
    flag_holdout_per_class,
    flag_stratified_holdout,
    shuffled_folds,
    stratified_sample,
)
from tests.compare import assert_rows_equal, collect_rows, sorted_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

LABELS_SCHEMA = "sk_id_curr bigint, target int"
APPLICANTS = [(n, int(n % 25 < 2)) for n in range(1000)] + [(1000, None), (1001, 7)]


def test_running_totals_span_partitions(frame):
    rows = [("hot" if n % 10 else "rare", n, n % 7) for n in range(2000)]
    result_df = add_running_total(
        frame(rows, "kind string, n int, weight int"), [F.desc("n")], ["kind"], "weight"
    )
    expected = []
    for kind in ("hot", "rare"):
        group_rows = [row for row in reversed(rows) if row[0] == kind]
        totals = list(itertools.accumulate(weight for *_, weight in group_rows))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(group_rows, totals)
        ]
    assert sorted_tuples(result_df) == sorted(expected)


@given(st.integers(0, 10**12), st.integers(0, 10**12), st.integers(0, 10**12))
def test_quotas_sum_to_sample_size_and_preserve_class_proportions(
    negatives, positives, size
):
    quotas = allocate_class_quotas((negatives, positives), size)
    assert (
        sum(quotas) == min(size, negatives + positives)
        and quotas[0] <= negatives
        and quotas[1] <= positives
    )
    assert abs(
        quotas[1] - Fraction(sum(quotas) * positives, negatives + positives or 1)
    ) <= Fraction(1, 2)


def test_quotas_round_by_largest_remainder_with_ties_to_class_zero():
    assert allocate_class_quotas((92, 8), 30) == (28, 2)
    assert allocate_class_quotas((5, 5), 3) == (2, 1)


def test_nested_samples_are_stratified_within_source_sample(frame):
    samples = {
        "outer": SampleSpec(319),
        "inner": SampleSpec(56, source="outer"),
        "everyone": SampleSpec(5000),
    }
    rows = collect_rows(flag_samples(frame(APPLICANTS, LABELS_SCHEMA), samples))
    assert Counter(row["target"] for row in rows if row["outer"]) == {0: 293, 1: 26}
    assert Counter((row["target"], row["outer"]) for row in rows if row["inner"]) == {
        (0, True): 51,
        (1, True): 5,
    }
    assert [row["everyone"] for row in rows] == [True] * 1000
    assert (
        400 < statistics.fmean(row["sk_id_curr"] for row in rows if row["outer"]) < 600
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: stratified_sample(df, 100, seed=seed),
        lambda df, seed: flag_stratified_holdout(df, Fraction(1, 10), seed=seed),
        lambda df, seed: flag_holdout_per_class(df, Fraction(1, 3), seed=seed),
        lambda df, seed: shuffled_folds(df, seed=seed),
    ],
)
def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(frame, draw):
    baseline = sorted_tuples(draw(frame(APPLICANTS, LABELS_SCHEMA).coalesce(1), 42))
    assert (
        sorted_tuples(draw(frame(APPLICANTS[::-1], LABELS_SCHEMA).repartition(13), 42))
        == baseline
    )
    assert sorted_tuples(draw(frame(APPLICANTS, LABELS_SCHEMA), 43)) != baseline


def test_medians_interpolate_and_are_null_for_empty_features(frame):
    df = frame([(1,), (2,), (3,), (10,), (None, math.nan)], "count int, blank double")
    matrix = FeatureMatrix.pack(df, keep=[])
    assert sorted_tuples(exact_medians(matrix)) == [
        (NO_FOLD, "blank", 0, None),
        (NO_FOLD, "count", 4, 2.5),
    ]
    scoring_matrix = FeatureMatrix.pack(
        frame([(None, 4.0), (7, None)], "count int, blank double"), keep=[]
    )
    imputed_df = scoring_matrix.impute({"count": 2.5, "blank": None}).frame
    assert sorted(row.numbers for row in imputed_df.collect()) == [
        [2.5, None],
        [7.0, None],
    ]


def test_pack_rejects_table_without_numeric_features(frame):
    with pytest.raises(SchemaError, match="no numeric input"):
        FeatureMatrix.pack(frame([], f"{LABELS_SCHEMA}, note string"), keep=[])


def test_medians_are_exact_when_chunk_distributions_differ(
    frame, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    monkeypatch.setattr("loanlens.kernels.medians._VALUES_PER_CHUNK", 8000)
    rng = random.Random(5)
    feature_names = ["smooth", "two_camps", "by_fold", "mostly_zero"]
    rows = [
        (
            n % 3 + 1,
            rng.gauss(0, 1),
            n // 30_000 * 1e6 + rng.random(),
            n % 3 + rng.random(),
            n * (n % 5 == 0),
        )
        for n in range(60_000)
    ]
    df = frame(
        rows, "fold int, " + ", ".join(f"{name} double" for name in feature_names)
    )
    expected = [
        {
            "fold": fold,
            "feature": name,
            "present_count": len(values),
            "median_value": statistics.median(values),
        }
        for fold in range(4)
        for col_index, name in enumerate(feature_names, 1)
        for values in [[row[col_index] for row in rows if row[0] != fold]]
    ]
    assert_rows_equal(
        exact_medians(FeatureMatrix.pack(df, ["fold"]).materialize(), range(4)),
        expected,
        "fold feature",
    )


def test_low_cardinality_features_get_one_bin_per_value(frame):
    rows = [(n % 2, min(n, 3), min(n, 4)) for n in range(400)]
    bins_df = quantile_bins(
        FeatureMatrix.pack(frame(rows, "target int, four int, five int"), ["target"]),
        bins=4,
    )
    assert sorted_tuples(bins_df) == [
        ("five", 1, 0, 4, 400, 200),
        ("four", 1, 0, 0, 1, 0),
        ("four", 2, 1, 1, 1, 1),
        ("four", 3, 2, 2, 1, 0),
        ("four", 4, 3, 3, 397, 199),
    ]
