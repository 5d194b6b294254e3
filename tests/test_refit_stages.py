"""Later feature elimination stages start speculatively but follow the previous stage's ranking. Uses synthetic data."""

from __future__ import annotations

import threading

import pytest

from loanlens.kernels.trees import Leaf, Split
from loanlens.models.ensemble import TreeEnsemble
from loanlens.plans.studies import run_feature_elimination


@pytest.fixture
def shrink(spark, monkeypatch):
    """Return a function that runs feature elimination and lists each stage's features in rank order.

    Its ``rank_features`` argument determines how the stubbed model ranks a given set of features.
    """
    columns = (f"double(id % 2) AS {name}" for name in "abcd")
    df = spark.range(60).selectExpr(
        "id AS sk_id_curr", "int(id % 2) AS target", *columns
    )

    def run(rank_features) -> list[str]:
        def fake_fit(training, inputs, preset, held_out):
            weights = enumerate(
                reversed(rank_features("".join(entry.feature for entry in inputs))), 1
            )
            trees = (
                Split(name, Leaf(-weight, 1), Leaf(weight, 1), threshold=0.5, cover=2)
                for weight, name in weights
            )
            return TreeEnsemble(preset.name, 0.0, inputs, tuple(trees))

        monkeypatch.setattr("loanlens.plans.studies.fit", fake_fit)
        rows = run_feature_elimination(df, [3, 2, 1]).orderBy("impact_rank").collect()
        return [
            "".join(row.feature for row in rows if row.feature_count == size)
            for size in (4, 3, 2, 1)
        ]

    return run


def test_small_stages_fit_once_and_concurrently_when_ranking_is_stable(
    shrink, monkeypatch
):
    monkeypatch.setattr("loanlens.plans.studies.FEW_INPUTS", 2)
    fit_calls = []
    small_stage_barrier = threading.Barrier(2, timeout=30)

    def stable_ranking(features: str) -> str:
        fit_calls.append(features)
        if len(features) <= 2:
            small_stage_barrier.wait()
        return features

    assert (
        shrink(stable_ranking)
        == sorted(fit_calls, reverse=True)
        == ["abcd", "abc", "ab", "a"]
    )


def test_speculative_fit_is_discarded_when_previous_stage_selects_other_features(
    shrink,
):
    ranking_overrides = {"abc": "cba"}
    assert shrink(lambda features: ranking_overrides.get(features, features)) == [
        "abcd",
        "cba",
        "bc",
        "b",
    ]
