"""Modelling experiments that fit several models on an enriched training table."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from fractions import Fraction
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame

from loanlens.functions import sql
from loanlens.models.attribution import attribute, feature_impact
from loanlens.models.boosting import Trial, fit
from loanlens.models.presets import BASELINE, Preset
from loanlens.models.training_set import TrainingSet
from loanlens.models.validation import (
    FoldScores,
    cross_validate,
    fit_trials,
    fold_scores,
    score_out_of_fold,
)
from loanlens.operators.sampling import (
    NUM_FOLDS,
    flag_holdout_per_class,
    flag_stratified_holdout,
    shuffled_folds,
)
from loanlens.session import map_concurrently, run_concurrently
from loanlens.sources.reports import create_report_frame
from loanlens.sources.scratch import materialize
from loanlens.tables import APPLICANT_ID, LABEL

ALL_FOLDS = tuple(range(1, NUM_FOLDS + 1))
FOLD_AUC_SCHEMA = ", ".join(f"fold_{fold}_auc double" for fold in ALL_FOLDS)

# A holdout split is represented as two folds.
HELD_OUT, FITTED = 1, 2
TEST_FRACTION = Fraction(1, 3)
VALIDATION_FRACTION = Fraction(1, 10)

# With this few features, a fit mostly waits on many small Spark jobs, leaving cores free for a concurrent fit.
FEW_INPUTS = 32


def holdout_split(labels: DataFrame) -> DataFrame:
    """Assign a third of each class to the test fold ``HELD_OUT`` and the rest to ``FITTED``."""
    return _assign_holdout_folds(flag_holdout_per_class(labels, TEST_FRACTION))


def validation_split(labels: DataFrame) -> DataFrame:
    """Assign a stratified 10% sample to the validation fold ``HELD_OUT`` and the rest to ``FITTED``."""
    return _assign_holdout_folds(flag_stratified_holdout(labels, VALIDATION_FRACTION))


def fold_auc_columns(aucs: Sequence[float | None]) -> dict[str, Any]:
    """Map the field names of ``FOLD_AUC_SCHEMA`` to the per-fold AUCs."""
    return {f"fold_{fold}_auc": auc for fold, auc in zip(ALL_FOLDS, aucs)}


def score_unseen(table: DataFrame, preset: Preset = BASELINE) -> DataFrame:
    """Return out-of-fold predictions as (applicant, label, fold, probability, fold_auc)."""
    training_set = TrainingSet.from_table(table, shuffled_folds, fits=NUM_FOLDS)
    trials = [
        Trial(inputs, preset, fold)
        for fold, inputs in training_set.median_inputs(ALL_FOLDS).items()
    ]
    scored_df = materialize(
        score_out_of_fold(training_set, fit_trials(training_set, trials))
    )
    aucs_expr = sql.array(
        map(
            sql.double,
            fold_scores(scored_df, [preset.name], ALL_FOLDS)[preset.name].aucs,
        ),
        "double",
    )
    return scored_df.selectExpr(
        APPLICANT_ID,
        LABEL,
        "fold",
        "probability",
        f"element_at({aucs_expr}, fold) AS fold_auc",
    )


def compare_feature_sets(
    table: DataFrame,
    feature_sets: Mapping[str, Collection[str]],
    preset: Preset = BASELINE,
) -> DataFrame:
    """Cross-validate one preset on each named set of numeric features, using the same folds."""
    training_set = TrainingSet.from_table(table, shuffled_folds, fits=NUM_FOLDS)
    trials = [
        Trial(
            tuple(entry for entry in inputs if entry.feature in features),
            replace(preset, name=name),
            fold,
        )
        for fold, inputs in training_set.median_inputs(ALL_FOLDS).items()
        for name, features in feature_sets.items()
    ]

    def build_report_row(name: str, scores: FoldScores) -> dict[str, Any]:
        metadata = {
            "feature_set": name,
            "feature_count": len(feature_sets[name]),
            "rows_used": training_set.row_count,
        }
        return (
            metadata
            | fold_auc_columns(scores.aucs)
            | {"cv_auc_mean": scores.mean, "cv_auc_std": scores.std}
        )

    return create_report_frame(
        table.sparkSession,
        (
            build_report_row(name, scores)
            for name, scores in cross_validate(training_set, trials).items()
        ),
        f"feature_set string, feature_count int, rows_used bigint, {FOLD_AUC_SCHEMA}, "
        "cv_auc_mean double, cv_auc_std double",
    )


def run_feature_elimination(
    table: DataFrame, sizes: Sequence[int], preset: Preset = BASELINE
) -> DataFrame:
    """Fit on all numeric features, then refit on the previous stage's top N features for each N in ``sizes``.

    Returns (feature_count, impact_rank, feature, mean_abs_shap, holdout_auc). Feature importance is computed on
    the training rows only, so the holdout third remains an unbiased test set for every stage.

    When a stage has at most ``FEW_INPUTS`` features, the next stage runs speculatively alongside it, using the
    latest ranking. That result is reused only if the current stage selects the same features; otherwise it is rerun.
    """
    spark = table.sparkSession
    training_set = TrainingSet.from_table(table, holdout_split)
    all_inputs = training_set.median_inputs([HELD_OUT])[HELD_OUT]

    def run_stage(features: Collection[str]) -> list[dict[str, Any]]:
        model = fit(
            training_set,
            tuple(entry for entry in all_inputs if entry.feature in features),
            preset,
            HELD_OUT,
        )
        attributions = attribute(training_set.outside(HELD_OUT), model)
        impact_rows, scores = run_concurrently(
            spark,
            lambda: feature_impact(attributions, model).collect(),
            lambda: fold_scores(
                score_out_of_fold(training_set, {HELD_OUT: [model]}),
                [model.name],
                [HELD_OUT],
            ),
        )
        stage_metrics = {
            "feature_count": len(features),
            "holdout_auc": scores[model.name].mean,
        }
        return [
            row.asDict() | stage_metrics
            for row in sorted(impact_rows, key=lambda row: row.impact_rank)
        ]

    stages = [run_stage(training_set.matrix.numeric)]
    stage_cache: dict[frozenset[str], list[dict[str, Any]]] = {}
    for size, next_size in zip_longest(sizes, sizes[1:]):
        selected = [row["feature"] for row in stages[-1][:size]]
        if frozenset(selected) not in stage_cache:
            speculative_sets = (
                [selected[:next_size]]
                if next_size and next_size < len(selected) <= FEW_INPUTS
                else []
            )
            feature_sets = list(map(frozenset, [selected, *speculative_sets]))
            stage_cache = dict(
                zip(feature_sets, map_concurrently(spark, run_stage, feature_sets))
            )
        stages.append(stage_cache[frozenset(selected)])
    schema = "feature_count int, impact_rank int, feature string, mean_abs_shap double, holdout_auc double"
    return create_report_frame(
        spark, (row for stage in stages for row in stage), schema
    )


def _assign_holdout_folds(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.selectExpr("*", f"if(held_out, {HELD_OUT}, {FITTED}) AS fold")
