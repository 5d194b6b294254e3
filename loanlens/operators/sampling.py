"""Exact-size stratified samples, holdout splits and cross-validation folds.

All operations use only rows with label 0 or 1, require a unique key, and are deterministic regardless of
row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanlens.functions import sql
from loanlens.operators.ranking import add_running_total, add_random_position
from loanlens.tables import APPLICANT_ID, LABEL, SEED

NUM_FOLDS = 3

ClassCounts = tuple[int, int]


class SampleSpec(NamedTuple):
    """A sample of ``size`` rows, drawn from the sample named ``source``, or from all rows by default."""

    size: int
    source: str | None = None


def count_classes(rows: DataFrame, label: str = LABEL) -> ClassCounts:
    """Return the row counts for label 0 and label 1."""
    label = sql.identifier(label)
    return tuple(
        rows.selectExpr(f"count_if({label} = 0)", f"count_if({label} = 1)").first()
    )


def allocate_class_quotas(class_counts: ClassCounts, size: int) -> ClassCounts:
    """Allocate ``size`` rows proportionally between the classes by largest remainder. Ties go to class 0."""
    total = sum(class_counts)
    if total <= size:
        return class_counts
    positives, remainder = divmod(size * class_counts[1], total)
    positives += 2 * remainder > total
    return size - positives, positives


def flag_samples(
    rows: DataFrame,
    samples: Mapping[str, SampleSpec],
    key: str = APPLICANT_ID,
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Add one boolean membership column per sample. A source must be listed before the samples drawn from it.

    Each sample is a prefix of the same random ordering within each class, so only one ranking is needed.
    """
    quotas = {None: count_classes(rows, label)}
    for name, spec in samples.items():
        quotas[name] = allocate_class_quotas(quotas[spec.source], spec.size)
    flag_exprs = {name: _quota_predicate(quotas[name], label) for name in samples}
    return _replace_position_columns(
        _add_random_position_by_class(rows, key, label, seed, "sample"), flag_exprs
    )


def stratified_sample(
    rows: DataFrame,
    size: int,
    key: str = APPLICANT_ID,
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Return a stratified sample of exactly ``size`` rows, or all labelled rows if there are fewer."""
    return (
        flag_samples(rows, {"_sampled": SampleSpec(size)}, key, label, seed)
        .where("_sampled")
        .drop("_sampled")
    )


def flag_stratified_holdout(
    rows: DataFrame,
    fraction: Fraction,
    key: str = APPLICANT_ID,
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``held_out`` flag that is true for ``fraction`` of all labelled rows, rounded up."""
    class_counts = count_classes(rows, label)
    quotas = allocate_class_quotas(
        class_counts, math.ceil(sum(class_counts) * fraction)
    )
    return _replace_position_columns(
        _add_random_position_by_class(rows, key, label, seed, "holdout"),
        {"held_out": _quota_predicate(quotas, label)},
    )


def flag_holdout_per_class(
    rows: DataFrame,
    fraction: Fraction,
    key: str = APPLICANT_ID,
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``held_out`` flag that is true for ``fraction`` of each class, rounded down."""
    holdout_expr = (
        f"position * {fraction.denominator} <= group_total * {fraction.numerator}"
    )
    return _replace_position_columns(
        _add_random_position_by_class(rows, key, label, seed, "holdout"),
        {"held_out": holdout_expr},
    )


def shuffled_folds(
    rows: DataFrame,
    folds: int = NUM_FOLDS,
    key: str = APPLICANT_ID,
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Add a random, 1-based ``fold`` column. Fold sizes differ by at most one, both per class and overall.

    Folds are assigned round-robin, ascending for class 0 and descending for class 1, so a fold gets a
    remainder row from both classes only when every fold already has one.
    """
    offset_expr = f"int((position - 1) % {folds})"
    fold_expr = (
        f"if({sql.identifier(label)} = 0, 1 + {offset_expr}, {folds} - {offset_expr})"
    )
    return _replace_position_columns(
        _add_random_position_by_class(rows, key, label, seed, "folds"),
        {"fold": fold_expr},
    )


def dealt_folds(
    rows: DataFrame, folds: int = NUM_FOLDS, key: str = APPLICANT_ID, label: str = LABEL
) -> DataFrame:
    """Add a 1-based ``fold`` column, assigned round-robin per class in ascending key order for reproducibility."""
    ranked_df = add_running_total(_filter_labelled(rows, label), [key], within=[label])
    return _replace_position_columns(
        ranked_df, {"fold": f"int((position - 1) % {folds}) + 1"}
    )


def _filter_labelled(rows: DataFrame, label: str) -> DataFrame:
    return rows.where(f"{sql.identifier(label)} IN (0, 1)")


def _add_random_position_by_class(
    rows: DataFrame, key: str, label: str, seed: int, salt: str
) -> DataFrame:
    return add_random_position(_filter_labelled(rows, label), key, [label], seed, salt)


def _quota_predicate(quotas: ClassCounts, label: str) -> str:
    return f"position <= if({sql.identifier(label)} = 0, {quotas[0]}L, {quotas[1]}L)"


def _replace_position_columns(
    ranked_df: DataFrame, column_exprs: Mapping[str, str]
) -> DataFrame:
    return ranked_df.selectExpr(
        "* EXCEPT (position, group_total)", *sql.alias_expressions(column_exprs)
    )
