"""Labelled data, partitioned and checkpointed for model training."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.errors import SchemaError
from loanlens.kernels.trees import CATEGORY, NUMERIC, ModelInput
from loanlens.models.encoding import VectorEncoding
from loanlens.models.presets import Preset
from loanlens.operators.columns import require_columns
from loanlens.operators.joins import force_sort_merge_join
from loanlens.operators.matrix import FeatureMatrix
from loanlens.operators.quantiles import NO_FOLD, exact_medians
from loanlens.session import wide_steps_unfused
from loanlens.sources.scratch import materialize
from loanlens.tables import APPLICANT_ID, IS_LABELLED, LABEL

MIN_PARTITIONS = 2
MIN_VALUES_PER_PARTITION = 1 << 21
# Spark ML caches four bytes per value, so this limits a cached block to 1 GiB.
MAX_VALUES_PER_PARTITION = 1 << 28

# Independent of the core count: Spark ML samples bin edges per partition, and a model must not depend on the cluster.
FIT_TASKS_CONF_KEY = "spark.loanlens.fitTasks"
DEFAULT_FIT_TASKS = 12

Inputs = tuple[ModelInput, ...]
EncodedData = tuple[VectorEncoding, DataFrame]


def compute_partition_count(
    value_count: int, task_count: int = DEFAULT_FIT_TASKS, fits: int = 1
) -> int:
    """Return the number of partitions for ``value_count`` input values shared by ``fits`` models.

    Every partition shuffles a full histogram per tree node, regardless of its row count. So once there are
    ``task_count`` partitions, their size grows instead of their number. When they reach the maximum size,
    a whole wave of tasks is added.
    """
    max_useful = math.ceil(
        value_count / min(fits * MIN_VALUES_PER_PARTITION, MAX_VALUES_PER_PARTITION)
    )
    wave_count = math.ceil(value_count / (task_count * MAX_VALUES_PER_PARTITION))
    return max(MIN_PARTITIONS, min(max_useful, wave_count * task_count))


@dataclass(frozen=True)
class TrainingSet:
    """Applicant ID, label, ``fold`` and packed inputs, checkpointed in partitions of bounded size.

    Rows are hash-partitioned by applicant ID and sorted within partitions, so the fitted model does not
    depend on how the input was ordered or partitioned. All folds and models share this checkpoint.
    """

    matrix: FeatureMatrix
    rows_by_fold_and_label: Mapping[tuple[int, int], int]
    _encoded: dict[tuple, EncodedData] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _locks: dict[tuple, threading.Lock] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def from_table(
        cls,
        df: DataFrame,
        assign_folds: Callable[[DataFrame], DataFrame] | None = None,
        with_categories: bool = False,
        fits: int = 1,
    ) -> TrainingSet:
        """Build a training set from the rows with label 0 or 1.

        ``assign_folds`` adds a ``fold`` column. It receives only IDs and labels, so that ranking does not
        shuffle the features. Without it, all rows are assigned to fold 1. ``fits`` is the number of models
        trained concurrently; the more there are, the fewer tasks each needs.
        """
        require_columns(df, [APPLICANT_ID, LABEL], "The training table")
        labelled_df = df.where(IS_LABELLED)
        matrix = FeatureMatrix.pack(labelled_df, [APPLICANT_ID, LABEL], with_categories)
        row_count = labelled_df.count()
        if not row_count:
            raise SchemaError("The training table has no row with label 0 or 1")
        value_count = row_count * (len(matrix.numeric) + len(matrix.categorical))
        task_count = int(
            df.sparkSession.conf.get(FIT_TASKS_CONF_KEY, str(DEFAULT_FIT_TASKS))
        )
        partition_count = compute_partition_count(value_count, task_count, fits)
        train_df = matrix.frame.repartition(partition_count, APPLICANT_ID)
        if assign_folds is None:
            train_df = train_df.selectExpr("*", "1 AS fold")
        else:
            folds_df = assign_folds(
                labelled_df.select(APPLICANT_ID, LABEL)
            ).repartition(partition_count, APPLICANT_ID)
            # Joining two shuffles directly resets them to the session's partition count; aggregating first keeps ours.
            folds_df = folds_df.groupBy(APPLICANT_ID).agg(
                F.expr("explode(collect_list(fold)) AS fold")
            )
            train_df = folds_df.join(force_sort_merge_join(train_df), APPLICANT_ID)
        with wide_steps_unfused(df.sparkSession):
            materialized = materialize(train_df.sortWithinPartitions(APPLICANT_ID))
        counts = {
            (fold, label): count
            for fold, label, count in materialized.groupBy("fold", LABEL)
            .count()
            .collect()
        }
        return cls(FeatureMatrix(materialized), counts)

    @property
    def row_count(self) -> int:
        return sum(self.rows_by_fold_and_label.values())

    def class_counts_outside(self, holdout_fold: int) -> list[int]:
        counts = self.rows_by_fold_and_label.items()
        return [
            sum(
                n
                for (fold, label), n in counts
                if fold != holdout_fold and label == target
            )
            for target in (0, 1)
        ]

    def inside(self, fold: int) -> DataFrame:
        return self.matrix.frame.where(f"fold = {fold}")

    def outside(self, fold: int) -> DataFrame:
        """Return the rows of all other folds, or all rows for ``NO_FOLD``."""
        return self.matrix.frame.where(f"fold != {fold}")

    def encoded(self, inputs: Inputs, preset: Preset, holdout_fold: int) -> EncodedData:
        """Fit an encoding on the rows outside ``holdout_fold`` and return it with those rows as ``(label, features)``.

        The result is materialized and shared by presets with the same bins and leaf size, even across concurrent fits.
        """
        cache_key = (tuple(inputs), preset.bins, preset.min_leaf_rows, holdout_fold)
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._encoded:
                df = self.outside(holdout_fold)
                encoding = VectorEncoding.learn(df, inputs, preset)
                self._encoded[cache_key] = encoding, materialize(
                    encoding.with_vector(df).select(LABEL, "features")
                )
            return self._encoded[cache_key]

    def median_inputs(self, folds: Sequence[int] = (NO_FOLD,)) -> dict[int, Inputs]:
        """Return the numeric inputs for each fold, with their exact out-of-fold medians as fill values.

        An input with no out-of-fold values gets no fill value, and no tree split can use it.
        """
        medians = {
            (row.fold, row.feature): row.median_value
            for row in exact_medians(self.matrix, folds).collect()
        }
        return {
            fold: tuple(
                ModelInput(name, NUMERIC, medians[fold, name])
                for name in self.matrix.numeric
            )
            for fold in folds
        }

    def native_inputs(self) -> Inputs:
        """Return the numeric and categorical inputs without fill values, so that trees can learn from missingness."""
        numeric_inputs = (ModelInput(name, NUMERIC) for name in self.matrix.numeric)
        return (
            *numeric_inputs,
            *(ModelInput(name, CATEGORY) for name in self.matrix.categorical),
        )
