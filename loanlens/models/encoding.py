"""Encode model inputs as a Spark ML feature vector, and map splits on that vector back to the original inputs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import sql
from loanlens.functions.measures import as_number
from loanlens.kernels.trees import (
    CATEGORY,
    NUMERIC,
    ModelInput,
    Node,
    Split,
    to_list_array,
)
from loanlens.models.presets import Preset
from loanlens.models.scoring import build_input_arrays
from loanlens.operators.categories import compute_label_rates
from loanlens.operators.matrix import build_array_expression
from loanlens.operators.packing import value_expressions
from loanlens.tables import LABEL

# Spark ML only accepts finite numbers. The sentinel is below every other value, so missing values that are not
# imputed go left at every split.
_MAX_MAGNITUDE = 1e299
_MISSING_SENTINEL = -1e300


@dataclass(frozen=True)
class VectorEncoding:
    """Feature vector layout: one slot per input, then a missing indicator for each ``rarely_missing`` feature.

    ``levels`` maps the values of each categorical input to indices starting at 1. All other values, including
    unseen ones, map to level 0.
    """

    inputs: tuple[ModelInput, ...]
    levels: Mapping[str, Mapping[str, int]]
    rarely_missing: tuple[str, ...]

    @classmethod
    def learn(
        cls, train_df: DataFrame, inputs: Sequence[ModelInput], preset: Preset
    ) -> VectorEncoding:
        """Fit the encoding on the labelled rows in ``train_df``."""
        categorical_features = [name for name, kind, _ in inputs if kind == CATEGORY]
        unimputed_features = [
            name
            for name, kind, fill_value in inputs
            if kind == NUMERIC and fill_value is None
        ]
        levels = (
            _fit_category_levels(train_df, categorical_features, preset)
            if categorical_features
            else {}
        )
        return cls(
            tuple(inputs),
            levels,
            (
                _find_rarely_missing_features(train_df, unimputed_features, preset.bins)
                if unimputed_features
                else ()
            ),
        )

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add a Spark ML ``features`` vector, with categorical and missing-indicator slots marked as nominal."""
        layout, arrays = build_input_arrays(df, self.inputs)
        levels = self.levels
        indicator_features = self.rarely_missing

        @F.arrow_udf("array<double>")
        def encode_features(
            numeric_values: pa.Array, categorical_values: pa.Array
        ) -> pa.Array:
            columns = layout.columns(numeric_values, categorical_values)
            for name, level_by_value in levels.items():
                indices = pc.index_in(
                    columns[name].cast(pa.string()),
                    pa.array(list(level_by_value), pa.string()),
                )
                columns[name] = (
                    pa.array(list(level_by_value.values()), pa.float64())
                    .take(indices)
                    .fill_null(0)
                    .to_numpy()
                )
            matrix = np.array(
                [
                    *columns.values(),
                    *(np.isnan(columns[name]) for name in indicator_features),
                ]
            )
            return to_list_array(
                np.nan_to_num(
                    matrix.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE), nan=_MISSING_SENTINEL
                )
            )

        cardinalities = {
            slot: self._level_count(name)
            for slot, (name, *_) in enumerate(self.inputs)
            if name in levels
        }
        cardinalities |= {
            len(self.inputs) + index: 2 for index in range(len(indicator_features))
        }
        nominal_attrs = [
            {"idx": slot, "num_vals": cardinality}
            for slot, cardinality in cardinalities.items()
        ]
        ml_attrs = {"num_attrs": len(self.inputs) + len(indicator_features)} | (
            {"attrs": {"nominal": nominal_attrs}} if nominal_attrs else {}
        )
        return df.select(
            "*",
            array_to_vector(encode_features(*arrays)).alias(
                "features", metadata={"ml_attr": ml_attrs}
            ),
        )

    def split(
        self,
        slot: int,
        left_levels_or_threshold: Sequence[float],
        left: Node,
        right: Node,
    ) -> Split:
        """Convert a Spark ML split on a vector slot to a ``Split`` on the original input."""
        cover = left.cover + right.cover
        if slot < len(self.inputs) and self.inputs[slot].kind == NUMERIC:
            return Split(
                self.inputs[slot].feature,
                left,
                right,
                left_levels_or_threshold[0],
                missing_left=True,
                cover=cover,
            )
        # Level 0 is the catch-all and its values cannot be enumerated, so it must go to the right child.
        swap_children = 0 in left_levels_or_threshold
        left, right = (right, left) if swap_children else (left, right)
        if slot >= len(self.inputs):
            feature = self.rarely_missing[slot - len(self.inputs)]
            return Split(
                feature, left, right, _MISSING_SENTINEL, missing_left=True, cover=cover
            )
        feature = self.inputs[slot].feature
        left_categories = tuple(
            value
            for value, level in self.levels[feature].items()
            if (level in left_levels_or_threshold) != swap_children
        )
        return Split(feature, left, right, categories=left_categories, cover=cover)

    def _level_count(self, feature: str) -> int:
        return max(self.levels[feature].values(), default=0) + 1


def _fit_category_levels(
    train_df: DataFrame, features: Sequence[str], preset: Preset
) -> dict[str, dict[str, int]]:
    """Assign a level to every category with at least ``min_leaf_rows`` rows, regardless of cardinality.

    If the categories do not fit in the available bins, those with similar default rates share a level. Binning is
    equal-width in log-odds rather than equal-frequency, so a rare category with an unusual rate keeps its own level.
    """
    value_exprs = value_expressions(train_df)
    rates_df = compute_label_rates(
        train_df.selectExpr(
            LABEL,
            *sql.alias_expressions({name: value_exprs[name] for name in features}),
        ),
        features,
    )
    log_odds_by_feature: dict[str, dict[str, float]] = defaultdict(dict)
    for row in sorted(rates_df.where(f"row_count >= {preset.min_leaf_rows}").collect()):
        log_odds_by_feature[row.feature][row.category] = np.log(
            (row.target_1_count + 1) / (row.target_0_count + 1)
        )

    def assign_levels(log_odds: Mapping[str, float]) -> dict[str, int]:
        bin_indices = np.arange(len(log_odds))
        if len(log_odds) >= preset.bins:
            bin_edges = np.linspace(
                min(log_odds.values()), max(log_odds.values()), preset.bins
            )[1:-1]
            bin_indices = np.unique(
                np.searchsorted(bin_edges, list(log_odds.values())), return_inverse=True
            )[1]
        return dict(zip(log_odds, (bin_indices + 1).tolist()))

    return {
        feature: assign_levels(log_odds_by_feature[feature]) for feature in features
    }


def _find_rarely_missing_features(
    train_df: DataFrame, features: Sequence[str], bins: int
) -> tuple[str, ...]:
    """Return the features whose missing values are too rare to be guaranteed their own quantile bin."""
    array_expr, slot_names = build_array_expression(train_df, features, "double")
    exploded_df = train_df.selectExpr(f"posexplode({array_expr}) AS (slot, value)")
    missing_rates = dict(
        exploded_df.groupBy("slot")
        .agg(F.expr(f"avg(int({as_number('value')} IS NULL))"))
        .collect()
    )
    return tuple(
        name
        for name in features
        if 0 < missing_rates[slot_names.index(name)] < 2 / bins
    )
