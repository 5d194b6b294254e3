"""Model scoring as a column expression, which needs no shuffle and works on both batch and streaming DataFrames.

Model inputs are resolved by name, from either top-level columns or packed columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import sql
from loanlens.functions.measures import MISSING_CATEGORY, probability
from loanlens.kernels.trees import (
    CATEGORY,
    NUMERIC,
    InputLayout,
    ModelInput,
    to_list_array,
    predict_margins,
    predict_staged_margins,
)
from loanlens.models.ensemble import TreeEnsemble
from loanlens.operators.joins import union_all
from loanlens.operators.matrix import build_array_expression

# Capped because each task holds all the models of a pass in memory.
MODELS_PER_PASS = 32


def build_input_arrays(
    df: DataFrame, inputs: Sequence[ModelInput]
) -> tuple[InputLayout, tuple[Column, Column]]:
    """Return the input layout and the numeric and categorical array columns that are passed to UDFs."""
    numeric_expr, numeric_names = build_array_expression(
        df,
        [model_input.feature for model_input in inputs if model_input.kind == NUMERIC],
        "double",
    )
    categorical_expr, categorical_names = build_array_expression(
        df,
        [model_input.feature for model_input in inputs if model_input.kind == CATEGORY],
        "string",
    )
    return InputLayout(inputs, numeric_names, categorical_names, MISSING_CATEGORY), (
        F.expr(numeric_expr),
        F.expr(categorical_expr),
    )


def margin(df: DataFrame, model: TreeEnsemble) -> Column:
    """Return a column with the predicted log-odds of payment difficulty for each row of ``df``."""
    layout, arrays = build_input_arrays(df, model.used_inputs)
    base_margin = model.base_margin
    trees = model.trees

    @F.arrow_udf("double")
    def tree_margin(numeric_values: pa.Array, categorical_values: pa.Array) -> pa.Array:
        return pa.array(
            predict_margins(
                base_margin,
                trees,
                layout.columns(numeric_values, categorical_values),
                len(numeric_values),
            )
        )

    return tree_margin(*arrays)


def margin_by_tree_count(df: DataFrame, model: TreeEnsemble) -> Column:
    """Return an array column of staged margins, where element ``i`` uses the first ``i`` trees, from none to all."""
    layout, arrays = build_input_arrays(df, model.used_inputs)
    base_margin = model.base_margin
    trees = model.trees

    @F.arrow_udf("array<double>")
    def staged_tree_margins(
        numeric_values: pa.Array, categorical_values: pa.Array
    ) -> pa.Array:
        columns = layout.columns(numeric_values, categorical_values)
        return to_list_array(
            predict_staged_margins(base_margin, trees, columns, len(numeric_values))
        )

    return staged_tree_margins(*arrays)


def score(df: DataFrame, model: TreeEnsemble, *keep_columns: str) -> DataFrame:
    """Return ``(*keep_columns, margin, probability)`` for each row."""
    scored_df = df.select(*keep_columns, margin(df, model).alias("margin"))
    return scored_df.selectExpr("*", f"{probability('margin')} AS probability")


def score_with_models(
    df: DataFrame, models: Sequence[TreeEnsemble], *keep_columns: str
) -> DataFrame:
    """Return ``(*keep_columns, model_name, margin, probability)`` per row and model, in one pass per model batch."""
    return union_all(
        _score_in_one_pass(df, model_batch, keep_columns)
        for model_batch in batched(models, MODELS_PER_PASS)
    )


def _score_in_one_pass(
    df: DataFrame, models: Sequence[TreeEnsemble], keep_columns: Sequence[str]
) -> DataFrame:
    scored_df = df.select(
        *keep_columns,
        *(margin(df, model).alias(f"_m{index}") for index, model in enumerate(models)),
    )
    stack_args = ", ".join(
        f"{sql.text(model.name)}, _m{index}" for index, model in enumerate(models)
    )
    unpivoted_df = scored_df.selectExpr(
        *keep_columns, f"stack({len(models)}, {stack_args}) AS (model_name, margin)"
    )
    return unpivoted_df.selectExpr("*", f"{probability('margin')} AS probability")
