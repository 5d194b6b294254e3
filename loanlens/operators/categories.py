"""Statistics and encodings for categorical columns.

Values are compared exactly, and null maps to the category ``__MISSING__``. Free-text columns can have as
many distinct values as rows, so dictionaries are joined as DataFrames, never held as in-memory maps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import sql
from loanlens.functions.measures import as_category
from loanlens.operators.joins import left_join_skewed
from loanlens.operators.quantiles import NO_FOLD
from loanlens.operators.ranking import add_running_total
from loanlens.tables import LABEL

CATEGORY_KEY = ["feature", "category"]


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], *passthrough: str
) -> DataFrame:
    """Unpivot to one ``(*passthrough, feature, category)`` row per input row and categorical column."""
    stack_args = ", ".join(
        f"{sql.text(name)}, {as_category(sql.identifier(name))}" for name in columns
    )
    return df.selectExpr(
        *passthrough, f"stack({len(columns)}, {stack_args}) AS (feature, category)"
    )


def compute_label_rates(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return ``(feature, category, row_count, target_0_count, target_1_count, target_1_ratio)`` over all rows."""
    unpivoted = unpivot_categories(df, columns, f"{sql.identifier(label)} AS label")
    return unpivoted.groupBy(*CATEGORY_KEY).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(label = 0) AS target_0_count"),
        F.expr("count_if(label = 1) AS target_1_count"),
        F.expr("count_if(label = 1) / count(*) AS target_1_ratio"),
    )


def fit_category_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(feature, category, code)``, numbering each column's distinct values from 0 in code-point order."""
    ranked = add_running_total(
        unpivot_categories(df, columns).distinct(), ["category"], within=["feature"]
    )
    return ranked.selectExpr(*CATEGORY_KEY, "int(position - 1) AS code")


def ordinal_encode(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], dictionaries: DataFrame
) -> DataFrame:
    """Return ``(*key, COLUMN_code, ...)`` for a unique key. Unseen values are encoded as the dictionary size."""
    sizes = dict(dictionaries.groupBy("feature").count().collect())
    encoded = left_join_skewed(
        unpivot_categories(df, columns, *key), dictionaries, CATEGORY_KEY
    )
    exprs = {
        f"{name}_code": f"coalesce({_pivot_feature_expr('code', name)}, {sizes.get(name, 0)})"
        for name in columns
    }
    return encoded.groupBy(*key).agg(*map(F.expr, sql.alias_expressions(exprs)))


def target_encode(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    fold_count: int,
    label: str = LABEL,
) -> DataFrame:
    """Return ``(*key, COLUMN_risk, ...)``: each category's default rate, smoothed by the overall rate with weight 1.

    Rows with ``fold`` 1 to ``fold_count`` are the training data. They are encoded out-of-fold to prevent
    target leakage. Rows with ``NO_FOLD`` are encoded from all the training data.
    """
    holdout_folds = range(NO_FOLD, fold_count + 1)
    label = sql.identifier(label)
    train_df = df.where(f"fold != {NO_FOLD}")
    priors = train_df.selectExpr(
        *(f"avg({label}) FILTER (WHERE fold != {fold})" for fold in holdout_folds)
    ).first()
    rate_exprs = (
        f"(count_if(fold != {fold} AND {label} = 1) + {sql.double(prior)}) / (count_if(fold != {fold}) + 1)"
        for fold, prior in zip(holdout_folds, priors)
    )
    risks = (
        unpivot_categories(train_df, columns, "fold", label)
        .groupBy(*CATEGORY_KEY)
        .agg(F.expr(f"{sql.array(rate_exprs, 'double')} AS risks"))
    )
    encoded = left_join_skewed(
        unpivot_categories(df, columns, *key, "fold"), risks, CATEGORY_KEY
    ).selectExpr(
        *key,
        "feature",
        f"coalesce(risks, {sql.array(map(sql.double, priors), 'double')})[fold] AS risk",
    )
    exprs = {f"{name}_risk": _pivot_feature_expr("risk", name) for name in columns}
    return encoded.groupBy(*key).agg(*map(F.expr, sql.alias_expressions(exprs)))


def _pivot_feature_expr(value_column: str, feature: str) -> str:
    return f"max({value_column}) FILTER (WHERE feature = {sql.text(feature)})"
