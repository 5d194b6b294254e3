"""A feature matrix that stores all model inputs in two packed array columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanlens.errors import SchemaError
from loanlens.functions import sql
from loanlens.functions.measures import as_number
from loanlens.operators.columns import (
    NON_FEATURE_COLUMNS,
    category_columns,
    numeric_columns,
)
from loanlens.operators.packing import (
    is_packed,
    as_packed_column,
    value_expressions,
    value_names,
)
from loanlens.sources.scratch import materialize


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame with its features packed into ``numbers`` and ``categories``. Null and NaN count as missing.

    Per-feature statistics then take a single aggregation over the exploded array. A feature's *slot*
    is its index in its array.
    """

    frame: DataFrame

    @classmethod
    def pack(
        cls, df: DataFrame, keep: Sequence[str], with_categories: bool = False
    ) -> FeatureMatrix:
        """Pack all columns except IDs, label and ``keep``. The ``keep`` columns are passed through unchanged."""
        excluded = (*NON_FEATURE_COLUMNS, *keep)
        numeric_expr, numeric_names = build_array_expression(
            df, numeric_columns(df, excluded), "double"
        )
        if not numeric_names:
            raise SchemaError("The table has no numeric input column")
        category_expr, category_names = build_array_expression(
            df, category_columns(df, excluded) if with_categories else [], "string"
        )
        return cls(
            df.select(
                *keep,
                as_packed_column(numeric_expr, "numbers", numeric_names),
                as_packed_column(category_expr, "categories", category_names),
            )
        )

    @property
    def numeric(self) -> Sequence[str]:
        return value_names(self.frame.schema["numbers"])

    @property
    def categorical(self) -> Sequence[str]:
        return value_names(self.frame.schema["categories"])

    def where(self, condition: str) -> FeatureMatrix:
        return FeatureMatrix(self.frame.where(condition))

    def materialize(self) -> FeatureMatrix:
        return FeatureMatrix(materialize(self.frame))

    def impute(self, fill_values: Mapping[str, float | None]) -> FeatureMatrix:
        """Impute missing numeric values. A feature whose fill value is None is set to null in every row."""
        fills = sql.array(
            (sql.double(fill_values[name]) for name in self.numeric), "double"
        )
        imputed = f"zip_with(numbers, {fills}, (value, fill) -> nvl2(fill, coalesce({as_number('value')}, fill), NULL))"
        other_columns = (name for name in self.frame.columns if name != "numbers")
        return FeatureMatrix(
            self.frame.select(
                *other_columns, as_packed_column(imputed, "numbers", self.numeric)
            )
        )

    def present_values(self, *passthrough: str) -> DataFrame:
        """Return one ``(*passthrough, slot, value)`` row per non-missing numeric value."""
        exploded = self.frame.selectExpr(
            *passthrough, "posexplode_outer(numbers) AS (slot, value)"
        )
        return exploded.where("value IS NOT NULL AND NOT isnan(value)")

    def per_feature(self, slot_stats: DataFrame) -> DataFrame:
        """Replace ``slot`` with the ``feature`` name, adding a row of nulls for features not in ``slot_stats``."""
        features = slot_stats.sparkSession.sql(
            f"SELECT posexplode({sql.text_array(self.numeric)}) AS (slot, feature)"
        )
        return features.join(slot_stats, "slot", "left").drop("slot")


def build_array_expression(
    df: DataFrame, names: Collection[str], element_type: str
) -> tuple[str, list[str]]:
    """Return a 'double' or 'string' array expression containing the named values, and the names of its elements.

    A packed column is included in full if more than a quarter of its elements are requested, because copying it
    is cheaper than extracting that many. So the array may contain more than was requested. Extracted values
    come first, then the full packed columns, each in schema order.
    """
    requested = set(names)
    expressions = value_expressions(df)
    if missing := sorted(requested - expressions.keys()):
        raise SchemaError(f"The table lacks the input(s) {', '.join(missing)}")
    extracted_names, copied_fields = [], []
    for field in df.schema:
        matched_names = [name for name in value_names(field) if name in requested]
        if is_packed(field) and 4 * len(matched_names) > len(value_names(field)):
            copied_fields.append(field)
        else:
            extracted_names += matched_names
    arrays = [sql.identifier(field.name) for field in copied_fields]
    if extracted_names or not copied_fields:
        arrays.insert(
            0,
            sql.array(
                (f"{element_type}({expressions[name]})" for name in extracted_names),
                element_type,
            ),
        )
    element_names = extracted_names + [
        name for field in copied_fields for name in value_names(field)
    ]
    return (
        f"concat({', '.join(arrays)})" if len(arrays) > 1 else arrays[0]
    ), element_names
