"""Column selection and validation by name, type and modelling role."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
)

from loanlens.errors import SchemaError
from loanlens.functions import sql
from loanlens.operators.packing import value_names, value_type
from loanlens.tables import ID_COLUMNS, LABEL

NON_FEATURE_COLUMNS = (*ID_COLUMNS, LABEL)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ``SchemaError`` listing any of ``columns`` that are missing from ``df``."""
    if missing := [name for name in columns if name not in df.columns]:
        raise SchemaError(f"{table_name} lacks the column(s) {', '.join(missing)}")


def is_numeric(field: StructField) -> bool:
    return isinstance(value_type(field), (NumericType, BooleanType))


def numeric_columns(
    df: DataFrame, exclude: Collection[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """List numeric and boolean columns and packed elements in schema order, excluding IDs and label by default."""
    return _get_value_names(filter(is_numeric, df.schema), exclude)


def category_columns(
    df: DataFrame, exclude: Collection[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """List columns that are neither numeric nor boolean in schema order, excluding IDs and label by default."""
    return _get_value_names(
        (field for field in df.schema if not is_numeric(field)), exclude
    )


def column_role(field: StructField) -> str:
    """Return the column's modelling role: 'id', 'label', 'numeric' or 'category'."""
    if field.name in ID_COLUMNS:
        return "id"
    if field.name == LABEL:
        return "label"
    return "numeric" if is_numeric(field) else "category"


def nan_to_null_expr(field: StructField) -> str:
    """Return a SQL expression that reads the column with NaN replaced by null."""
    name = sql.identifier(field.name)
    return (
        f"if(isnan({name}), NULL, {name})"
        if isinstance(field.dataType, (DoubleType, FloatType))
        else name
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *sql.alias_expressions(
            {field.name: nan_to_null_expr(field) for field in df.schema}
        )
    )


def _get_value_names(
    fields: Iterable[StructField], exclude: Collection[str]
) -> list[str]:
    return [
        name for field in fields for name in value_names(field) if name not in exclude
    ]
