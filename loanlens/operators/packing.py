"""Packed columns: array columns whose element names are stored in the column metadata.

Spark generates code per column. With hundreds of columns, query planning dominates small runs, and in large
runs the generated methods exceed the JVM's compilation size limit. Spark treats a packed column as one column
regardless of its length, so features stay packed until a table with one column per feature has to be written.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from loanlens.functions import sql

_ELEMENT_NAMES_KEY = "element_names"


def as_packed_column(
    array_expr: str, name: str, element_names: Iterable[str]
) -> Column:
    """Alias an array expression as the packed column ``name``."""
    return F.expr(array_expr).alias(
        name, metadata={_ELEMENT_NAMES_KEY: list(element_names)}
    )


def is_packed(field: StructField) -> bool:
    return _ELEMENT_NAMES_KEY in field.metadata


def value_names(field: StructField) -> Sequence[str]:
    """Return the element names of a packed column, or just the column name if it is not packed."""
    return field.metadata.get(_ELEMENT_NAMES_KEY, [field.name])


def value_type(field: StructField) -> DataType:
    return field.dataType.elementType if is_packed(field) else field.dataType


def value_expressions(df: DataFrame) -> dict[str, str]:
    """Map the name of each plain column and packed element to the SQL expression that reads it."""
    return {
        name: (
            f"get({sql.identifier(field.name)}, {index})"
            if is_packed(field)
            else sql.identifier(name)
        )
        for field in df.schema
        for index, name in enumerate(value_names(field))
    }
