"""Read and write CSV tables of any size, with a header row, using Spark's CSV source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions import cells, csv_text, sql
from loanlens.operators.columns import nan_to_null, require_columns
from loanlens.sources import csv_records, filesystem

# Quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The default value of this option would drop NUL characters.
_READ_OPTIONS = _DIALECT | {"charToEscapeQuoteEscaping": '"'}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV files, each with a header. NaN is written as an empty field."""
    nan_to_null(df).write.options(**_DIALECT).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
    encoding: str = "UTF-8",
    quoted_line_breaks: bool = True,
    lenient: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, with lowercased column names.

    LF and CRLF line endings can be mixed, and large files are split across tasks unless they are UTF-16 or UTF-32.
    Missing-value tokens become null and invalid bytes become U+FFFD. Columns are cast to their entry in ``types``.
    A failed cast fails the job or, if ``lenient``, causes the column to be treated as undeclared. The types of
    undeclared columns are inferred from all their values, which costs an extra scan. Another scan detects quoted
    line breaks; set ``quoted_line_breaks=False`` to skip it when the data has none.
    """
    raw_df = _read_text(spark, path, encoding, quoted_line_breaks)
    names = list(columns or raw_df.columns)
    require_columns(raw_df, names, path)

    types = {
        name: data_type for name, data_type in (types or {}).items() if name in names
    }
    if lenient and types:
        cast_failures = raw_df.selectExpr(
            *(
                f"bool_or({_cast_fails_expr(sql.identifier(name), types[name])})"
                for name in types
            )
        )
        types = {
            name: types[name]
            for name, cast_failed in zip(types, cast_failures.first())
            if not cast_failed
        }
    if undeclared := [name for name in names if name not in types]:
        types |= infer_types(raw_df, undeclared)
    return raw_df.selectExpr(
        *sql.alias_expressions(
            {
                name: _strict_cast_expr(path, sql.identifier(name), types[name])
                for name in names
            }
        )
    )


def infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that can represent every value of each string column."""
    masks = {
        name: f"bit_and({cells.compatible_types_mask(sql.identifier(name))})"
        for name in columns
    }
    types = raw_df.selectExpr(*sql.alias_expressions(masks)).selectExpr(
        *(cells.narrowest_type(sql.identifier(name)) for name in columns)
    )
    return dict(zip(columns, types.first()))


def _read_text(
    spark: SparkSession, path: str, encoding: str, quoted_line_breaks: bool
) -> DataFrame:
    charset = csv_text.get_spark_charset(encoding)
    is_splittable = "\n".encode(charset) == b"\n"
    if (
        is_splittable
        and quoted_line_breaks
        and not csv_records.has_single_line_records(spark, path)
    ):
        return csv_records.read_cells(spark, path, encoding)
    reader = spark.read.options(
        **_READ_OPTIONS, encoding=charset, multiLine=not is_splittable
    )
    # Spark maps the columns of all files in a directory by position, so a mismatched header must fail the read.
    raw_df = reader.csv(path, enforceSchema=not filesystem.is_folder(spark, path))
    transcoded_df = raw_df.selectExpr(
        *(csv_text.transcode(sql.identifier(name), encoding) for name in raw_df.columns)
    )
    return transcoded_df.toDF(
        *(
            name.translate(csv_text.get_transcoding_map(encoding)).lower()
            for name in raw_df.columns
        )
    )


def _try_cast_expr(column: str, data_type: str) -> str:
    """Build a cast to ``data_type`` that is null on failure. Doubles also accept the infinities written on export."""
    if data_type == "double":
        return f"if({column} IN ('Infinity', '-Infinity'), try_cast({column} AS double), {cells.to_double(column)})"
    if data_type in ("int", "bigint", "boolean"):
        return cells.to_type(column, data_type)
    return f"try_cast({column} AS {data_type})"


def _cast_fails_expr(column: str, data_type: str) -> str:
    return f"{cells.is_present(column)} AND {_try_cast_expr(column, data_type)} IS NULL"


def _strict_cast_expr(path: str, column: str, data_type: str) -> str:
    error_expr = f"raise_error(concat({sql.text(f'A {data_type} column of {path} holds: ')}, {column}))"
    return f"if({cells.is_present(column)}, coalesce({_try_cast_expr(column, data_type)}, {error_expr}), NULL)"
