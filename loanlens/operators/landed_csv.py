"""Profiling, type inference and parsing of CSV files loaded as ``(file_name, content)`` rows, with per-file schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import cells, csv_text, sql
from loanlens.operators.profile import with_missing_ratio
from loanlens.tables import to_ddl

BYTES_PER_MIB = 1 << 20

_FILE_SUFFIX_PATTERN = r"(_[0-9]+)?\.csv\z"


def parse_csv_records(
    files: DataFrame, encoding: str = "UTF-8", per_file: Sequence[str] = ("header",)
) -> DataFrame:
    """Parse files into one ``(file_name, file_bytes, *per_file, record_no, fields)`` row per record, without a shuffle.

    ``per_file`` holds expressions over the ``header`` array, which is null for a file with no lines. Records are
    numbered from 1. Every file also has a row with ``record_no`` 0, so that files without records are not dropped.
    """
    text = csv_text.decode(csv_text.strip_bom("content"), encoding)
    return (
        files.selectExpr(
            "file_name",
            "octet_length(content) AS file_bytes",
            f"{csv_text.records(text)} AS lines",
        )
        .selectExpr("*", f"{csv_text.fields('get(lines, 0)')} AS header")
        .selectExpr("* EXCEPT (header)", *per_file)
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (place, line)")
        .selectExpr(
            "* EXCEPT (place, line)",
            "coalesce(place, 0) AS record_no",
            f"{csv_text.fields('line')} AS fields",
        )
    )


def explode_cells(files: DataFrame) -> DataFrame:
    """Return ``(file_name, record_no, column_no, column_name, cell)`` per ``parse_csv_records`` row and header field."""
    return (
        parse_csv_records(files)
        .selectExpr(
            "file_name",
            "record_no",
            "fields",
            "posexplode_outer(header) AS (place, column_name)",
        )
        .where("place IS NOT NULL")
        .selectExpr(
            "file_name",
            "record_no",
            "place + 1 AS column_no",
            "column_name",
            "get(fields, place) AS cell",
        )
    )


def profile_files(files: DataFrame) -> DataFrame:
    """Return ``(file_name, rows_profiled, column_count, missing_cells, missing_ratio, file_size_mb)`` per file."""
    present_count_expr = f"size(filter(slice(fields, 1, size(header)), cell -> {cells.is_present('cell')}))"
    file_stats = (
        parse_csv_records(files)
        .selectExpr(
            "file_name",
            "file_bytes",
            "record_no",
            "coalesce(array_size(header), 0) AS column_count",
            f"if(record_no = 0, 0, size(header) - {present_count_expr}) AS missing",
        )
        .groupBy("file_name", "file_bytes")
        .agg(
            F.expr("bigint(max(record_no)) AS rows_profiled"),
            F.expr("max(column_count) AS column_count"),
            F.expr("sum(missing) AS missing_cells"),
        )
    )
    size_expr = f"file_bytes / {BYTES_PER_MIB} AS file_size_mb"
    return with_missing_ratio(file_stats).selectExpr("* EXCEPT (file_bytes)", size_expr)


def infer_file_types(files: DataFrame) -> DataFrame:
    """Return ``(file_name, column_no, column_name, inferred_type, is_numeric, missing_cells)``, using all records."""
    return (
        explode_cells(files)
        .groupBy("file_name", "column_no", "column_name")
        .agg(
            F.expr(
                f"bit_and({cells.compatible_types_mask('cell')}) FILTER (WHERE record_no > 0) AS fits"
            ),
            F.expr(
                f"count_if(record_no > 0 AND NOT {cells.is_present('cell')}) AS missing_cells"
            ),
        )
        .selectExpr(
            "file_name",
            "column_no",
            "column_name",
            f"{cells.narrowest_type('fits')} AS inferred_type",
            "coalesce(fits > 0, false) AS is_numeric",
            "missing_cells",
        )
    )


def count_missing_by_file_kind(files: DataFrame) -> DataFrame:
    """Count missing cells per file kind and column. For example, ``payments_0042.csv`` is of kind ``payments``.

    This is a single aggregation, so ``files`` may be a streaming DataFrame.
    """
    kind_expr = f"regexp_replace(file_name, {sql.text(_FILE_SUFFIX_PATTERN)}, '')"
    return (
        explode_cells(files.selectExpr(f"{kind_expr} AS file_name", "content"))
        .groupBy(F.expr("file_name AS file_kind"), "column_name")
        .agg(
            F.expr("count_if(record_no = 0) AS file_count"),
            F.expr("count_if(record_no > 0) AS record_count"),
            F.expr(
                f"count_if(record_no > 0 AND NOT {cells.is_present('cell')}) AS missing_count"
            ),
        )
        .selectExpr(
            "*", "try_divide(100D * missing_count, record_count) AS missing_percent"
        )
    )


@dataclass(frozen=True)
class RecordSchema:
    """The typed ``columns`` to read from CSV files, matched by exact header name in any order.

    A record is rejected if a non-missing cell cannot be cast to its type or one of ``required_values`` is missing.
    A whole file is rejected if its header lacks one of ``required_columns``; other missing columns are read as null.
    """

    columns: Mapping[str, str]
    required_columns: Sequence[str] = ()
    required_values: Sequence[str] = ()
    encoding: str = "UTF-8"

    @property
    def schema(self) -> str:
        """The output schema of ``parse`` as a DDL string."""
        return f"file_name string, record_no int, {to_ddl(self.columns)}, reason string"

    def parse(self, files: DataFrame) -> DataFrame:
        """Return one row per record, with a ``reason`` if rejected. A rejected file is one row with ``record_no`` 0."""
        missing = f"array_except({sql.text_array(self.required_columns)}, coalesce(header, array()))"
        indices = f"transform({sql.text_array(self.columns)}, name -> int(array_position(header, name)) - 1)"
        values = f"transform(_places, place -> if(record_no > 0, {cells.missing_to_null('get(fields, place)')}, NULL))"
        raw_exprs = {
            name: f"get(_texts, {index})" for index, name in enumerate(self.columns)
        }
        array_exprs, typed_exprs = cells.build_cast_projections(raw_exprs, self.columns)
        return (
            parse_csv_records(
                files,
                self.encoding,
                per_file=[f"{missing} AS _absent", f"{indices} AS _places"],
            )
            .where("if(size(_absent) > 0, record_no = 0, record_no > 0)")
            .selectExpr("file_name", "record_no", "_absent", f"{values} AS _texts")
            .selectExpr("*", *array_exprs)
            .selectExpr("*", *typed_exprs)
            .selectExpr(
                "file_name",
                "record_no",
                *self.columns,
                f"{self._reason(raw_exprs)} AS reason",
            )
        )

    def _reason(self, raw_exprs: Mapping[str, str]) -> str:
        rules = {
            "record_no = 0": "concat('the file lacks ', array_join(_absent, ', '))"
        }
        rules |= {
            f"{raw_exprs[name]} IS NULL": f"'{name} is missing'"
            for name in self.required_values
        }
        rules |= {
            f"{name} IS NULL AND {raw_exprs[name]} IS NOT NULL": f"concat('{name} is not {dtype}: ', {raw_exprs[name]})"
            for name, dtype in self.columns.items()
            if dtype != "string"
        }
        return f"CASE {' '.join(f'WHEN {condition} THEN {reason}' for condition, reason in rules.items())} END"
