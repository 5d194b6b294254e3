"""Helpers for comparing DataFrames with expected rows and running SQL in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from loanlens.queries.features_sql import INPUT_CTES, UNPACKED_HISTORY
from tests.folders import TABLES


def run_sql(data_dir: str, query: str, **table_overrides) -> list[dict]:
    """Run a query on the tables in ``data_dir``, replacing any named in ``table_overrides`` with Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if name in table_overrides:
                connection.register(name, table_overrides[name])
            else:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@cache
def enriched_rows(data_dir: str, condition: str) -> list[dict]:
    """Return the applications matching ``condition``, joined with their named history features."""
    return run_sql(
        data_dir,
        f"WITH {INPUT_CTES} FROM enriched WHERE {condition} ORDER BY sk_id_curr",
    )


@cache
def history_by_applicant(data_dir: str) -> dict[int, dict]:
    return {row["sk_id_curr"]: row for row in run_sql(data_dir, UNPACKED_HISTORY)}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def read_output_text(output_dir: str | Path) -> str:
    """Return the concatenated text of the part files in a Spark output directory."""
    return "".join(path.read_text() for path in sorted(Path(output_dir).glob("part-*")))


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: Iterable[dict], key: str | Sequence[str]
) -> None:
    """Assert that columns match in order and rows match in any order, with a 1e-9 tolerance for doubles."""
    key = key.split() if isinstance(key, str) else key
    actual, expected = (
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    ), list(expected)
    actual_by_key = {tuple(row[name] for name in key): row for row in actual}
    assert len(actual_by_key) == len(actual), "the key is not unique"
    assert set(actual_by_key) == {tuple(row[name] for name in key) for row in expected}
    assert len(actual) == len(expected)
    for expected_row in expected:
        actual_row = actual_by_key[tuple(expected_row[name] for name in key)]
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _values_equal(actual_row[name], value)
        }
        assert (
            not mismatches
        ), f"at {[expected_row[name] for name in key]}: {mismatches}"


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
