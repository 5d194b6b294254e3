"""Read and write reports: small results that scale with the number of tables, columns or models, not rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.errors import MissingInputError
from loanlens.sources import filesystem
from loanlens.sources.csv_tables import read_csv, write_csv


def create_report_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows. Using Arrow yields a local relation, which needs no Spark tasks."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def write_json_report(report: DataFrame, path: str) -> None:
    """Write a single JSON file, including null fields, overwriting any existing report."""
    report.coalesce(1).write.json(path, mode="overwrite", ignoreNullFields=False)


def write_csv_report(report: DataFrame, path: str, *order_by: Column | str) -> None:
    """Write a single CSV file with a header, sorted by ``order_by``, overwriting any existing report."""
    coalesced = report.coalesce(1)
    write_csv(
        coalesced.sortWithinPartitions(*order_by) if order_by else coalesced, path
    )


def read_json_report(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    _require_report(spark, path)
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def read_csv_report(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the given columns of a CSV report, cast to the given types."""
    _require_report(spark, path)
    return read_csv(spark, path, column_types, list(column_types))


def _require_report(spark: SparkSession, path: str) -> None:
    if not filesystem.is_complete(spark, path):
        raise MissingInputError(
            f"No complete report at {path}; run the job that writes it first"
        )
