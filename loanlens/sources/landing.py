"""Read landed files as ``(file_name, content)`` rows.

A landing area is either a directory of many small extracts or a Parquet table that archives them. Tables
delivered as a few large files belong in a raw folder instead, where Spark reads them without loading whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.errors import MissingInputError
from loanlens.functions import sql
from loanlens.kernels.files import read_file_contents
from loanlens.sources import filesystem
from loanlens.sources.reports import create_report_frame
from loanlens.sources.streams import stream_table

LANDING_SCHEMA = "file_name string, content binary"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a landing directory, or in a landing table if ``path`` ends in ``.parquet``."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"No landing folder or table at {path}")
    if _is_parquet_path(path):
        return spark.read.schema(LANDING_SCHEMA).parquet(path)
    files = spark.read.format("binaryFile").load(path).selectExpr(_FILE_NAME, "content")
    (empty_names, hidden_names), directory_uri = filesystem.list_skipped_files(
        spark, path
    ), filesystem.qualify_path(spark, path)
    if empty_names:
        files = files.union(
            _file_names_to_frame(spark, empty_names).selectExpr("file_name", "X''")
        )
    if hidden_names:
        files = files.union(
            _file_names_to_frame(spark, hidden_names).mapInArrow(
                lambda batches: read_file_contents(directory_uri, batches),
                LANDING_SCHEMA,
            )
        )
    return files


def stream_landed_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the landed files, processing each file once. See ``read_landed_files``.

    Spark's file source ignores names starting with '_' or '.', which in-progress uploads use.
    """
    if _is_parquet_path(path):
        return stream_table(spark, path, LANDING_SCHEMA, files_per_batch)
    files = stream_table(
        spark, path, _BINARY_FILE_SCHEMA, files_per_batch, "binaryFile"
    )
    return files.selectExpr(_FILE_NAME, "content")


def filter_csv_files(files: DataFrame, prefix: str = "") -> DataFrame:
    """Keep the files matching ``prefix*.csv``, excluding notes and partial uploads such as ``.csv.tmp``."""
    return files.where(
        f"startswith(file_name, {sql.text(prefix)}) AND endswith(file_name, '.csv')"
    )


def _file_names_to_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    return create_report_frame(
        spark, ({"file_name": name} for name in names), "file_name string"
    )


def _is_parquet_path(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")
