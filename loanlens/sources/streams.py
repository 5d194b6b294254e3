"""Read tables as Structured Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.errors import MissingInputError
from loanlens.sources import filesystem


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a directory or a single file as a stream with an explicit schema."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"No stream source at {path}")
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_folder(spark, path):
        return reader.load(path)
    # The file source only accepts directories and globs, so express a single file's path as a glob.
    return reader.load(f"{path[:-1]}[{path[-1]}]")
