"""Read and write the Parquet tables shared between jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources import filesystem


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_build_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], force: bool = False
) -> DataFrame:
    """Read the table at ``path``, building it first if it is missing or incomplete, or if ``force`` is set."""
    if not force and filesystem.is_complete(spark, path):
        return spark.read.parquet(path)
    return store_table(build(), path)
