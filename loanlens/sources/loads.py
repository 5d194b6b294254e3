"""Incremental, numbered loads of landed files into a typed table, with a quarantine for rejected records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions import sql
from loanlens.operators.partitioning import repartition_for_parallelism
from loanlens.sources import filesystem

_RECORDS, _FILES = "records", "files"
_MAX_NAMES_IN_FILTER = 10_000


@dataclass(frozen=True)
class IncrementalLoadTable:
    """A table partitioned as ``records/load_no=N/outcome=accepted`` and ``.../outcome=quarantined``.

    A load is committed once its manifest of file names, which is written last, is complete. An interrupted
    load is therefore invisible to readers and is redone by the next run, and no file is loaded twice.
    ``schema`` is the record schema; its ``reason`` column is null for accepted records.
    """

    spark: SparkSession
    path: str
    schema: str

    def last_load(self) -> int:
        """Return the latest committed load number, or 0 if there is none."""
        for load_no in reversed(
            filesystem.list_numbered(
                self.spark, filesystem.join(self.path, _FILES), "load_no="
            )
        ):
            if filesystem.is_complete(self.spark, self._folder(_FILES, load_no)):
                return load_no
        return 0

    def load(self, files: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> int:
        """Parse and store the files whose names have not been loaded yet, and return the latest load number."""
        last_load_no, new_files = self.last_load(), files
        if last_load_no:
            new_files = files.join(
                self._scan(_FILES, "file_name string"), "file_name", "left_anti"
            )
            new_names = [
                row.file_name
                for row in new_files.select("file_name").take(_MAX_NAMES_IN_FILTER + 1)
            ]
            if not new_names:
                return last_load_no
            if len(new_names) <= _MAX_NAMES_IN_FILTER:
                # Unlike the anti join, a filter is pushed down to the scan, which skips the content of loaded files.
                new_files = files.where(
                    f"file_name IN ({', '.join(map(sql.text, new_names))})"
                )
        # Duplicate names are rare, and checking for them first does not shuffle file content.
        if not new_files.groupBy("file_name").count().where("count > 1").isEmpty():
            new_files = new_files.dropDuplicates(["file_name"])
        records = parse(repartition_for_parallelism(new_files, "file_name", scan=files))
        records = records.selectExpr(
            "*", "if(reason IS NULL, 'accepted', 'quarantined') AS outcome"
        )
        writer = records.write.partitionBy("outcome").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self._folder(_RECORDS, last_load_no + 1), mode="overwrite")
        new_files.select("file_name").write.parquet(
            self._folder(_FILES, last_load_no + 1), mode="overwrite"
        )
        return last_load_no + 1

    def accepted(self, after_load: int = 0) -> DataFrame:
        """Return the accepted records from the loads after ``after_load``."""
        return (
            self._records("accepted")
            .where(f"load_no > {after_load}")
            .drop("load_no", "reason")
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected files and records from all loads, with their rejection reasons."""
        return self._records("quarantined").drop("load_no")

    def _records(self, outcome: str) -> DataFrame:
        records = self._scan(_RECORDS, f"{self.schema}, outcome string")
        return records.where(f"outcome = '{outcome}'").drop("outcome")

    def _scan(self, subdir: str, schema: str) -> DataFrame:
        df = self.spark.read.schema(f"{schema}, load_no int").parquet(
            filesystem.join(self.path, subdir)
        )
        return df.where(f"load_no <= {self.last_load()}")

    def _folder(self, subdir: str, load_no: int) -> str:
        return filesystem.join(self.path, subdir, f"load_no={load_no}")
