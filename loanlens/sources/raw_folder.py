"""Reader for the directory of raw tables used as input by every job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanlens.errors import MissingInputError
from loanlens.functions import sql
from loanlens.operators.columns import require_columns
from loanlens.session import map_concurrently
from loanlens.sources import filesystem
from loanlens.sources.csv_tables import read_csv
from loanlens.tables import COLUMNS


@dataclass(frozen=True)
class RawFolder:
    """A directory that stores each table as ``NAME.parquet`` or ``NAME.csv``, either a file or a directory of files.

    Table and column names are case-insensitive, and Parquet takes precedence when both formats exist.
    ``encoding``, ``quoted_line_breaks`` and ``lenient`` apply to CSV tables; see ``read_csv``.
    """

    spark: SparkSession
    path: str
    encoding: str = "UTF-8"
    quoted_line_breaks: bool = True
    lenient: bool = False

    @cached_property
    def file_names(self) -> dict[str, str]:
        """Mapping from each available table to its file or directory name."""
        names = filesystem.list_names(self.spark, self.path)
        return {
            name.removesuffix(suffix).lower(): name
            for suffix in (".csv", ".parquet")
            for name in names
            if name.endswith(suffix)
        }

    def location(self, table: str) -> str:
        if table not in self.file_names:
            raise MissingInputError(f"No {table}.parquet or {table}.csv in {self.path}")
        return filesystem.join(self.path, self.file_names[table])

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally selecting only ``columns``."""
        path = self.location(table)
        if path.endswith(".csv"):
            types = COLUMNS.get(table)
            return read_csv(
                self.spark,
                path,
                types,
                columns,
                self.encoding,
                self.quoted_line_breaks,
                self.lenient,
            )
        df = self.spark.read.parquet(path)
        if any(name != name.lower() for name in df.columns):
            df = df.toDF(*(name.lower() for name in df.columns))
        if columns is None:
            return df
        require_columns(df, columns, table)
        return df.selectExpr(*map(sql.identifier, columns))

    def read_all(
        self, tables: Iterable[str], columns: Mapping[str, Sequence[str]] | None = None
    ) -> dict[str, DataFrame]:
        """Read several tables, keyed by name, selecting only the listed columns for those in ``columns``.

        Schema inference runs a Spark job per table, so the tables are opened concurrently.
        """
        columns_by_table = {
            table: (columns or {}).get(table)
            for table in tables
            if self.location(table)
        }
        dfs = map_concurrently(
            self.spark,
            lambda table: self.read(table, columns_by_table[table]),
            columns_by_table,
        )
        return dict(zip(columns_by_table, dfs))
