"""Input and output locations shared by jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from loanlens.sources import filesystem, scratch
from loanlens.sources.raw_folder import RawFolder


@dataclass(frozen=True)
class Project:
    """Locations of the raw tables, derived tables (``store``), and models, predictions and reports (``output``).

    Jobs exchange data only through these folders. If ``enriched`` is false, they train on and score the
    application tables alone, without reading history or stored feature tables.
    """

    raw: RawFolder
    store: str
    output: str
    enriched: bool = True

    @classmethod
    def open(cls, spark: SparkSession, raw: str, store: str, output: str) -> Project:
        return cls(RawFolder(spark, str(raw)), str(store), str(output))

    @classmethod
    def in_scratch(cls, spark: SparkSession, raw: str) -> Project:
        """Create a project with a new, empty store and output under the shared checkpoint folder."""
        scratch_dir = scratch.new_scratch_path(spark, "project")
        return cls.open(
            spark,
            raw,
            filesystem.join(scratch_dir, "store"),
            filesystem.join(scratch_dir, "output"),
        )

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    @property
    def reports(self) -> str:
        return filesystem.join(self.output, "reports")

    def table(self, name: str) -> str:
        return filesystem.join(self.store, name)

    def model(self, name: str = "baseline") -> str:
        return filesystem.join(self.output, "models", name)

    def predictions(self, name: str) -> str:
        return filesystem.join(self.output, "predictions", name)

    def report(self, name: str) -> str:
        return filesystem.join(self.reports, name)
