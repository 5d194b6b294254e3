"""Shared support for streaming jobs: paths, triggers and exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanlens.sources import filesystem
from loanlens.sources.keyed_table import KeyedTable
from loanlens.sources.reports import create_report_frame


class RunningStream(NamedTuple):
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final_table(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads ``source``, writes under ``output`` and checkpoints to ``progress``.

    With a trigger ``interval`` such as '1 minute' the job runs until stopped; without one it processes all
    available data and terminates. On restart, Spark replays the unfinished micro-batch with the same batch
    number. Every write is keyed by that number, so no data is lost or double-counted.
    """

    spark: SparkSession
    source: str
    output: str
    progress: str
    files_per_batch: int | None = None
    interval: str | None = None

    def table(self, name: str, key_columns: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, filesystem.join(self.output, name), key_columns)

    def start(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the query, passing each micro-batch's new or updated rows and 1-based number to ``write_batch``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", self.progress
        )
        return (
            writer.foreachBatch(lambda rows, batch_id: write_batch(rows, batch_id + 1))
            .trigger(**trigger)
            .start()
        )

    def keep_current(
        self, aggregate_df: DataFrame, name: str, key_columns: Sequence[str]
    ) -> RunningStream:
        """Keep a table in sync with a streaming aggregate by upserting the rows that each micro-batch changes."""
        table = self.table(name, key_columns)
        table.upsert(empty_frame_like(aggregate_df), version=0)
        return RunningStream(
            self.start(aggregate_df, partial(upsert_batch, table)), table.read
        )


def empty_frame_like(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema, used as a job's output before any data arrives."""
    return create_report_frame(stream_df.sparkSession, [], stream_df.schema.toDDL())


def upsert_batch(table: KeyedTable, rows: DataFrame, batch_no: int) -> None:
    """Upsert a micro-batch. A replayed batch is not rewritten, but must still execute to commit its state."""
    if not table.upsert(rows, batch_no):
        rows.write.format("noop").mode("overwrite").save()
