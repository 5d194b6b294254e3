"""Missing-value counts, updated incrementally as files land."""

from __future__ import annotations

from loanlens.operators.landed_csv import count_missing_by_file_kind
from loanlens.sources.landing import filter_csv_files, stream_landed_files
from loanlens.streaming.job import RunningStream, StreamJob


def maintain_file_quality(job: StreamJob) -> RunningStream:
    """Maintain missing-value counts per file kind and column, processing each landed CSV file once."""
    files_df = filter_csv_files(
        stream_landed_files(job.spark, job.source, job.files_per_batch)
    )
    return job.keep_current(
        count_missing_by_file_kind(files_df),
        "file_quality",
        ["file_kind", "column_name"],
    )
