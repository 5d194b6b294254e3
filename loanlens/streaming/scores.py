"""Score requests as they arrive. The model is loaded once, before the stream starts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanlens.models.ensemble import TreeEnsemble
from loanlens.plans.requests import (
    validate_records,
    summarize_by_hour,
    get_latest_scores,
    get_record_results,
    get_rejected_records,
    score_validated_records,
)
from loanlens.sources import filesystem
from loanlens.sources.requests import stream_requests
from loanlens.streaming.job import RunningStream, StreamJob, empty_frame_like
from loanlens.tables import APPLICANT_ID


def append_record_scores(job: StreamJob, model: TreeEnsemble) -> RunningStream:
    """Append results to ``scores``, and malformed lines, invalid bodies and invalid records to ``quarantine``."""
    scored_df = _stream_scored_records(job, model)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_df.persist()
        try:
            for name, output_df in (
                ("scores", get_record_results(batch_df)),
                ("quarantine", get_rejected_records(batch_df)),
            ):
                output_df.write.parquet(
                    filesystem.join(job.output, name, f"batch_no={batch_no}"),
                    mode="overwrite",
                )
        finally:
            batch_df.unpersist()

    def read_scores() -> DataFrame:
        results_df = get_record_results(scored_df)
        path = filesystem.join(job.output, "scores")
        if not filesystem.exists(job.spark, path):
            return empty_frame_like(results_df)
        return job.spark.read.schema(results_df.schema).parquet(path).drop("batch_no")

    return RunningStream(job.start(scored_df, write_batch), read_scores)


def maintain_latest_scores(job: StreamJob, model: TreeEnsemble) -> RunningStream:
    """Maintain each applicant's latest score. A late record is counted but never overwrites a newer score."""
    return job.keep_current(
        get_latest_scores(_stream_scored_records(job, model)),
        "latest_scores",
        [APPLICANT_ID],
    )


def maintain_hourly_summary(job: StreamJob, model: TreeEnsemble) -> RunningStream:
    """Maintain hourly volume, rejections and mean risk. A late request updates its event-time hour."""
    timestamped_df = _stream_scored_records(job, model).where("received_at IS NOT NULL")
    return job.keep_current(
        summarize_by_hour(timestamped_df), "request_summary", ["hour_start"]
    )


def _stream_scored_records(job: StreamJob, model: TreeEnsemble) -> DataFrame:
    requests_df = stream_requests(job.spark, job.source, job.files_per_batch)
    return score_validated_records(validate_records(requests_df, model), model)
