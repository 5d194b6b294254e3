"""Merges and streams produce the same tables regardless of input batching, redelivery or restarts."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from loanlens.queries import features, files, requests, streams
from loanlens.queries.data_dir import load_serving_model
from loanlens.sources.raw_folder import RawFolder
from loanlens.streaming.features import (
    maintain_bureau_status_features,
    maintain_payment_features,
)
from loanlens.streaming.job import StreamJob
from loanlens.streaming.quality import maintain_file_quality
from loanlens.streaming.scores import (
    append_record_scores,
    maintain_hourly_summary,
    maintain_latest_scores,
)
from tests.compare import assert_rows_equal, collect_rows


def write_landing_file(landing_dir: Path, rows: list[dict]) -> str:
    landing_dir.mkdir(exist_ok=True)
    for row in rows:
        (landing_dir / row["file_name"]).write_bytes(row["content"])
    return str(landing_dir)


STREAMS = {
    "payments": (
        "installments_payments",
        lambda job, data_dir: maintain_payment_features(job),
        features.installment_features,
        "sk_id_curr",
    ),
    "statuses": (
        "bureau_balance",
        lambda job, data_dir: maintain_bureau_status_features(
            job, RawFolder(job.spark, data_dir).read("bureau")
        ),
        features.bureau_balance_features,
        "sk_id_curr",
    ),
    "records": (
        "scoring_requests",
        lambda job, data_dir: append_record_scores(
            job, load_serving_model(job.spark, data_dir)
        ),
        requests.score_records,
        "request_id record_no",
    ),
    "latest": (
        "scoring_requests",
        lambda job, data_dir: maintain_latest_scores(
            job, load_serving_model(job.spark, data_dir)
        ),
        streams.stream_latest_scores,
        "sk_id_curr",
    ),
    "hourly": (
        "scoring_requests",
        lambda job, data_dir: maintain_hourly_summary(
            job, load_serving_model(job.spark, data_dir)
        ),
        streams.stream_request_summary,
        "hour_start",
    ),
    "files": (
        "raw_files",
        lambda job, data_dir: maintain_file_quality(job),
        streams.stream_file_quality,
        "file_kind column_name",
    ),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_empty_source_directory_produces_empty_table(spark, tiny_dir, tmp_path, stream):
    (tmp_path / "source").mkdir()
    job = StreamJob(
        spark, *(str(tmp_path / name) for name in ("source", "output", "progress"))
    )
    result_df = STREAMS[stream][1](job, tiny_dir).final_table()
    # Each applicant's bureau loan count is populated before any monthly status arrives.
    assert (
        result_df.drop("sk_id_curr", "bureau_balance_record_count")
        .dropna("all")
        .isEmpty()
    )


class FailAfterWritingBatchTwo(StreamJob):
    """Stream job that fails after writing batch 2 but before committing it, so Spark replays the batch."""

    def start(self, updates, write_batch):
        def write_then_fail(batch_df, batch_no):
            write_batch(batch_df, batch_no)
            if batch_no == 2:
                raise RuntimeError("stopped on purpose")

        return super().start(updates, write_then_fail)


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tiny_dir, tmp_path, stream
):
    table_name, start_stream, reference_query, key = STREAMS[stream]
    table = pq.read_table(f"{tiny_dir}/{table_name}.parquet")
    source_dir = tmp_path / (
        "landing" if table_name == "raw_files" else "source.parquet"
    )
    source_dir.mkdir()

    def write_source_rows(name, row_indices):
        if table_name == "raw_files":
            write_landing_file(source_dir, table.take(list(row_indices)).to_pylist())
        else:
            pq.write_table(
                table.take(list(row_indices)), source_dir / f"{name}.parquet"
            )

    job_args = (
        spark,
        str(source_dir),
        str(tmp_path / "output"),
        str(tmp_path / "progress"),
    )
    write_source_rows("a", range(2, len(table), 3))
    write_source_rows("b", range(1, len(table), 3))
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        start_stream(
            FailAfterWritingBatchTwo(*job_args, files_per_batch=1), tiny_dir
        ).final_table()

    redelivered = range(len(table)) if table_name == "scoring_requests" else ()
    write_source_rows("c", [*range(0, len(table), 3), *redelivered])
    assert_rows_equal(
        start_stream(StreamJob(*job_args), tiny_dir).final_table(),
        collect_rows(reference_query(spark, tiny_dir)),
        key,
    )
