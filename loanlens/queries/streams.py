"""Queries that run a streaming job over all currently available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.queries.data_dir import (
    landing_table_path,
    request_log_path,
    load_serving_model,
)
from loanlens.sources import filesystem, scratch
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
from loanlens.tables import APPLICANT_ID, BUREAU_LOAN_ID


def stream_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and return each record's probability or first invalid field."""
    return append_record_scores(
        _create_stream_job(spark, request_log_path(data_dir)),
        load_serving_model(spark, data_dir),
    ).final_table()


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's latest score from the request stream and the number of times they were scored."""
    return maintain_latest_scores(
        _create_stream_job(spark, request_log_path(data_dir)),
        load_serving_model(spark, data_dir),
    ).final_table()


def stream_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring volume, rejections and mean predicted risk by hour."""
    return maintain_hourly_summary(
        _create_stream_job(spark, request_log_path(data_dir)),
        load_serving_model(spark, data_dir),
    ).final_table()


def stream_installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each applicant's 28 payment features as payments arrive."""
    payments_path = RawFolder(spark, data_dir).location("installments_payments")
    return maintain_payment_features(
        _create_stream_job(spark, payments_path)
    ).final_table()


def stream_bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the two-level bureau status features as monthly statuses arrive."""
    raw_folder = RawFolder(spark, data_dir)
    bureau = raw_folder.read("bureau", [APPLICANT_ID, BUREAU_LOAN_ID])
    return maintain_bureau_status_features(
        _create_stream_job(spark, raw_folder.location("bureau_balance")), bureau
    ).final_table()


def stream_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update missing-value statistics per file kind and column as CSV files land."""
    return maintain_file_quality(
        _create_stream_job(spark, landing_table_path(data_dir))
    ).final_table()


def _create_stream_job(spark: SparkSession, source_path: str) -> StreamJob:
    scratch_dir = scratch.new_scratch_path(spark, "stream")
    return StreamJob(
        spark,
        source_path,
        filesystem.join(scratch_dir, "output"),
        filesystem.join(scratch_dir, "progress"),
    )
