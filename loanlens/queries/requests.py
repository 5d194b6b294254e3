"""Queries over the scoring request log, whose sparse JSON records are batch scored with the serving model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs.features import stored_history
from loanlens.jobs.project import Project
from loanlens.jobs.scoring import (
    answer_requests,
    store_aligned_records,
    store_record_scores,
)
from loanlens.models.ensemble import TreeEnsemble
from loanlens.plans.history import pack_history
from loanlens.plans.requests import (
    OK,
    RECORD_KEY,
    compute_field_coverage,
    get_record_results,
)
from loanlens.queries.data_dir import request_log_path, load_serving_model
from loanlens.sources import scratch
from loanlens.sources.requests import read_requests
from loanlens.tables import APPLICANT_ID


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request: its probabilities in record order, or a rejection of the whole request."""
    responses = answer_requests(
        *_load_requests_and_model(spark, data_dir),
        scratch.new_scratch_path(spark, "responses"),
    )
    return responses.drop("model_name", "reason")


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's probability or first invalid field. An invalid record does not affect other records."""
    scores = store_record_scores(
        *_load_requests_and_model(spark, data_dir),
        scratch.new_scratch_path(spark, "records"),
    )
    return get_record_results(scores)


def score_records_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid records after enriching each with its applicant's stored history features."""
    requests, model = _load_requests_and_model(spark, data_dir)
    project = Project.in_scratch(spark, data_dir)
    scores = store_record_scores(
        requests, model, project.output, stored_history(project)
    )
    return scores.where(f"status = '{OK}'").select(
        *RECORD_KEY, APPLICANT_ID, "has_history", "probability"
    )


def align_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records aligned to the model's input schema, without imputation or lookups."""
    inputs = store_aligned_records(
        *_load_requests_and_model(spark, data_dir),
        scratch.new_scratch_path(spark, "records"),
    )
    return pack_history(inputs)


def request_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which model inputs are present, missing or invalid in requests, and which fields scoring ignores."""
    return compute_field_coverage(*_load_requests_and_model(spark, data_dir))


def _load_requests_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TreeEnsemble]:
    return read_requests(spark, request_log_path(data_dir)), load_serving_model(
        spark, data_dir
    )
