"""Queries that score pending applicants with the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.jobs.project import Project
from loanlens.jobs.scoring import (
    deliver_submission,
    read_template,
    score_applications_alone,
    store_scores,
)
from loanlens.models.scoring import score
from loanlens.models.store import describe_inputs, load_models, read_model_table
from loanlens.operators.ranking import add_running_total
from loanlens.plans.applications import add_model_inputs
from loanlens.queries.data_dir import (
    SERVING_MODEL,
    load_applications_and_models,
    model_table_path,
    load_serving_model,
)
from loanlens.sources import scratch
from loanlens.tables import APPLICANT_ID


def model_input_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's input features in order, with the number of tree splits on each feature."""
    return describe_inputs(read_model_table(spark, model_table_path(data_dir)))


def batch_score_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the submission template with the serving model's probabilities, joined on applicant ID."""
    model = load_serving_model(spark, data_dir)
    project = Project.in_scratch(spark, data_dir)
    return deliver_submission(project, model, read_template(project))


def score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the score table: a margin and probability per pending applicant and saved model."""
    applications, history, models = load_applications_and_models(
        spark, data_dir, "test"
    )
    return store_scores(
        add_model_inputs(applications, history, models),
        models,
        scratch.new_scratch_path(spark, "scores"),
    )


def score_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every applicant with the saved models that depend only on the application tables."""
    return score_applications_alone(
        Project.in_scratch(spark, data_dir),
        load_models(spark, model_table_path(data_dir)),
    )


def rank_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pending applicants by descending risk, breaking ties by applicant ID."""
    applications, history, [model] = load_applications_and_models(
        spark, data_dir, "test", SERVING_MODEL
    )
    scores = scratch.materialize(
        score(add_model_inputs(applications, history, [model]), model, APPLICANT_ID)
    )
    ranked = add_running_total(scores, [F.desc("margin"), APPLICANT_ID])
    return ranked.selectExpr(APPLICANT_ID, "probability", "position AS risk_rank")
