"""Paths and loaders for the tables and models in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.models.ensemble import TreeEnsemble
from loanlens.models.store import load_model, load_models
from loanlens.plans.applications import read_applications
from loanlens.plans.history import Tables, with_history
from loanlens.session import run_concurrently
from loanlens.sources import filesystem
from loanlens.sources.raw_folder import RawFolder
from loanlens.tables import IS_LABELLED

# Saved model names: the model used for serving, and the one that also uses categorical features.
SERVING_MODEL = "baseline"
MIXED_MODEL = "mixed"


def model_table_path(data_dir: str) -> str:
    return filesystem.join(data_dir, "stored_models.parquet")


def request_log_path(data_dir: str) -> str:
    return filesystem.join(data_dir, "scoring_requests.parquet")


def landing_table_path(data_dir: str) -> str:
    return filesystem.join(data_dir, "raw_files.parquet")


def load_serving_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    return load_model(spark, model_table_path(data_dir), SERVING_MODEL)


def read_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawFolder(spark, data_dir).read("application_train")


def read_labelled_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training applications with label 0 or 1, joined with all their history features."""
    applications, history = read_applications(RawFolder(spark, data_dir), "train")
    return with_history(applications.where(IS_LABELLED), history)


def load_applications_and_models(
    spark: SparkSession, data_dir: str, dataset: str, model_name: str | None = None
) -> tuple[DataFrame, Tables, list[TreeEnsemble]]:
    """Load a dataset's applications, the history tables, and the named model (all saved models by default)."""
    models, (applications, history) = run_concurrently(
        spark,
        lambda: load_models(spark, model_table_path(data_dir), model_name),
        lambda: read_applications(RawFolder(spark, data_dir), dataset),
    )
    return applications, history, models
