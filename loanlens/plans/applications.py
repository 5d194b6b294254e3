"""Read loan applications and enrich them with credit history features."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.models.ensemble import TreeEnsemble
from loanlens.operators.columns import nan_to_null
from loanlens.operators.joins import union_tagged
from loanlens.plans.history import Tables, filter_history, read_history, with_history
from loanlens.sources.raw_folder import RawFolder
from loanlens.tables import APPLICANT_ID, APPLICATION_TABLES, LABEL


def read_applications(raw_folder: RawFolder, dataset: str) -> tuple[DataFrame, Tables]:
    """Read the 'train' or 'test' applications and the history tables."""
    tables = read_history(raw_folder, APPLICATION_TABLES[dataset])
    return tables.pop(APPLICATION_TABLES[dataset]), tables


def read_all_applications(raw_folder: RawFolder) -> tuple[DataFrame, Tables]:
    """Read both application tables as a union with a ``dataset`` column, so history is aggregated only once."""
    tables = read_history(raw_folder, *APPLICATION_TABLES.values())
    return union_applications(tables), tables


def union_applications(tables: Tables) -> DataFrame:
    """Union both application tables, setting ``dataset`` to 'train' or 'test'. Test rows have a null label."""
    return union_tagged(
        {dataset: tables[name] for dataset, name in APPLICATION_TABLES.items()},
        "dataset",
    )


def add_model_inputs(
    applications_df: DataFrame, history_tables: Tables, models: Iterable[TreeEnsemble]
) -> DataFrame:
    """Add only the history features used in the models' splits."""
    return with_history(
        applications_df,
        history_tables,
        {name for model in models for name in model.used_features},
    )


def build_preview(
    raw_folder: RawFolder,
    num_rows: int = 5,
    dataset: str = "train",
    enriched: bool = True,
) -> DataFrame:
    """Return the applications with the lowest IDs. History is read and aggregated only up to the last of those IDs."""
    applications_df = raw_folder.read(APPLICATION_TABLES[dataset])
    [max_id] = (
        applications_df.select(APPLICANT_ID)
        .orderBy(APPLICANT_ID)
        .limit(num_rows)
        .agg(F.max(APPLICANT_ID))
        .first()
    )
    id_filter = F.col(APPLICANT_ID) <= F.lit(max_id)
    preview_df = nan_to_null(applications_df.where(id_filter))
    if not enriched:
        return preview_df
    return with_history(
        preview_df,
        filter_history(read_history(raw_folder), lambda df: df.where(id_filter)),
    )


def build_submission(scores_df: DataFrame, template_df: DataFrame | None) -> DataFrame:
    """Return applicant IDs with the probability as the label, left joined onto the template's IDs if one is given."""
    submission_df = scores_df.selectExpr(APPLICANT_ID, f"probability AS {LABEL}")
    return (
        submission_df
        if template_df is None
        else template_df.select(APPLICANT_ID).join(submission_df, APPLICANT_ID, "left")
    )
