"""Preprocessing queries: sampling, fold assignment, imputation, encoding and binning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions import sql
from loanlens.models.presets import BASELINE
from loanlens.operators.categories import (
    ordinal_encode,
    target_encode,
    fit_category_dictionaries,
)
from loanlens.operators.columns import category_columns
from loanlens.operators.joins import union_tagged
from loanlens.operators.matrix import FeatureMatrix
from loanlens.operators.quantiles import (
    NO_FOLD,
    approx_medians,
    exact_medians,
    quantile_bins,
)
from loanlens.operators.sampling import (
    NUM_FOLDS,
    SampleSpec,
    dealt_folds,
    flag_samples,
    flag_stratified_holdout,
    shuffled_folds,
)
from loanlens.plans.applications import (
    union_applications,
    read_all_applications,
    read_applications,
)
from loanlens.plans.history import HISTORY_FEATURES, with_history
from loanlens.plans.studies import ALL_FOLDS, VALIDATION_FRACTION
from loanlens.queries.data_dir import read_labelled_with_history, read_training_table
from loanlens.sources import scratch
from loanlens.sources.raw_folder import RawFolder
from loanlens.sources.stored import store_table
from loanlens.tables import APPLICANT_ID, APPLICATION_TABLES, IS_LABELLED, LABEL

# Sample sizes for quick training, validation, comparison and explanation runs.
QUICK_RUN_SAMPLES = {
    "in_train": SampleSpec(120_000),
    "in_cv": SampleSpec(90_000, source="in_train"),
    "in_compare": SampleSpec(40_000),
    "in_explain_fit": SampleSpec(70_000),
    "in_explained": SampleSpec(5_000, source="in_explain_fit"),
}


def stratified_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each labelled applicant's membership in the exact-size stratified samples used for quick runs."""
    return flag_samples(_read_labels(spark, data_dir), QUICK_RUN_SAMPLES)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled applicants, with a stratified 10% flagged as ``held_out`` for validation."""
    return flag_stratified_holdout(_read_labels(spark, data_dir), VALIDATION_FRACTION)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled applicant to one of three shuffled, stratified folds."""
    return shuffled_folds(_read_labels(spark, data_dir))


def feature_medians(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Compute and save each numeric feature's exact median for scoring, flagging all-null features as ``dropped``."""
    matrix = FeatureMatrix.pack(
        read_labelled_with_history(spark, data_dir), keep=[]
    ).materialize()
    medians_df = exact_medians(matrix).selectExpr(
        "* EXCEPT (fold)", "present_count = 0 AS dropped"
    )
    return store_table(
        medians_df, save_to or scratch.new_scratch_path(spark, "medians")
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric feature's median in a single pass, with a relative rank error of at most 0.001."""
    return approx_medians(
        FeatureMatrix.pack(read_labelled_with_history(spark, data_dir), keep=[])
    )


def fold_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's imputation medians from the other two folds to avoid data leakage."""
    applications, history = read_applications(RawFolder(spark, data_dir), "train")
    matrix = FeatureMatrix.pack(
        with_history(dealt_folds(applications), history), keep=["fold"]
    )
    return exact_medians(matrix.materialize(), ALL_FOLDS)


def impute_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the pending applicants' missing numeric features with medians from the labelled training rows."""
    applications, history = read_all_applications(RawFolder(spark, data_dir))
    matrix = FeatureMatrix.pack(
        with_history(applications, history), keep=["dataset", APPLICANT_ID, LABEL]
    ).materialize()
    medians = dict(
        exact_medians(matrix.where(IS_LABELLED))
        .select("feature", "median_value")
        .collect()
    )
    application_exprs = {
        name: f"numbers[{index}]"
        for index, name in enumerate(matrix.numeric)
        if name not in HISTORY_FEATURES
    }
    history_expr = f"slice(numbers, {len(application_exprs) + 1}, {len(HISTORY_FEATURES)}) AS history"
    return (
        matrix.where("dataset = 'test'")
        .impute(medians)
        .frame.selectExpr(
            APPLICANT_ID, *sql.alias_expressions(application_exprs), history_expr
        )
    )


def encode_categories(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Fit and save category dictionaries on the training rows, then ordinal-encode all applications."""
    tables = RawFolder(spark, data_dir).read_all(APPLICATION_TABLES.values())
    train_df = tables[APPLICATION_TABLES["train"]]
    columns = category_columns(train_df)
    dictionaries = store_table(
        fit_category_dictionaries(train_df, columns),
        save_to or scratch.new_scratch_path(spark, "dictionaries"),
    )
    return ordinal_encode(
        union_applications(tables), ["dataset", APPLICANT_ID], columns, dictionaries
    )


def encode_category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode labelled and pending applications with smoothed default rates, out of fold to avoid leakage."""
    train_df, test_df = (
        RawFolder(spark, data_dir).read_all(APPLICATION_TABLES.values()).values()
    )
    columns = category_columns(train_df)
    datasets = {
        "train": dealt_folds(train_df.select(APPLICANT_ID, LABEL, *columns)),
        "test": test_df.selectExpr(APPLICANT_ID, *columns, f"{NO_FOLD} AS fold"),
    }
    return target_encode(
        union_tagged(datasets, "dataset"), ["dataset", APPLICANT_ID], columns, NUM_FOLDS
    )


def feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each median-imputed numeric feature into at most 64 quantile bins, counting rows and defaults per bin."""
    matrix = FeatureMatrix.pack(
        read_labelled_with_history(spark, data_dir), keep=[LABEL]
    ).materialize()
    medians = dict(exact_medians(matrix).select("feature", "median_value").collect())
    return quantile_bins(matrix.impute(medians), BASELINE.bins)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_training_table(spark, data_dir).select(APPLICANT_ID, LABEL)
