"""Data quality queries for the raw tables and the features derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs.quality import (
    TRAINING_TABLE,
    read_emptiest_columns,
    report_quality,
    write_missingness,
)
from loanlens.models.scoring import margin
from loanlens.operators.categories import compute_label_rates
from loanlens.operators.columns import category_columns
from loanlens.operators.joins import union_tagged
from loanlens.operators.profile import class_shares, profile_columns, profile_sample
from loanlens.plans.applications import read_all_applications
from loanlens.plans.audits import (
    coverage_by_family,
    check_referential_integrity,
    missingness_by_dataset,
)
from loanlens.plans.drift import compute_psi_by_feature
from loanlens.plans.history import with_history
from loanlens.queries.data_dir import load_serving_model, read_training_table
from loanlens.session import map_concurrently
from loanlens.sources import filesystem, scratch
from loanlens.sources.raw_folder import RawFolder
from loanlens.tables import APPLICATION_TABLES, HISTORY_TABLES, RAW_TABLES

PROFILE_SAMPLE_ROWS = 10_000


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality report and return each raw table's shape and missing values, plus the training class balance."""
    report_df = report_quality(
        RawFolder(spark, data_dir),
        scratch.new_scratch_path(spark, "reports"),
        RAW_TABLES,
    )
    return (
        report_df.selectExpr("inline(files)", "label_summary")
        .selectExpr(
            "*", f"if(table_name = '{TRAINING_TABLE}', label_summary, NULL) AS labels"
        )
        .select(
            "table_name",
            "rows_profiled",
            "column_count",
            "missing_cells",
            "missing_ratio",
            "labels.*",
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, modelling role and missing percentage of every column in the raw tables."""
    return profile_columns(RawFolder(spark, data_dir).read_all(RAW_TABLES)).drop(
        "row_count"
    )


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the missingness report and read back the 15 training columns with the most missing values."""
    reports_dir = scratch.new_scratch_path(spark, "reports")
    write_missingness(
        profile_columns({TRAINING_TABLE: read_training_table(spark, data_dir)}),
        reports_dir,
    )
    return read_emptiest_columns(spark, reports_dir)


def sampled_table_profile(
    spark: SparkSession, data_dir: str, sample_size: int = PROFILE_SAMPLE_ROWS
) -> DataFrame:
    """Profile missing values in a random sample of at most ``sample_size`` rows from each raw table."""
    raw_folder = RawFolder(spark, data_dir)

    def profile_table(table: str) -> DataFrame:
        path = raw_folder.location(table)
        size_bytes = (
            filesystem.size_in_bytes(spark, path) if path.endswith(".parquet") else None
        )
        return profile_sample(raw_folder.read(table), sample_size, size_bytes)

    profiles = map_concurrently(spark, profile_table, RAW_TABLES)
    return union_tagged(dict(zip(RAW_TABLES, profiles)), "table_name").selectExpr(
        "table_name",
        "rows_profiled",
        "column_count",
        "missing_cells AS missing_cells_in_sample",
        "missing_ratio AS missing_ratio_in_sample",
        f"{sample_size} AS profile_sample_rows",
    )


def class_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of each label value among the labelled training applicants."""
    return class_shares(read_training_table(spark, data_dir))


def label_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution for each value of each categorical column."""
    applications = read_training_table(spark, data_dir)
    return compute_label_rates(applications, category_columns(applications))


def feature_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's missing rate in the training and scoring data; a difference indicates drift."""
    return missingness_by_dataset(
        with_history(*read_all_applications(RawFolder(spark, data_dir)))
    )


def population_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of each feature and the score between training and pending applicants."""
    model = load_serving_model(spark, data_dir)
    features_df = with_history(*read_all_applications(RawFolder(spark, data_dir)))
    return compute_psi_by_feature(
        features_df.withColumn(f"{model.name}_margin", margin(features_df, model))
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applicant coverage and record count skew for each history feature family."""
    return coverage_by_family(*read_all_applications(RawFolder(spark, data_dir)))


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history rows that the feature build drops or double-counts: null keys, orphans and duplicates."""
    return check_referential_integrity(
        RawFolder(spark, data_dir).read_all(
            [*APPLICATION_TABLES.values(), *HISTORY_TABLES]
        )
    )
