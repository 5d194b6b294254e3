"""Queries that profile, ingest and merge landed CSV files into stored tables, and export to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs.ingest import (
    APPLICATIONS,
    PAYMENTS,
    flag_utf8_damage,
    ingest,
    profile_landing,
    read_dictionary,
)
from loanlens.jobs.project import Project
from loanlens.jobs.refresh import (
    merge_applications,
    merge_payments,
    rescore_after_payments,
)
from loanlens.jobs.scoring import merge_and_deliver
from loanlens.operators.landed_csv import infer_file_types
from loanlens.operators.partitioning import repartition_for_parallelism
from loanlens.plans.history import INSTALLMENTS, describe_features
from loanlens.queries.data_dir import (
    landing_table_path,
    load_serving_model,
    read_training_table,
)
from loanlens.sources import scratch
from loanlens.sources.csv_tables import read_csv, write_csv
from loanlens.sources.landing import filter_csv_files, read_landed_files
from loanlens.tables import APPLICANT_ID

DICTIONARY_ENCODING = "latin1"


def raw_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, shape and missing values of each landed CSV file."""
    return profile_landing(
        spark, landing_table_path(data_dir), scratch.new_scratch_path(spark, "reports")
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file.

    A numeric column inferred as 'string' contains a non-numeric value that would cause the measure to be dropped.
    """
    files_df = filter_csv_files(read_landed_files(spark, landing_table_path(data_dir)))
    return infer_file_types(repartition_for_parallelism(files_df, "file_name"))


def ingest_application_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed application files and return all typed records, flagged as ``accepted`` or quarantined."""
    table = ingest(
        spark,
        APPLICATIONS,
        landing_table_path(data_dir),
        scratch.new_scratch_path(spark, "applications"),
    )
    quarantined_df = table.quarantined().selectExpr(
        "* EXCEPT (reason)", "false AS accepted"
    )
    return (
        table.accepted().selectExpr("*", "true AS accepted").unionByName(quarantined_df)
    )


def ingest_installment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed payment files and return the accepted records."""
    return ingest(
        spark,
        PAYMENTS,
        landing_table_path(data_dir),
        scratch.new_scratch_path(spark, "payments"),
    ).accepted()


def read_dictionary_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data dictionaries as Latin-1 and flag descriptions that lenient UTF-8 decoding would corrupt."""
    dictionary_df = read_dictionary(
        spark, landing_table_path(data_dir), DICTIONARY_ENCODING
    )
    return flag_utf8_damage(dictionary_df, "description")


def feature_dictionary(
    spark: SparkSession, data_dir: str, encoding: str = DICTIONARY_ENCODING
) -> DataFrame:
    """Describe each of the 231 history features using the latest landed data dictionary."""
    return describe_features(
        read_dictionary(spark, landing_table_path(data_dir), encoding)
    )


def export_applications_csv(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Export the training table to CSV with a header and read it back with its original schema."""
    applications = read_training_table(spark, data_dir)
    export_dir = save_to or scratch.new_scratch_path(spark, "export")
    write_csv(applications, export_dir)
    return read_csv(spark, export_dir, dict(applications.dtypes))


def upsert_application_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected landed records into the pending applications and return the result."""
    return merge_applications(
        Project.in_scratch(spark, data_dir), landing_table_path(data_dir)
    ).read()


def refresh_installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed payments into the stored installment features and flag the updated rows as ``refreshed``."""
    table = merge_payments(
        Project.in_scratch(spark, data_dir), landing_table_path(data_dir)
    )
    return table.read().selectExpr(
        APPLICANT_ID, *INSTALLMENTS.rollup.features, "new_payments > 0 AS refreshed"
    )


def refresh_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed applications and payments, and return the updated submission with each applicant's changes."""
    model = load_serving_model(spark, data_dir)
    return merge_and_deliver(
        Project.in_scratch(spark, data_dir), landing_table_path(data_dir), model
    )


def rescore_changed_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending applicant's probability before and after merging the landed payments."""
    model = load_serving_model(spark, data_dir)
    return rescore_after_payments(
        Project.in_scratch(spark, data_dir), landing_table_path(data_dir), model
    ).read()
