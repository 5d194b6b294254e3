"""Queries for individual history feature families and the combined feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs.features import build_feature_tables, stored_history
from loanlens.jobs.project import Project
from loanlens.operators.joins import union_tagged
from loanlens.operators.rollup import Rollup
from loanlens.plans import history
from loanlens.plans.applications import build_preview
from loanlens.sources.raw_folder import RawFolder


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 231 history features as a ``history`` array for each applicant with any history."""
    return history.pack_history(stored_history(Project.in_scratch(spark, data_dir)))


def applicant_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist the feature tables, and return all training and pending applications with ``history``."""
    tables = build_feature_tables(Project.in_scratch(spark, data_dir))
    return union_tagged(
        {dataset: history.pack_history(df) for dataset, df in tables.items()}, "dataset"
    )


def preview_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five training applicants with the lowest IDs, with their ``history``."""
    return build_preview(RawFolder(spark, data_dir))


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's loans at other lenders into 40 features."""
    return history.BUREAU.rollup.apply(_read_history_table(spark, data_dir, "bureau"))


def bureau_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly records per bureau loan, including past-due and unknown status rates."""
    return history.aggregate_loan_status(
        _read_history_table(spark, data_dir, "bureau_balance")
    )


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly statuses by loan and then by applicant into 19 features."""
    tables = RawFolder(spark, data_dir).read_all(
        ["bureau", "bureau_balance"], history.REQUIRED_COLUMNS
    )
    return history.BUREAU_BALANCE.rollup.apply(history.BUREAU_BALANCE.rows(tables))


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's previous applications into a record count and [mean, max, min] of 20 measures."""
    return history.PREVIOUS.rollup.apply_by_measure(
        _read_history_table(spark, data_dir, "previous_application")
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's monthly cash and point-of-sale loan balances into 16 features."""
    return history.POS_CASH.rollup.apply(
        _read_history_table(spark, data_dir, "pos_cash_balance")
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's payments, underpayments and days late into 28 features."""
    return history.INSTALLMENTS.rollup.apply(
        _read_history_table(spark, data_dir, "installments_payments")
    )


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's monthly card balances into a record count and [mean, max, min] of 22 measures."""
    return history.CREDIT_CARD.rollup.apply_by_measure(
        _read_history_table(spark, data_dir, "credit_card_balance")
    )


def numeric_rollup(
    spark: SparkSession,
    data_dir: str,
    table: str = "application_train",
    key: str = "employer_sector",
    prefix: str = "sector",
) -> DataFrame:
    """Compute [mean, max, min] by ``key`` for each numeric or boolean column of ``table``, except IDs and the label."""
    df = RawFolder(spark, data_dir).read(table)
    return Rollup.of_numeric_columns(df, key, prefix).apply_by_measure(df)


def two_level_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by loan and then by applicant, so each previous loan has equal weight."""
    tables = RawFolder(spark, data_dir).read_all(
        ["installments_payments", "previous_application"]
    )
    return history.aggregate_payments_by_loan(*tables.values())


def _read_history_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return RawFolder(spark, data_dir).read(table, history.REQUIRED_COLUMNS[table])
