"""Data quality audits for the feature build: missing values, history coverage and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import sql
from loanlens.operators.columns import (
    NON_FEATURE_COLUMNS,
    category_columns,
    numeric_columns,
)
from loanlens.operators.joins import left_join_skewed, outer_join_all, union_tagged
from loanlens.operators.matrix import build_array_expression
from loanlens.operators.profile import key_integrity
from loanlens.plans.applications import union_applications
from loanlens.plans.history import BUREAU_BALANCE, FEATURE_FAMILIES, Tables
from loanlens.tables import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    BUREAU_LOAN_ID,
    HISTORY_TABLES,
)


def missingness_by_dataset(enriched_df: DataFrame) -> DataFrame:
    """Return (feature, train_missing_percent, test_missing_percent, unusable) for each model input.

    ``enriched_df`` contains both datasets. An input is unusable if it is missing in every training row.
    """
    numeric_array_expr, numeric_features = build_array_expression(
        enriched_df, numeric_columns(enriched_df), "double"
    )
    categorical_features = category_columns(
        enriched_df, exclude=(*NON_FEATURE_COLUMNS, "dataset")
    )
    placeholders_expr = sql.array(
        (f"nvl2({sql.identifier(name)}, 0, NULL)" for name in categorical_features),
        "double",
    )
    missing_percent_exprs = {
        f"{dataset}_missing_percent": f"try_divide(100D * count_if({predicate} AND missing), count_if({predicate}))"
        for dataset, predicate in (("train", "in_train"), ("test", "NOT in_train"))
    }
    slot_stats_df = (
        enriched_df.selectExpr(
            "dataset = 'train' AS in_train",
            f"concat({placeholders_expr}, {numeric_array_expr}) AS inputs",
        )
        .selectExpr("in_train", "posexplode_outer(inputs) AS (slot, value)")
        .selectExpr("in_train", "slot", "value IS NULL OR isnan(value) AS missing")
        .groupBy("slot")
        .agg(
            *map(F.expr, sql.alias_expressions(missing_percent_exprs)),
            F.expr("bool_or(in_train AND NOT missing) AS usable"),
        )
    )
    names_expr = sql.text_array(categorical_features + numeric_features)
    features_df = enriched_df.sparkSession.sql(
        f"SELECT posexplode({names_expr}) AS (slot, feature)"
    )
    return features_df.join(slot_stats_df, "slot", "left").selectExpr(
        "feature", *missing_percent_exprs, "usable IS NOT TRUE AS unusable"
    )


def coverage_by_family(applications_df: DataFrame, history_tables: Tables) -> DataFrame:
    """Report applicant count, history coverage, and total and maximum record count per dataset and feature family."""
    count_dfs = [
        _count_records_per_applicant(prefix, history_tables)
        for prefix in FEATURE_FAMILIES
    ]
    joined_df = applications_df.select("dataset", APPLICANT_ID).join(
        outer_join_all(count_dfs, APPLICANT_ID), APPLICANT_ID, "left"
    )

    def build_metrics_expr(dataset: str, prefix: str) -> str:
        filter_clause = f"FILTER (WHERE dataset = '{dataset}')"
        return f"""struct(
            '{dataset}' AS dataset, '{prefix}' AS family,
            count(*) {filter_clause} AS applicants, count({prefix}) {filter_clause} AS covered_applicants,
            try_divide(count({prefix}) {filter_clause}, count(*) {filter_clause}) AS coverage,
            coalesce(sum({prefix}) {filter_clause}, 0) AS record_total, coalesce(max({prefix}) {filter_clause}, 0) AS record_max)"""

    report_structs = ", ".join(
        build_metrics_expr(dataset, prefix)
        for dataset in APPLICATION_TABLES
        for prefix in FEATURE_FAMILIES
    )
    return joined_df.selectExpr(f"array({report_structs}) AS report").selectExpr(
        "inline_outer(report)"
    )


def check_referential_integrity(tables: Tables) -> DataFrame:
    """Run ``key_integrity`` on each history table against the applications, or ``bureau`` for ``bureau_balance``."""
    applications_df = union_applications(tables)
    reports = {
        name: (
            key_integrity(tables[name], BUREAU_LOAN_ID, tables["bureau"])
            if name == BUREAU_BALANCE.table
            else key_integrity(tables[name], APPLICANT_ID, applications_df)
        )
        for name in HISTORY_TABLES
    }
    return union_tagged(reports, "table_name")


def _count_records_per_applicant(prefix: str, history_tables: Tables) -> DataFrame:
    """Count each applicant's rows in a family's table, in a column named ``prefix``. Counts are null or absent, never 0."""
    family = FEATURE_FAMILIES[prefix]
    if family is not BUREAU_BALANCE:
        return (
            history_tables[family.table]
            .groupBy(APPLICANT_ID)
            .agg(F.expr(f"count(*) AS {prefix}"))
        )
    loans_df = history_tables["bureau"].select(APPLICANT_ID, BUREAU_LOAN_ID).distinct()
    month_counts_df = (
        history_tables[family.table]
        .groupBy(BUREAU_LOAN_ID)
        .agg(F.expr("count(*) AS months"))
    )
    return (
        left_join_skewed(loans_df, month_counts_df, [BUREAU_LOAN_ID])
        .groupBy(APPLICANT_ID)
        .agg(F.expr(f"sum(months) AS {prefix}"))
    )
