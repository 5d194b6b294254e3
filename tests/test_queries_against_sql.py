"""Compare every query that can be expressed in SQL with its reference statement run in DuckDB."""

from __future__ import annotations

import pytest

from loanlens.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    files,
    files_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    streams,
)
from tests.compare import assert_rows_equal, run_sql

CASES = [
    (features.history_features, features_sql.HISTORY_FEATURES, "sk_id_curr"),
    (
        features.applicant_feature_tables,
        features_sql.APPLICANT_FEATURE_TABLES,
        "dataset sk_id_curr",
    ),
    (features.preview_applications, features_sql.PREVIEW_APPLICATIONS, "sk_id_curr"),
    (features.bureau_features, features_sql.BUREAU_FEATURES, "sk_id_curr"),
    (features.bureau_loan_status, features_sql.BUREAU_LOAN_STATUS, "sk_id_bureau"),
    (
        features.bureau_balance_features,
        features_sql.BUREAU_BALANCE_FEATURES,
        "sk_id_curr",
    ),
    (
        features.previous_application_features,
        features_sql.PREVIOUS_APPLICATION_FEATURES,
        "sk_id_curr",
    ),
    (features.pos_cash_features, features_sql.POS_CASH_FEATURES, "sk_id_curr"),
    (features.installment_features, features_sql.INSTALLMENT_FEATURES, "sk_id_curr"),
    (features.credit_card_features, features_sql.CREDIT_CARD_FEATURES, "sk_id_curr"),
    (features.numeric_rollup, features_sql.NUMERIC_ROLLUP, "employer_sector"),
    (
        features.two_level_payment_rollup,
        features_sql.TWO_LEVEL_PAYMENT_ROLLUP,
        "sk_id_curr",
    ),
    (quality.data_quality_report, quality_sql.DATA_QUALITY_REPORT, "table_name"),
    (quality.column_profile, quality_sql.COLUMN_PROFILE, "table_name column_name"),
    (quality.top_missing_columns, quality_sql.TOP_MISSING_COLUMNS, "missing_rank"),
    (quality.class_ratio, quality_sql.CLASS_RATIO, "target"),
    (
        quality.label_rate_by_category,
        quality_sql.LABEL_RATE_BY_CATEGORY,
        "feature category",
    ),
    (quality.feature_missingness, quality_sql.FEATURE_MISSINGNESS, "feature"),
    (quality.history_coverage, quality_sql.HISTORY_COVERAGE, "dataset family"),
    (quality.key_integrity_report, quality_sql.KEY_INTEGRITY_REPORT, "table_name"),
    (files.export_applications_csv, files_sql.EXPORT_APPLICATIONS_CSV, "sk_id_curr"),
    (preparation.feature_medians, preparation_sql.FEATURE_MEDIANS, "feature"),
    (preparation.fold_medians, preparation_sql.FOLD_MEDIANS, "fold feature"),
    (
        preparation.impute_scoring_features,
        preparation_sql.IMPUTE_SCORING_FEATURES,
        "sk_id_curr",
    ),
    (
        preparation.encode_categories,
        preparation_sql.ENCODE_CATEGORIES,
        "dataset sk_id_curr",
    ),
    (
        preparation.encode_category_risk,
        preparation_sql.ENCODE_CATEGORY_RISK,
        "dataset sk_id_curr",
    ),
    (scoring.model_input_schema, scoring_sql.MODEL_INPUT_SCHEMA, "model_name input_no"),
    (scoring.batch_score_submission, scoring_sql.BATCH_SCORE_SUBMISSION, "sk_id_curr"),
    (scoring.score_applicants, scoring_sql.SCORE_APPLICANTS, "sk_id_curr model_name"),
    (scoring.rank_applicants, scoring_sql.RANK_APPLICANTS, "sk_id_curr"),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC, "model_name"),
    (evaluation.model_leaderboard, evaluation_sql.MODEL_LEADERBOARD, "model_name"),
    (evaluation.risk_band_report, evaluation_sql.RISK_BAND_REPORT, "model_name band"),
    (evaluation.segment_auc, evaluation_sql.SEGMENT_AUC, "feature category"),
    (evaluation.feature_auc, evaluation_sql.FEATURE_AUC, "feature"),
    (evaluation.boosting_curve, evaluation_sql.BOOSTING_CURVE, "tree_count"),
    (
        streams.stream_installment_features,
        features_sql.INSTALLMENT_FEATURES,
        "sk_id_curr",
    ),
    (
        streams.stream_bureau_balance_features,
        features_sql.BUREAU_BALANCE_FEATURES,
        "sk_id_curr",
    ),
]


@pytest.mark.parametrize(
    ("query", "statement", "key"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_matches_reference_sql(spark, data_dir, query, statement, key):
    expected = run_sql(data_dir, statement)
    assert_rows_equal(query(spark, data_dir), expected, key)
