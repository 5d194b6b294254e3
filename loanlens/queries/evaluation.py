"""Evaluation metrics for saved models and individual features on the labelled applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs.comparison import read_comparison, write_comparison
from loanlens.models.ensemble import TreeEnsemble
from loanlens.models.scoring import score_with_models
from loanlens.models.validation import fold_scores
from loanlens.operators import auc
from loanlens.operators.matrix import FeatureMatrix
from loanlens.operators.sampling import count_classes, dealt_folds
from loanlens.plans.applications import add_model_inputs
from loanlens.plans.evaluation import (
    auc_by_feature,
    auc_by_segment,
    fill_missing_model_results,
    metrics_by_tree_count,
    compute_risk_bands,
)
from loanlens.plans.studies import ALL_FOLDS
from loanlens.queries.data_dir import (
    SERVING_MODEL,
    load_applications_and_models,
    read_labelled_with_history,
)
from loanlens.sources import scratch
from loanlens.tables import IS_LABELLED, LABEL


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of each saved model."""
    labelled_df, models = _load_labelled_inputs(spark, data_dir)
    return fill_missing_model_results(
        auc.roc_auc(
            score_with_models(labelled_df, models, LABEL), ["model_name"], "margin"
        ),
        models,
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each saved model's ROC-AUC with guaranteed bounds, without ranking the rows."""
    labelled_df, models = _load_labelled_inputs(spark, data_dir)
    bounds_df = auc.bounded_roc_auc(
        score_with_models(labelled_df, models, LABEL), ["model_name"], "margin"
    )
    return fill_missing_model_results(bounds_df, models)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved models by mean ROC-AUC over three stratified folds, writing the report and reading it back."""
    applications, history, models = load_applications_and_models(
        spark, data_dir, "train"
    )
    scored_df = score_with_models(
        add_model_inputs(dealt_folds(applications), history, models),
        models,
        LABEL,
        "fold",
    )
    scores = fold_scores(scored_df, [model.name for model in models], ALL_FOLDS)
    reports_dir = scratch.new_scratch_path(spark, "reports")
    write_comparison(
        spark, reports_dir, scores, rows_used=sum(count_classes(applications))
    )
    return read_comparison(spark, reports_dir).selectExpr(
        "model_name",
        *(f"fold_{fold}_auc" for fold in ALL_FOLDS),
        "cv_auc_mean AS auc_mean",
        "cv_auc_std AS auc_std",
        "model_rank",
        "model_rank <=> 1 AS is_best",
    )


def risk_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved model's predicted and observed default rates and cumulative capture rate by risk decile."""
    labelled_df, models = _load_labelled_inputs(spark, data_dir)
    return compute_risk_bands(score_with_models(labelled_df, models, LABEL))


def segment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's mean probability and exact ROC-AUC for each value of each categorical feature."""
    labelled_df, [model] = _load_labelled_inputs(spark, data_dir, SERVING_MODEL)
    return auc_by_segment(labelled_df, model)


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC-AUC of each numeric feature."""
    return auc_by_feature(
        FeatureMatrix.pack(read_labelled_with_history(spark, data_dir), keep=[LABEL])
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's log loss and ROC-AUC after each tree, to help choose the number of trees."""
    labelled_df, [model] = _load_labelled_inputs(spark, data_dir, SERVING_MODEL)
    return metrics_by_tree_count(labelled_df, model)


def _load_labelled_inputs(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> tuple[DataFrame, list[TreeEnsemble]]:
    applications, history, models = load_applications_and_models(
        spark, data_dir, "train", model_name
    )
    return add_model_inputs(applications.where(IS_LABELLED), history, models), models
