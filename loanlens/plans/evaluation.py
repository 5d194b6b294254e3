"""Evaluate how well saved models and individual features separate defaulters from non-defaulters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import sql
from loanlens.functions.measures import log_loss, probability, round_half_away
from loanlens.models.ensemble import TreeEnsemble
from loanlens.models.scoring import margin_by_tree_count, score
from loanlens.operators.auc import roc_auc
from loanlens.operators.categories import CATEGORY_KEY, unpivot_categories
from loanlens.operators.columns import category_columns
from loanlens.operators.matrix import FeatureMatrix
from loanlens.operators.ranking import add_report_rank, add_running_total
from loanlens.tables import LABEL

# Mathematically equal means can differ by floating-point error; rounding makes them tie.
SCREENING_DECIMALS = 7
NUM_RISK_BANDS = 10


def fill_missing_model_results(
    results_df: DataFrame, models: Sequence[TreeEnsemble]
) -> DataFrame:
    """Ensure the AUC results have a row for each model, even when there were no labelled rows to score."""
    names_expr = sql.text_array(model.name for model in models)
    models_df = results_df.sparkSession.sql(
        f"SELECT explode({names_expr}) AS model_name"
    )
    return models_df.join(results_df, "model_name", "left").fillna(
        0, ["positives", "negatives"]
    )


def compute_risk_bands(
    scored_df: DataFrame, num_bands: int = NUM_RISK_BANDS
) -> DataFrame:
    """Compare predicted and observed default rates per model and band, from labelled (model_name, margin) rows.

    Band 1 is the highest-risk quantile, and rows with tied margins share a band. ``lift`` is the band's default
    rate divided by the overall rate, and ``captured_share`` is the cumulative fraction of defaults in this band
    and all riskier ones. Both are null if there are no defaults.
    """
    margin_counts_df = scored_df.groupBy("model_name", "margin").agg(
        F.count("*").alias("copies"), F.sum(LABEL).alias("defaults")
    )
    ranked_df = add_running_total(
        margin_counts_df, [F.desc("margin")], within=["model_name"], weight="copies"
    )
    band_col = F.expr(
        f"int(1 + {num_bands} * (position - copies) DIV group_total) AS band"
    )
    band_stats_df = ranked_df.groupBy("model_name", band_col).agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(defaults) AS positives"),
        F.expr("sum(defaults) / sum(copies) AS default_rate"),
        F.expr(f"min({probability('margin')}) AS min_probability"),
        F.expr(
            f"sum(copies * {probability('margin')}) / sum(copies) AS mean_probability"
        ),
    )
    model_window = "PARTITION BY model_name"
    return band_stats_df.selectExpr(
        "*",
        f"try_divide(default_rate, sum(positives) OVER ({model_window}) / sum(row_count) OVER ({model_window})) AS lift",
        f"try_divide(sum(positives) OVER ({model_window} ORDER BY band), sum(positives) OVER ({model_window})) AS captured_share",
    )


def auc_by_segment(labelled_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return (feature, category, row_count, positives, mean_probability, auc) per value of each categorical column."""
    segment_columns = category_columns(labelled_df)
    segments_df = unpivot_categories(
        score(labelled_df, model, LABEL, *segment_columns),
        segment_columns,
        LABEL,
        "margin",
    )
    sum_exprs = {"probabilities": f"(positives + negatives) * {probability('score')}"}
    return roc_auc(segments_df, CATEGORY_KEY, "margin", sums=sum_exprs).selectExpr(
        *CATEGORY_KEY,
        "positives + negatives AS row_count",
        "positives",
        "probabilities / (positives + negatives) AS mean_probability",
        "auc",
    )


def auc_by_feature(labelled_matrix: FeatureMatrix) -> DataFrame:
    """Return (feature, present_count, positives, auc, strength), using each feature's non-missing values as scores."""
    auc_df = roc_auc(
        labelled_matrix.present_values(LABEL),
        ["slot"],
        round_half_away("value", SCREENING_DECIMALS),
    )
    return labelled_matrix.per_feature(auc_df).selectExpr(
        "feature",
        "coalesce(positives + negatives, 0) AS present_count",
        "coalesce(positives, 0) AS positives",
        "auc",
        "greatest(auc, 1 - auc) AS strength",
    )


def metrics_by_tree_count(labelled_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return (tree_count, log_loss, auc, is_best) for the first 0, 1, ... trees, traversing the model once per row."""
    margins_col = margin_by_tree_count(labelled_df, model)
    staged_margins_df = labelled_df.select(
        LABEL, F.posexplode_outer(margins_col).alias("tree_count", "margin")
    )
    sum_exprs = {
        "losses": f"positives * {log_loss('score', '1')} + negatives * {log_loss('score', '0')}"
    }
    metrics_df = roc_auc(
        staged_margins_df, ["tree_count"], "margin", sums=sum_exprs
    ).selectExpr("tree_count", "losses / (positives + negatives) AS log_loss", "auc")
    # Round so that equal losses still tie when their floating-point summation order differs.
    ranked_df = add_report_rank(
        metrics_df, "loss_rank", F.expr("round(log_loss, 13)"), "tree_count"
    )
    return ranked_df.selectExpr(
        "tree_count", "log_loss", "auc", "loss_rank = 1 AS is_best"
    )
