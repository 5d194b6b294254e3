"""DuckDB SQL for the evaluation queries. ROC-AUC is computed from the rank sum of the positive class."""

from __future__ import annotations

from loanlens.queries.features_sql import INPUT_CTES, NUMERIC_FEATURES
from loanlens.queries.scoring_sql import SERVING_MODEL_FILTER, scoring_ctes

_LABELLED_FILTER = "target IN (0, 1)"


def _auc_sql(
    source: str, group_keys: str, score_col: str, extra_aggregates: str = ""
) -> str:
    return f"""
    SELECT {group_keys}, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
           (sum(mid_rank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
           {extra_aggregates}
    FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY {score_col})
                    + (count(*) OVER (PARTITION BY {group_keys}, {score_col}) - 1) / 2 AS mid_rank
          FROM {source})
    GROUP BY {group_keys}"""


_LABELLED_MARGINS = "margins JOIN application_train USING (sk_id_curr)"

ROC_AUC = f"""{scoring_ctes(_LABELLED_FILTER)}
SELECT model_name, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM models LEFT JOIN ({_auc_sql(_LABELLED_MARGINS, "model_name", "margin")}) USING (model_name)"""

MODEL_LEADERBOARD = f"""{scoring_ctes(_LABELLED_FILTER)},
by_fold AS ({_auc_sql(f"{_LABELLED_MARGINS} JOIN folds USING (sk_id_curr)", "model_name, fold", "margin")}),
summary AS (
    SELECT model_name, max(auc) FILTER (fold = 1) AS fold_1_auc, max(auc) FILTER (fold = 2) AS fold_2_auc,
           max(auc) FILTER (fold = 3) AS fold_3_auc,
           if(count(auc) = 3, avg(auc), NULL) AS auc_mean, if(count(auc) = 3, stddev_pop(auc), NULL) AS auc_std
    FROM models LEFT JOIN by_fold USING (model_name) GROUP BY model_name)
SELECT *, if(auc_mean IS NULL, NULL, row_number() OVER (ORDER BY auc_mean DESC, model_name))::INT AS model_rank,
       coalesce(model_rank = 1, false) AS is_best
FROM summary"""

RISK_BAND_REPORT = f"""{scoring_ctes(_LABELLED_FILTER)},
banded AS (
    SELECT *, (1 + 10 * (rank() OVER (model ORDER BY margin DESC) - 1) // count(*) OVER model)::INT AS band,
           nullif(avg(target) OVER model, 0) AS overall_rate, nullif(sum(target) OVER model, 0) AS defaults
    FROM {_LABELLED_MARGINS} WINDOW model AS (PARTITION BY model_name))
SELECT model_name, band, count(*) AS row_count, sum(target)::BIGINT AS positives, avg(target) AS default_rate,
       min(probability) AS min_probability, avg(probability) AS mean_probability, avg(target) / overall_rate AS lift,
       sum(sum(target)) OVER (PARTITION BY model_name ORDER BY band) / defaults AS captured_share
FROM banded GROUP BY model_name, band, overall_rate, defaults"""

_SEGMENT_MARGINS = (
    "margins JOIN (FROM categories WHERE dataset = 'train') USING (sk_id_curr)"
)

SEGMENT_AUC = f"""{scoring_ctes(_LABELLED_FILTER, SERVING_MODEL_FILTER)}
SELECT feature, category, positives + negatives AS row_count, positives, mean_probability, auc
FROM ({_auc_sql(_SEGMENT_MARGINS, "feature, category", "margin", "avg(probability) AS mean_probability")})"""

_ROUNDED_SCORES = f"(SELECT *, round(number, 7) + 0 AS score FROM numbers WHERE {_LABELLED_FILTER} AND number IS NOT NULL)"

FEATURE_AUC = f"""
WITH {INPUT_CTES}
SELECT feature, coalesce(positives + negatives, 0) AS present_count, coalesce(positives, 0) AS positives,
       auc, greatest(auc, 1 - auc) AS strength
FROM (SELECT unnest({NUMERIC_FEATURES}) AS feature) LEFT JOIN ({_auc_sql(_ROUNDED_SCORES, "feature", "score")}) USING (feature)"""

_LOG_LOSS = "avg(ln(1 + exp(if(target = 1, -margin, margin)))) AS log_loss"

BOOSTING_CURVE = f"""{scoring_ctes(_LABELLED_FILTER, SERVING_MODEL_FILTER)},
steps AS (
    SELECT sk_id_curr, tree_no AS tree_count, leaf_value AS step FROM leaves
    UNION ALL SELECT sk_id_curr, 0, base_margin FROM margins JOIN models USING (model_name)),
staged AS (
    SELECT tree_count, target, sum(step) OVER (PARTITION BY sk_id_curr ORDER BY tree_count) AS margin
    FROM steps JOIN application_train USING (sk_id_curr))
SELECT tree_count, log_loss, auc, row_number() OVER (ORDER BY log_loss, tree_count) = 1 AS is_best
FROM ({_auc_sql("staged", "tree_count", "margin", _LOG_LOSS)})"""
