"""DuckDB SQL for the median imputation and categorical encoding queries."""

from __future__ import annotations

from loanlens.queries.features_sql import (
    APPLICATION_NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    HISTORY_NUMERIC_FEATURES,
    INPUT_CTES,
    NUMERIC_FEATURES,
)


def _pivot(value_expr: str, features: list[str], suffix: str = "") -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (feature = '{name}') AS {name}{suffix}"
        for name in features
    )


FEATURE_MEDIANS = f"""
WITH {INPUT_CTES}
SELECT feature, count(number) AS present_count, median(number) AS median_value, count(number) = 0 AS dropped
FROM (SELECT unnest({NUMERIC_FEATURES}) AS feature) LEFT JOIN (FROM numbers WHERE target IN (0, 1)) USING (feature)
GROUP BY feature"""

FOLD_MEDIANS = f"""
WITH {INPUT_CTES},
wanted AS (SELECT fold, unnest({NUMERIC_FEATURES}) AS feature FROM (SELECT unnest([1, 2, 3]) AS fold)),
dealt AS (FROM numbers JOIN folds USING (dataset, sk_id_curr))
SELECT wanted.fold, wanted.feature, count(number) AS present_count, median(number) AS median_value
FROM wanted LEFT JOIN dealt ON dealt.feature = wanted.feature AND dealt.fold != wanted.fold
GROUP BY wanted.fold, wanted.feature"""

IMPUTE_SCORING_FEATURES = f"""
WITH {INPUT_CTES},
medians AS (SELECT feature, median(number) AS fill FROM numbers WHERE target IN (0, 1) GROUP BY feature),
filled AS (
    SELECT sk_id_curr, feature, list_position({HISTORY_NUMERIC_FEATURES}, feature) AS place,
           if(fill IS NULL, NULL, coalesce(number, fill)) AS number
    FROM numbers LEFT JOIN medians USING (feature) WHERE dataset = 'test')
SELECT sk_id_curr, {_pivot("number", APPLICATION_NUMERIC_FEATURES)},
       list(number ORDER BY place) FILTER (place > 0) AS history
FROM filled GROUP BY sk_id_curr"""

ENCODE_CATEGORIES = f"""
WITH {INPUT_CTES},
dictionary AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS code
    FROM (SELECT DISTINCT feature, category FROM categories WHERE dataset = 'train')),
sizes AS (SELECT feature, count(*) AS size FROM dictionary GROUP BY feature)
SELECT dataset, sk_id_curr, {_pivot("coalesce(code, size, 0)::INT", CATEGORICAL_FEATURES, "_code")}
FROM categories LEFT JOIN dictionary USING (feature, category) LEFT JOIN sizes USING (feature)
GROUP BY dataset, sk_id_curr"""

ENCODE_CATEGORY_RISK = f"""
WITH {INPUT_CTES},
cells AS (
    SELECT * REPLACE (coalesce(fold, 0) AS fold) FROM categories LEFT JOIN folds USING (dataset, sk_id_curr)
    WHERE dataset = 'test' OR target IN (0, 1)),
evidence AS (
    SELECT unnest(list_filter([0, 1, 2, 3], lambda other: other != fold)) AS fold, feature, category, target
    FROM cells WHERE dataset = 'train'),
priors AS (SELECT fold, avg(target) AS prior FROM evidence GROUP BY fold),
matches AS (SELECT fold, feature, category, sum(target) AS positives, count(*) AS matches FROM evidence GROUP BY ALL)
SELECT dataset, sk_id_curr,
       {_pivot("(coalesce(positives, 0) + prior) / (coalesce(matches, 0) + 1)", CATEGORICAL_FEATURES, "_risk")}
FROM cells LEFT JOIN matches USING (fold, feature, category) LEFT JOIN priors USING (fold)
GROUP BY dataset, sk_id_curr"""
