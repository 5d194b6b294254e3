"""DuckDB SQL for the scoring queries. The stored trees are traversed with a recursive CTE."""

from __future__ import annotations

from loanlens.queries.features_sql import INPUT_CTES


def scoring_ctes(row_filter: str, model_filter: str = "true") -> str:
    """Build the CTEs that compute ``leaves`` and ``margins`` for the rows and models matching the filters."""
    return f"""
WITH RECURSIVE {INPUT_CTES},
models AS (FROM stored_models WHERE {model_filter}),
fills AS (SELECT model_name, unnest(inputs, recursive := true) FROM models),
nodes AS MATERIALIZED (
    FROM (SELECT model_name, unnest(nodes, max_depth := 2) FROM models) LEFT JOIN fills USING (model_name, feature)),
cells AS MATERIALIZED (FROM numbers WHERE {row_filter} UNION ALL BY NAME FROM categories WHERE {row_filter}),
walk AS (
    SELECT sk_id_curr, unnest((SELECT list((model_name, tree_no, node_no)::STRUCT(
        model_name VARCHAR, tree_no INT, node_no INT)) FROM nodes WHERE node_no = 0), recursive := true)
    FROM enriched WHERE {row_filter}
    UNION ALL
    SELECT sk_id_curr, model_name, tree_no,
           if(if(kind = 'category', list_contains(nodes.categories, category),
                 coalesce(coalesce(number, fill_value) <= threshold, missing_left)), left_no, right_no)
    FROM walk JOIN nodes USING (model_name, tree_no, node_no) JOIN cells USING (sk_id_curr, feature)),
leaves AS (
    SELECT sk_id_curr, model_name, tree_no, leaf_value
    FROM walk JOIN nodes USING (model_name, tree_no, node_no) WHERE feature IS NULL),
margins AS (
    SELECT sk_id_curr, model_name, base_margin + sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS probability
    FROM leaves JOIN models USING (model_name) GROUP BY sk_id_curr, model_name, base_margin)"""


SERVING_MODEL_FILTER = "model_name = 'baseline'"
_PENDING_FILTER = "dataset = 'test'"

SCORE_APPLICANTS = f"{scoring_ctes(_PENDING_FILTER)} SELECT * FROM margins"

BATCH_SCORE_SUBMISSION = f"""{scoring_ctes(_PENDING_FILTER, SERVING_MODEL_FILTER)}
SELECT sk_id_curr, probability AS target FROM sample_submission LEFT JOIN margins USING (sk_id_curr)"""

RANK_APPLICANTS = f"""{scoring_ctes(_PENDING_FILTER, SERVING_MODEL_FILTER)}
SELECT sk_id_curr, probability, row_number() OVER (ORDER BY margin DESC, sk_id_curr) AS risk_rank FROM margins"""

MODEL_INPUT_SCHEMA = """
WITH inputs AS (
    SELECT model_name, feature, min(place) AS place
    FROM (SELECT model_name, unnest(inputs).feature AS feature, generate_subscripts(inputs, 1) AS place
          FROM stored_models)
    GROUP BY model_name, feature),
splits AS (
    SELECT model_name, feature, count(*) AS splits
    FROM (SELECT model_name, unnest(nodes).feature AS feature FROM stored_models) GROUP BY model_name, feature)
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY place))::INT AS input_no, feature,
       (count(*) OVER (PARTITION BY model_name))::INT AS expected_feature_count, coalesce(splits, 0) AS split_count
FROM inputs LEFT JOIN splits USING (model_name, feature)"""
