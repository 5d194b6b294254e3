"""DuckDB SQL for the data quality queries."""

from __future__ import annotations

from loanlens.queries.features_sql import (
    APPLICATIONS,
    CATEGORICAL_FEATURES,
    INPUT_CTES,
    NUMERIC_FEATURES,
    clean,
)
from loanlens.tables import COLUMNS, HISTORY_TABLES

_COLUMN_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, unnest({list(columns)}) AS column_name,
               unnest(range(1, {len(columns) + 1}))::INT AS column_no, unnest({list(columns.values())}) AS data_type,
               unnest([{", ".join(f"count(*) - count({name})" for name in columns)}]) AS missing_count
        FROM {clean(table)}"""
    for table, columns in COLUMNS.items()
)

COLUMN_PROFILE = f"""
SELECT table_name, column_name, column_no, data_type,
       CASE WHEN starts_with(column_name, 'sk_id_') THEN 'id' WHEN column_name = 'target' THEN 'label'
            WHEN data_type = 'string' THEN 'category' ELSE 'numeric' END AS column_role,
       missing_count, 100 * missing_count / nullif(row_count, 0) AS missing_percent
FROM ({_COLUMN_COUNTS})"""

DATA_QUALITY_REPORT = f"""
WITH shapes AS (
    SELECT table_name, max(row_count) AS rows_profiled, count(*)::INT AS column_count,
           sum(missing_count)::BIGINT AS missing_cells,
           coalesce(sum(missing_count) / nullif(sum(row_count), 0), 0) AS missing_ratio
    FROM ({_COLUMN_COUNTS}) GROUP BY table_name),
balance AS (
    SELECT 'application_train' AS table_name,
           count(*) FILTER (target = 0) AS target_0_count, count(*) FILTER (target = 1) AS target_1_count,
           target_0_count / greatest(count(*), 1) AS target_0_ratio,
           target_1_count / greatest(count(*), 1) AS target_1_ratio
    FROM application_train)
SELECT * FROM shapes LEFT JOIN balance USING (table_name)"""

TOP_MISSING_COLUMNS = f"""
SELECT (row_number() OVER (ORDER BY missing_percent DESC, column_name))::INT AS missing_rank,
       column_name, missing_percent
FROM ({COLUMN_PROFILE}) WHERE table_name = 'application_train' AND missing_percent IS NOT NULL
QUALIFY missing_rank <= 15"""

CLASS_RATIO = """
SELECT target, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS ratio
FROM application_train WHERE target IS NOT NULL GROUP BY target"""

LABEL_RATE_BY_CATEGORY = f"""
WITH {INPUT_CTES}
SELECT feature, category, count(*) AS row_count, count(*) FILTER (target = 0) AS target_0_count,
       count(*) FILTER (target = 1) AS target_1_count, target_1_count / row_count AS target_1_ratio
FROM categories WHERE dataset = 'train' GROUP BY feature, category"""

FEATURE_MISSINGNESS = f"""
WITH {INPUT_CTES},
cells AS (
    SELECT dataset, unnest({CATEGORICAL_FEATURES + NUMERIC_FEATURES}) AS feature,
           unnest([{", ".join(f"{name} IS NULL" for name in CATEGORICAL_FEATURES + NUMERIC_FEATURES)}]) AS missing
    FROM enriched)
SELECT feature,
       100 * avg(missing::INT) FILTER (dataset = 'train') AS train_missing_percent,
       100 * avg(missing::INT) FILTER (dataset = 'test') AS test_missing_percent,
       count(*) FILTER (dataset = 'train' AND NOT missing) = 0 AS unusable
FROM (SELECT unnest({CATEGORICAL_FEATURES + NUMERIC_FEATURES}) AS feature) LEFT JOIN cells USING (feature) GROUP BY feature"""

HISTORY_COVERAGE = f"""
WITH records AS (
    SELECT 'bureau' AS family, sk_id_curr FROM bureau
    UNION ALL SELECT 'bureau_balance', sk_id_curr
        FROM (SELECT DISTINCT sk_id_curr, sk_id_bureau FROM bureau) JOIN bureau_balance USING (sk_id_bureau)
    UNION ALL SELECT 'previous', sk_id_curr FROM previous_application
    UNION ALL SELECT 'pos_cash', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'installments', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'credit_card', sk_id_curr FROM credit_card_balance),
covered AS (
    SELECT dataset, family, count(*) AS records FROM ({APPLICATIONS}) JOIN records USING (sk_id_curr)
    GROUP BY dataset, family, sk_id_curr),
cells AS (
    SELECT *, unnest(['bureau', 'bureau_balance', 'previous', 'pos_cash', 'installments', 'credit_card']) AS family
    FROM (SELECT 'train' AS dataset, count(*) AS applicants FROM application_train
          UNION ALL SELECT 'test', count(*) FROM application_test))
SELECT dataset, family, applicants, count(records) AS covered_applicants,
       count(records) / nullif(applicants, 0) AS coverage,
       coalesce(sum(records), 0)::BIGINT AS record_total, coalesce(max(records), 0) AS record_max
FROM cells LEFT JOIN covered USING (dataset, family) GROUP BY dataset, family, applicants"""

_PARENT_TABLES = dict.fromkeys(HISTORY_TABLES, ("sk_id_curr", f"({APPLICATIONS})")) | {
    "bureau_balance": ("sk_id_bureau", "bureau")
}

KEY_INTEGRITY_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({foreign_key}) AS null_key_rows,
               count({foreign_key}) FILTER (orphan) AS orphan_rows, count(DISTINCT {foreign_key}) FILTER (orphan) AS orphan_keys,
               count(DISTINCT {foreign_key}) AS distinct_keys,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows
        FROM (SELECT {foreign_key}, {foreign_key} NOT IN (SELECT {foreign_key} FROM {parent_table}) AS orphan FROM {table})"""
    for table, (foreign_key, parent_table) in _PARENT_TABLES.items()
)
