"""DuckDB SQL for the feature queries, and fragments shared with the other SQL modules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from loanlens.tables import COLUMNS, columns_of_type

_STATISTICS = {"mean": "avg", "max": "max", "min": "min"}
_APPLICATION_FIELDS = {
    name: dtype
    for name, dtype in COLUMNS["application_test"].items()
    if name != "sk_id_curr"
}

CATEGORICAL_FEATURES = [
    name for name, dtype in _APPLICATION_FIELDS.items() if dtype == "string"
]
APPLICATION_NUMERIC_FEATURES = [
    name for name, dtype in _APPLICATION_FIELDS.items() if dtype != "string"
]


def clean(table: str) -> str:
    """Return a subquery over ``table`` that replaces NaN with null.

    NaN is detected by casting to a string: DuckDB evaluates ``isnan`` from Parquet statistics, which exclude NaN.
    """
    double_cols = columns_of_type(table, "double")
    replacements = ", ".join(
        f"if({name}::VARCHAR LIKE '%nan', NULL, {name}) AS {name}"
        for name in double_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def _scalar_aggregates(prefix: str, measures: Iterable[str]) -> dict[str, str]:
    return {f"{prefix}_record_count": "count(*)"} | {
        f"{prefix}_{measure}_{name}": f"{function}({measure}::DOUBLE)"
        for measure in measures
        for name, function in _STATISTICS.items()
    }


def _array_aggregates(prefix: str, measures: Iterable[str]) -> dict[str, str]:
    return {f"{prefix}_record_count": "count(*)"} | {
        f"{prefix}_{m}": f"[avg({m}::DOUBLE), max({m}::DOUBLE), min({m}::DOUBLE)]"
        for m in measures
    }


def _group_by_sql(
    source: str, aggregates: Mapping[str, str], key: str = "sk_id_curr"
) -> str:
    columns = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in aggregates.items()
    )
    return f"SELECT {key}, {columns} FROM ({source}) WHERE {key} IS NOT NULL GROUP BY {key}"


BUREAU_LOAN_STATUS = f"""
SELECT sk_id_bureau,
       avg(months_balance) AS bb_months_balance_mean,
       max(months_balance) AS bb_months_balance_max,
       min(months_balance) AS bb_months_balance_min,
       count(*) FILTER (status IN ('1', '2', '3', '4', '5')) / count(*) AS bb_status_is_dpd_mean,
       count(*) FILTER (status IN ('1', '2', '3', '4', '5')) AS bb_status_is_dpd_sum,
       count(*) FILTER (status = 'X') / count(*) AS bb_status_is_unknown_mean
FROM {clean("bureau_balance")} WHERE sk_id_bureau IS NOT NULL GROUP BY sk_id_bureau"""

_FAMILY_SOURCE_SQL = {
    "bureau": f"SELECT *, amt_credit_sum_debt / nullif(amt_credit_sum, 0) AS debt_credit_ratio FROM {clean('bureau')}",
    "bureau_balance": f"SELECT * FROM bureau LEFT JOIN ({BUREAU_LOAN_STATUS}) USING (sk_id_bureau)",
    "previous": f"""
        SELECT *, amt_application / nullif(amt_credit, 0) AS app_credit_ratio FROM {clean("previous_application")}""",
    "pos_cash": f"SELECT * FROM {clean('pos_cash_balance')}",
    "installments": f"""
        SELECT *, amt_payment - amt_instalment AS payment_diff,
               amt_payment / nullif(amt_instalment, 0) AS payment_perc,
               CASE WHEN days_entry_payment < days_instalment THEN 0
                    ELSE days_entry_payment - days_instalment END AS days_late
        FROM {clean("installments_payments")}""",
    "credit_card": f"""
        SELECT *, amt_balance / nullif(amt_credit_limit_actual, 0) AS limit_use_ratio,
               amt_payment_current / nullif(amt_inst_min_regularity, 0) AS payment_min_ratio
        FROM {clean("credit_card_balance")}""",
}
_MEASURES = {
    "bureau": [*columns_of_type("bureau", "double"), "debt_credit_ratio"],
    "bureau_balance": [
        "bb_months_balance_mean",
        "bb_months_balance_max",
        "bb_months_balance_min",
        "bb_status_is_dpd_mean",
        "bb_status_is_dpd_sum",
        "bb_status_is_unknown_mean",
    ],
    "previous": [
        *columns_of_type("previous_application", "double"),
        "app_credit_ratio",
    ],
    "pos_cash": columns_of_type("pos_cash_balance", "double"),
    "installments": [
        *columns_of_type("installments_payments", "double"),
        "payment_diff",
        "payment_perc",
        "days_late",
    ],
    "credit_card": [
        *columns_of_type("credit_card_balance", "double"),
        "limit_use_ratio",
        "payment_min_ratio",
    ],
}
_FAMILY_ROLLUP_SQL = {
    prefix: _group_by_sql(
        _FAMILY_SOURCE_SQL[prefix], _scalar_aggregates(prefix, _MEASURES[prefix])
    )
    for prefix in _FAMILY_SOURCE_SQL
}

HISTORY_NUMERIC_FEATURES = [
    name
    for prefix, measures in _MEASURES.items()
    for name in _scalar_aggregates(prefix, measures)
]
NUMERIC_FEATURES = APPLICATION_NUMERIC_FEATURES + HISTORY_NUMERIC_FEATURES

_FIRST_FAMILY, *_OTHER_FAMILIES = _FAMILY_ROLLUP_SQL.values()
UNPACKED_HISTORY = f"SELECT * FROM ({_FIRST_FAMILY})" + "".join(
    f"\nFULL JOIN ({family}) USING (sk_id_curr)" for family in _OTHER_FAMILIES
)
_HISTORY_ARRAY = (
    f"[{', '.join(f'{name}::DOUBLE' for name in HISTORY_NUMERIC_FEATURES)}] AS history"
)

APPLICATIONS = f"""
SELECT 'train' AS dataset, * FROM {clean("application_train")}
UNION ALL BY NAME SELECT 'test' AS dataset, * FROM {clean("application_test")}"""

# Shared CTEs: the enriched applications, their features in long format, and folds assigned round-robin by ID.
INPUT_CTES = f"""
enriched AS MATERIALIZED (SELECT * FROM ({APPLICATIONS}) LEFT JOIN ({UNPACKED_HISTORY}) USING (sk_id_curr)),
numbers AS (
    SELECT dataset, sk_id_curr, target, unnest({NUMERIC_FEATURES}) AS feature,
           unnest([{", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)}]) AS number
    FROM enriched),
categories AS (
    SELECT dataset, sk_id_curr, target, unnest({CATEGORICAL_FEATURES}) AS feature,
           unnest([{", ".join(f"coalesce({name}, '__MISSING__')" for name in CATEGORICAL_FEATURES)}]) AS category
    FROM ({APPLICATIONS})),
folds AS (
    SELECT 'train' AS dataset, sk_id_curr,
           ((row_number() OVER (PARTITION BY target ORDER BY sk_id_curr) - 1) % 3 + 1)::INT AS fold
    FROM application_train WHERE target IN (0, 1))"""

BUREAU_FEATURES = _FAMILY_ROLLUP_SQL["bureau"]
BUREAU_BALANCE_FEATURES = _FAMILY_ROLLUP_SQL["bureau_balance"]
PREVIOUS_APPLICATION_FEATURES = _group_by_sql(
    _FAMILY_SOURCE_SQL["previous"], _array_aggregates("previous", _MEASURES["previous"])
)
POS_CASH_FEATURES = _FAMILY_ROLLUP_SQL["pos_cash"]
INSTALLMENT_FEATURES = _FAMILY_ROLLUP_SQL["installments"]
CREDIT_CARD_FEATURES = _group_by_sql(
    _FAMILY_SOURCE_SQL["credit_card"],
    _array_aggregates("credit_card", _MEASURES["credit_card"]),
)
NUMERIC_ROLLUP = _group_by_sql(
    clean("application_train"),
    _array_aggregates("sector", APPLICATION_NUMERIC_FEATURES),
    "employer_sector",
)

TWO_LEVEL_PAYMENT_ROLLUP = _group_by_sql(
    f"""SELECT * FROM previous_application LEFT JOIN (
            SELECT sk_id_prev, avg(payment_diff) AS payment_diff_mean, avg(payment_perc) AS payment_perc_mean,
                   avg(days_late) AS days_late_mean
            FROM ({_FAMILY_SOURCE_SQL["installments"]}) GROUP BY sk_id_prev) USING (sk_id_prev)""",
    _scalar_aggregates(
        "loan", ["payment_diff_mean", "payment_perc_mean", "days_late_mean"]
    ),
)

HISTORY_FEATURES = f"SELECT sk_id_curr, {_HISTORY_ARRAY} FROM ({UNPACKED_HISTORY})"

APPLICANT_FEATURE_TABLES = f"""
WITH {INPUT_CTES}
SELECT dataset, {", ".join(COLUMNS["application_train"])}, {_HISTORY_ARRAY} FROM enriched"""

PREVIEW_APPLICATIONS = f"""
SELECT * EXCLUDE (dataset) FROM ({APPLICANT_FEATURE_TABLES}) WHERE dataset = 'train' ORDER BY sk_id_curr LIMIT 5"""
