"""Build the 231 history features by aggregating six credit history tables per applicant.

``tables`` arguments map table names to DataFrames, as returned by ``read_history``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import sql
from loanlens.functions.measures import (
    days_late,
    difference,
    membership_flag,
    safe_ratio,
)
from loanlens.operators.joins import (
    get_semi_join_keys,
    force_sort_merge_join,
    outer_join_all,
)
from loanlens.operators.packing import as_packed_column, value_expressions
from loanlens.operators.rollup import Rollup, join_child_summaries, aggregate_measures
from loanlens.sources.raw_folder import RawFolder
from loanlens.sources.reports import create_report_frame
from loanlens.tables import (
    APPLICANT_ID,
    BUREAU_LOAN_ID,
    HISTORY_TABLES,
    PREVIOUS_LOAN_ID,
    columns_of_type,
    to_ddl,
)

Tables = Mapping[str, DataFrame]

# Monthly bureau statuses: '1' to '5' are delinquency levels and 'X' is unknown.
PAST_DUE_STATUSES = ("1", "2", "3", "4", "5")
UNKNOWN_STATUS = "X"

_MONTH_MEASURES = {
    "months_balance": "months_balance",
    "status_is_dpd": membership_flag("status", PAST_DUE_STATUSES),
    "status_is_unknown": membership_flag("status", [UNKNOWN_STATUS]),
}
_LOAN_STATUS_AGGREGATES = {
    "bb_months_balance_mean": "mean(months_balance)",
    "bb_months_balance_max": "max(months_balance)",
    "bb_months_balance_min": "min(months_balance)",
    "bb_status_is_dpd_mean": "mean(status_is_dpd)",
    "bb_status_is_dpd_sum": "bigint(sum(status_is_dpd))",
    "bb_status_is_unknown_mean": "mean(status_is_unknown)",
}
_PAYMENT_MEASURES = {
    "payment_diff": difference("amt_payment", "amt_instalment"),
    "payment_perc": safe_ratio("amt_payment", "amt_instalment"),
    "days_late": days_late("days_entry_payment", "days_instalment"),
}


@dataclass(frozen=True)
class FeatureFamily:
    """The features derived from one history table."""

    table: str
    rollup: Rollup

    def rows(self, tables: Tables) -> DataFrame:
        """Return the input DataFrame for the rollup."""
        return tables[self.table]


class _BureauBalanceFamily(FeatureFamily):
    """Monthly statuses have no applicant ID, so they are aggregated per loan and then per applicant."""

    def rows(self, tables: Tables) -> DataFrame:
        return join_child_summaries(
            tables["bureau"],
            aggregate_loan_status(tables[self.table]),
            APPLICANT_ID,
            BUREAU_LOAN_ID,
        )


def _build_family(table: str, prefix: str, **derived_measures: str) -> FeatureFamily:
    measures = {name: name for name in columns_of_type(table, "double")}
    return FeatureFamily(
        table, Rollup(APPLICANT_ID, prefix, measures | derived_measures)
    )


BUREAU = _build_family(
    "bureau",
    "bureau",
    debt_credit_ratio=safe_ratio("amt_credit_sum_debt", "amt_credit_sum"),
)
BUREAU_BALANCE = _BureauBalanceFamily(
    "bureau_balance",
    Rollup(
        APPLICANT_ID, "bureau_balance", {name: name for name in _LOAN_STATUS_AGGREGATES}
    ),
)
PREVIOUS = _build_family(
    "previous_application",
    "previous",
    app_credit_ratio=safe_ratio("amt_application", "amt_credit"),
)
POS_CASH = _build_family("pos_cash_balance", "pos_cash")
INSTALLMENTS = _build_family(
    "installments_payments", "installments", **_PAYMENT_MEASURES
)
CREDIT_CARD = _build_family(
    "credit_card_balance",
    "credit_card",
    limit_use_ratio=safe_ratio("amt_balance", "amt_credit_limit_actual"),
    payment_min_ratio=safe_ratio("amt_payment_current", "amt_inst_min_regularity"),
)

FEATURE_FAMILIES = {
    family.rollup.prefix: family
    for family in (
        BUREAU,
        BUREAU_BALANCE,
        PREVIOUS,
        POS_CASH,
        INSTALLMENTS,
        CREDIT_CARD,
    )
}
_PREFIX_BY_FEATURE = {
    name: prefix
    for prefix, family in FEATURE_FAMILIES.items()
    for name in family.rollup.features
}
_COUNT_FEATURES = frozenset(
    family.rollup.count_name for family in FEATURE_FAMILIES.values()
)
HISTORY_FEATURES = tuple(_PREFIX_BY_FEATURE)

REQUIRED_COLUMNS = {
    table: (APPLICANT_ID, *columns_of_type(table, "double")) for table in HISTORY_TABLES
} | {
    "bureau": (APPLICANT_ID, BUREAU_LOAN_ID, *columns_of_type("bureau", "double")),
    "bureau_balance": (BUREAU_LOAN_ID, "months_balance", "status"),
}


def read_history(raw_folder: RawFolder, *extra_tables: str) -> dict[str, DataFrame]:
    """Read the required columns of the six history tables, and all columns of ``extra_tables``."""
    return raw_folder.read_all([*HISTORY_TABLES, *extra_tables], REQUIRED_COLUMNS)


def get_feature_family(feature: str) -> str:
    """Return the family prefix of a history feature, or 'application' for any other model input."""
    return _PREFIX_BY_FEATURE.get(feature, "application")


def describe_features(dictionary_df: DataFrame) -> DataFrame:
    """List each history feature with its position, source, measure, statistic and latest measure description.

    ``dictionary_df`` has columns (file_name, record_no, source_name, column_name, description). Counts have no measure.
    """
    feature_specs = [
        (prefix, measure, statistic)
        for prefix, family in FEATURE_FAMILIES.items()
        for measure, statistic in [
            (None, "count"),
            *product(family.rollup.measures, family.rollup.statistics),
        ]
    ]
    schema = dict(
        feature="string",
        feature_no="int",
        source_name="string",
        measure="string",
        statistic="string",
    )
    rows = (
        dict(zip(schema, (name, index + 1, *feature_specs[index])))
        for index, name in enumerate(HISTORY_FEATURES)
    )
    latest_descriptions_df = (
        dictionary_df.where("description IS NOT NULL")
        .groupBy("source_name", F.expr("column_name AS measure"))
        .agg(F.expr("max(struct(file_name, record_no, description)) AS entry"))
    )
    features_df = create_report_frame(dictionary_df.sparkSession, rows, to_ddl(schema))
    joined_df = features_df.join(
        latest_descriptions_df, ["source_name", "measure"], "left"
    )
    return joined_df.selectExpr(
        *schema, "entry.description", "entry.file_name AS source_file"
    )


def aggregate_loan_status(bureau_balance_df: DataFrame) -> DataFrame:
    """Compute month statistics and past-due and unknown status rates per bureau loan. Supports streaming DataFrames."""
    return aggregate_measures(
        bureau_balance_df, BUREAU_LOAN_ID, _MONTH_MEASURES, _LOAN_STATUS_AGGREGATES
    )


def aggregate_payments_by_loan(
    payments_df: DataFrame, previous_applications_df: DataFrame
) -> DataFrame:
    """Average payment measures per previous loan, then aggregate per applicant, so long loans do not outweigh short ones."""
    mean_exprs = {f"{name}_mean": f"mean({name})" for name in _PAYMENT_MEASURES}
    loan_means_df = aggregate_measures(
        payments_df, PREVIOUS_LOAN_ID, _PAYMENT_MEASURES, mean_exprs
    )
    rollup = Rollup(APPLICANT_ID, "loan", {name: name for name in mean_exprs})
    return rollup.apply(
        join_child_summaries(
            previous_applications_df, loan_means_df, APPLICANT_ID, PREVIOUS_LOAN_ID
        )
    )


def build_history_table(tables: Tables) -> DataFrame:
    """Return one row per applicant with any history, with all features in the packed ``history`` column."""
    features_by_family = _group_features_by_family(HISTORY_FEATURES)
    return outer_join_all(
        _build_packed_families(tables, features_by_family), APPLICANT_ID
    ).select(APPLICANT_ID, _concat_family_arrays(features_by_family))


def with_history(
    applications_df: DataFrame,
    tables: Tables,
    features: Collection[str] = HISTORY_FEATURES,
) -> DataFrame:
    """Add a packed ``history`` column with the history features in ``features``. Data for other features is not read.

    Each family is joined directly to the applications, so all joins reuse the partitioning of the
    aggregations. If a family has no match, its features are null, including the count: unknown is not the same as zero.
    """
    features_by_family = _group_features_by_family(features)
    joined_df = applications_df
    for family_df in _build_packed_families(tables, features_by_family):
        joined_df = joined_df.join(
            force_sort_merge_join(family_df), APPLICANT_ID, "left"
        )
    return joined_df.select(
        applications_df["*"], _concat_family_arrays(features_by_family)
    )


def unpack_history(df: DataFrame) -> DataFrame:
    """Expand ``history`` into one column per feature, using the storage schema: bigint for counts, otherwise double."""
    value_exprs = value_expressions(df)
    count_exprs = {
        name: f"bigint({value_exprs[name]})"
        for name in _COUNT_FEATURES & value_exprs.keys()
    }
    return df.selectExpr(*sql.alias_expressions(value_exprs | count_exprs))


def pack_history(df: DataFrame) -> DataFrame:
    """Replace the individual history feature columns with the packed ``history`` column."""
    other_columns = F.expr(f"* EXCEPT ({', '.join(HISTORY_FEATURES)})")
    return df.select(
        other_columns,
        as_packed_column(
            sql.array(HISTORY_FEATURES, "double"), "history", HISTORY_FEATURES
        ),
    )


def filter_history(
    tables: Tables, filter_applicants: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Restrict the history tables to a subset of applicants, given a filter for any table with an applicant ID."""
    filtered_tables = {
        name: filter_applicants(tables[name])
        for name in HISTORY_TABLES
        if name != "bureau_balance"
    }
    bureau_balance_df = tables["bureau_balance"].join(
        get_semi_join_keys(filtered_tables["bureau"], BUREAU_LOAN_ID),
        BUREAU_LOAN_ID,
        "left_semi",
    )
    return filtered_tables | {"bureau_balance": bureau_balance_df}


def _group_features_by_family(features: Collection[str]) -> dict[str, list[str]]:
    """Group the requested features by family prefix, in canonical order."""
    requested, features_by_family = set(features), {}
    for name, prefix in _PREFIX_BY_FEATURE.items():
        if name in requested:
            features_by_family.setdefault(prefix, []).append(name)
    return features_by_family


def _build_packed_families(
    tables: Tables, features_by_family: Mapping[str, list[str]]
) -> list[DataFrame]:
    families = map(FEATURE_FAMILIES.get, features_by_family)
    return [
        family.rollup.apply_packed(
            family.rows(tables), features_by_family[family.rollup.prefix]
        )
        for family in families
    ]


def _concat_family_arrays(features_by_family: Mapping[str, list[str]]) -> Column:
    array_exprs = [
        f"coalesce({prefix}, array_repeat(double(NULL), {len(names)}))"
        for prefix, names in features_by_family.items()
    ]
    history_expr = (
        f"concat({', '.join(array_exprs)})" if array_exprs else sql.array([], "double")
    )
    return as_packed_column(
        history_expr,
        "history",
        (name for names in features_by_family.values() for name in names),
    )
