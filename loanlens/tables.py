"""Schemas, key columns and label column of the lender's raw tables."""

from __future__ import annotations

from collections.abc import Mapping

APPLICANT_ID = "sk_id_curr"
PREVIOUS_LOAN_ID = "sk_id_prev"
BUREAU_LOAN_ID = "sk_id_bureau"
ID_COLUMNS = (APPLICANT_ID, PREVIOUS_LOAN_ID, BUREAU_LOAN_ID)

# 1 if the applicant had payment difficulties, 0 if not.
LABEL = "target"
IS_LABELLED = f"{LABEL} IN (0, 1)"

SEED = 42


def _declare_columns(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


_APPLICATION_FIELDS = {
    **_declare_columns(
        "string",
        """contract_type income_type education_level family_status housing_type occupation
        employer_sector branch_name loan_purpose""",
    ),
    **_declare_columns("boolean", "flag_own_car flag_own_home"),
    **_declare_columns(
        "int",
        "flag_mobile cnt_children region_rating hour_applied days_birth days_employed",
    ),
    **_declare_columns(
        "double",
        """amt_income amt_credit amt_annuity amt_goods_price days_phone_change car_age ext_source_1
        ext_source_2 ext_source_3 region_density home_area home_floors home_age cnt_social_defaults
        cnt_enquiries_month cnt_enquiries_year legacy_grade""",
    ),
}

# Maps each table's column names to SQL types, in schema order. A history table's double columns are its measures.
COLUMNS: Mapping[str, Mapping[str, str]] = {
    "application_train": {APPLICANT_ID: "bigint", LABEL: "int", **_APPLICATION_FIELDS},
    "application_test": {APPLICANT_ID: "bigint", **_APPLICATION_FIELDS},
    "bureau": {
        APPLICANT_ID: "bigint",
        BUREAU_LOAN_ID: "bigint",
        **_declare_columns("string", "credit_state credit_kind"),
        **_declare_columns(
            "double",
            """days_credit credit_day_overdue days_credit_enddate days_enddate_fact
            amt_credit_max_overdue cnt_credit_prolong amt_credit_sum amt_credit_sum_debt
            amt_credit_sum_limit amt_credit_sum_overdue days_credit_update amt_annuity""",
        ),
    },
    "bureau_balance": {
        BUREAU_LOAN_ID: "bigint",
        "months_balance": "double",
        "status": "string",
    },
    "previous_application": {
        PREVIOUS_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        **_declare_columns("string", "contract_type contract_status"),
        "flag_online": "boolean",
        **_declare_columns(
            "double",
            """amt_annuity amt_application amt_credit amt_down_payment amt_goods_price
            hour_appr_process_start nflag_last_appl_in_day rate_down_payment rate_interest_primary
            rate_interest_privileged days_decision sellerplace_area cnt_payment days_first_drawing
            days_first_due days_last_due_1st_version days_last_due days_termination
            nflag_insured_on_approval""",
        ),
    },
    "pos_cash_balance": {
        PREVIOUS_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "contract_status": "string",
        **_declare_columns(
            "double",
            "months_balance cnt_instalment cnt_instalment_future sk_dpd sk_dpd_def",
        ),
    },
    "installments_payments": {
        PREVIOUS_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        **_declare_columns(
            "double",
            """num_instalment_version num_instalment_number days_instalment days_entry_payment
            amt_instalment amt_payment""",
        ),
    },
    "credit_card_balance": {
        PREVIOUS_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        **_declare_columns(
            "double",
            """months_balance amt_balance amt_credit_limit_actual amt_drawings_atm_current
            amt_drawings_current amt_drawings_other_current amt_drawings_pos_current
            amt_inst_min_regularity amt_payment_current amt_payment_total_current
            amt_receivable_principal amt_recivable amt_total_receivable cnt_drawings_atm_current
            cnt_drawings_current cnt_drawings_other_current cnt_drawings_pos_current
            cnt_instalment_mature_cum sk_dpd sk_dpd_def""",
        ),
    },
    "sample_submission": {APPLICANT_ID: "bigint", LABEL: "double"},
}

RAW_TABLES = tuple(COLUMNS)
APPLICATION_TABLES = {"train": "application_train", "test": "application_test"}
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
TEMPLATE_TABLE = "sample_submission"


def columns_of_type(table: str, data_type: str) -> tuple[str, ...]:
    """Return the columns of ``table`` declared with the given SQL type, in schema order."""
    return tuple(
        name
        for name, declared_type in COLUMNS[table].items()
        if declared_type == data_type
    )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
