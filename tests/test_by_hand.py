"""Test queries against hand-computed results on a synthetic dataset of nine applicants."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from loanlens.plans.applications import build_preview
from loanlens.plans.history import HISTORY_FEATURES
from loanlens.queries import evaluation, features, preparation, quality, scoring
from loanlens.sources.raw_folder import RawFolder
from tests.brute_force import ReferenceModel
from tests.compare import sorted_tuples


def make_stump_model(name: str, *stumps: tuple[float, float, float]) -> tuple:
    """Build a ``stored_models`` row from decision stumps on ``ext_source_2``.

    Each stump is ``(threshold, left_margin, right_margin)``; values at or below the threshold go left.
    """
    nodes = []
    for tree_no, (threshold, *leaves) in enumerate(stumps, 1):
        root = {
            "feature": "ext_source_2",
            "threshold": threshold,
            "left_no": 1,
            "right_no": 2,
            "cover": 2,
        }
        tree = [root, *({"leaf_value": value, "cover": 1} for value in leaves)]
        nodes += [
            node | {"tree_no": tree_no, "node_no": node_no}
            for node_no, node in enumerate(tree)
        ]
    return (
        name,
        0.0,
        [{"feature": "ext_source_2", "kind": "numeric", "fill_value": 0.9}],
        nodes,
    )


# Baseline model margins: 2, 1, -1, 1, -1, -1 for applicants 1 to 6, and -1, 2 for applicants 8 and 9.
TABLES = {
    "application_train": (
        "sk_id_curr target occupation ext_source_2",
        [
            (1, 1, "cook", 0.1),
            (2, 1, "cook", 0.3),
            (3, 1, None, 0.6),
            (4, 0, "cook", 0.3),
        ]
        + [(5, 0, "Clerk", 0.8), (6, 0, None, math.nan), (7, None, "cook", None)],
    ),
    "application_test": (
        "sk_id_curr occupation ext_source_2",
        [(8, "cook", None), (9, "pilot", 0.2)],
    ),
    "sample_submission": ("sk_id_curr", [(8,)]),
    "bureau": ("sk_id_curr sk_id_bureau", [(1, 50), (1, 50), (None, 51), (99, 52)]),
    "bureau_balance": ("sk_id_bureau status", [(50, "1"), (50, "0"), (77, "0")]),
    "previous_application": (
        "sk_id_curr sk_id_prev amt_application amt_credit",
        [(1, 10, 100, 50), (1, 11, 300, 0), (1, 12, 20, 80)],
    ),
    "pos_cash_balance": (
        "sk_id_curr sk_id_prev sk_dpd",
        [(1, 10, 0), (1, 10, 9), (1, 11, math.nan), (8, 13, None)],
    ),
    "installments_payments": (
        "sk_id_curr sk_id_prev days_instalment days_entry_payment",
        [(1, 10, -30, -35), (1, 10, -20, -20), (1, 10, -10, -4), (1, 11, -10, 0)],
    ),
    "credit_card_balance": (
        "sk_id_curr sk_id_prev amt_balance amt_credit_limit_actual amt_payment_current amt_inst_min_regularity",
        [(2, 20, 50, 100, 30, 10), (2, 20, 100, 400, 5, 0)],
    ),
    "stored_models": (
        "model_name base_margin inputs nodes",
        [
            make_stump_model("baseline", (0.5, 1.0, -1.0), (0.2, 1.0, 0.0)),
            make_stump_model("contrary", (0.5, 0.0, 1.0)),
        ],
    ),
}


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


@pytest.fixture(scope="module")
def folder(tiny_dir, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("by-hand")
    for name, (columns, rows) in TABLES.items():
        records = [dict(zip(columns.split(), row)) for row in rows]
        table = pa.Table.from_pylist(
            records, pq.read_schema(f"{tiny_dir}/{name}.parquet")
        )
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


@pytest.fixture
def result(spark, folder):
    """Return a helper that runs a query and returns its filtered, sorted rows wrapped in ``approx``."""

    def run_query(query, condition: str = "true", columns: str = "*") -> list:
        return list(
            map(
                approx,
                sorted_tuples(
                    query(spark, folder).where(condition).select(columns.split())
                ),
            )
        )

    return run_query


def test_history_features_match_stored_baseline_inputs(tiny_dir):
    assert (
        list(HISTORY_FEATURES)
        == list(ReferenceModel.stored(tiny_dir, "baseline").inputs)[25:]
    )


def test_previous_application_features(spark, folder):
    [row] = features.previous_application_features(spark, folder).collect()
    assert (row.previous_record_count, row.previous_amt_application) == (
        3,
        [140, 300, 20],
    )
    assert (row.previous_app_credit_ratio, row.previous_amt_annuity) == (
        [1.125, 2, 0.25],
        [None] * 3,
    )


def test_pos_cash_features(result):
    columns = "sk_id_curr pos_cash_record_count pos_cash_sk_dpd_mean pos_cash_sk_dpd_max pos_cash_sk_dpd_min"
    assert result(features.pos_cash_features, columns=columns) == [
        (1, 3, 4.5, 9, 0),
        (8, 1, None, None, None),
    ]


def test_credit_card_features(spark, folder):
    [row] = features.credit_card_features(spark, folder).collect()
    assert (row.credit_card_limit_use_ratio, row.credit_card_payment_min_ratio) == (
        [0.375, 0.5, 0.25],
        [3, 3, 3],
    )


def test_two_level_rollup_weights_loans_equally(result):
    columns = "loan_record_count loan_days_late_mean_mean loan_days_late_mean_min"
    assert result(features.two_level_payment_rollup, columns=columns) == [(3, 6, 2)]


def test_class_ratio(result):
    assert result(quality.class_ratio) == [(0, 3, 0.5), (1, 3, 0.5)]


def test_label_rate_by_category(result):
    assert result(quality.label_rate_by_category, "feature = 'occupation'") == [
        ("occupation", "Clerk", 1, 1, 0, 0),
        ("occupation", "__MISSING__", 2, 1, 1, 0.5),
        ("occupation", "cook", 4, 1, 2, 0.5),
    ]


def test_feature_missingness(result):
    assert result(
        quality.feature_missingness,
        "feature IN ('car_age', 'ext_source_2', 'pos_cash_sk_dpd_max')",
    ) == [
        ("car_age", 100, 100, True),
        ("ext_source_2", 200 / 7, 50, False),
        ("pos_cash_sk_dpd_max", 600 / 7, 100, False),
    ]


def test_history_coverage(result):
    assert result(
        quality.history_coverage, "family IN ('bureau_balance', 'pos_cash')"
    ) == [
        ("test", "bureau_balance", 2, 0, 0, 0, 0),
        ("test", "pos_cash", 2, 1, 0.5, 1, 1),
        ("train", "bureau_balance", 7, 1, 1 / 7, 2, 2),
        ("train", "pos_cash", 7, 1, 1 / 7, 3, 3),
    ]


def test_key_integrity_report(result):
    assert result(quality.key_integrity_report, "table_name LIKE 'bureau%'") == [
        ("bureau", 4, 1, 1, 1, 2, 1),
        ("bureau_balance", 3, 0, 1, 1, 2, 0),
    ]


def test_encode_categories(result):
    codes = result(
        preparation.encode_categories, "sk_id_curr > 4", "sk_id_curr occupation_code"
    )
    assert codes == [(5, 0), (6, 1), (7, 2), (8, 2), (9, 3)]


def test_encode_category_risk(result):
    """The folds contain applicants (1, 4), (2, 5) and (3, 6), so every prior is 0.5."""
    risks = result(
        preparation.encode_category_risk, columns="sk_id_curr occupation_risk"
    )
    assert risks == [
        (1, 0.75),
        (2, 0.5),
        (3, 0.5),
        (4, 0.75),
        (5, 0.5),
        (6, 0.5),
        (8, 0.625),
        (9, 0.5),
    ]


def test_segment_auc(result):
    assert result(evaluation.segment_auc, "feature = 'occupation'") == [
        ("occupation", "Clerk", 1, 0, sigmoid(-1), None),
        ("occupation", "__MISSING__", 2, 1, sigmoid(-1), 0.5),
        ("occupation", "cook", 3, 2, (sigmoid(2) + 2 * sigmoid(1)) / 3, 0.75),
    ]


def test_feature_auc(result):
    assert result(evaluation.feature_auc, "feature = 'ext_source_2'") == [
        ("ext_source_2", 5, 3, 0.25, 0.75)
    ]


def test_boosting_curve(result):
    correct_loss = -math.log(sigmoid(1))
    incorrect_loss = -math.log(sigmoid(-1))
    assert result(evaluation.boosting_curve) == [
        (0, math.log(2), 0.5, False),
        (1, (4 * correct_loss + 2 * incorrect_loss) / 6, 6 / 9, False),
        (
            2,
            (3 * correct_loss + 2 * incorrect_loss - math.log(sigmoid(2))) / 6,
            6.5 / 9,
            True,
        ),
    ]


def test_model_leaderboard(result):
    assert result(evaluation.model_leaderboard) == [
        ("baseline", 1, 1, 0.5, 5 / 6, math.sqrt(1 / 18), 1, True),
        ("contrary", 0.5, 0, 0.5, 1 / 3, math.sqrt(1 / 18), 2, False),
    ]


def test_risk_band_report(result):
    assert result(evaluation.risk_band_report, "model_name = 'baseline'") == [
        ("baseline", 1, 1, 1, 1, sigmoid(2), sigmoid(2), 2, 1 / 3),
        ("baseline", 2, 2, 1, 0.5, sigmoid(1), sigmoid(1), 1, 2 / 3),
        ("baseline", 6, 3, 1, 1 / 3, sigmoid(-1), sigmoid(-1), 2 / 3, 1),
    ]


def test_rank_applicants(result):
    assert result(scoring.rank_applicants) == [(8, sigmoid(-1), 2), (9, sigmoid(2), 1)]


def test_preview_respects_limit_dataset_and_enriched_flag(spark, folder):
    raw = RawFolder(spark, folder)
    feature_index = HISTORY_FEATURES.index("pos_cash_record_count")
    assert [
        (row.sk_id_curr, row.history[feature_index])
        for row in build_preview(raw, 1, "test").collect()
    ] == [(8, 1)]
    unenriched_df = build_preview(raw, 50_000, enriched=False)
    assert (unenriched_df.count(), unenriched_df.columns) == (
        7,
        raw.read("application_train").columns,
    )
    assert build_preview(raw, 0, enriched=False).isEmpty()
