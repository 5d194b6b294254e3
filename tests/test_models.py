"""Test model training, persistence, scoring and explanation on synthetic applicants with known risk."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import GBTClassifier

from loanlens.errors import MissingInputError, SchemaError
from loanlens.kernels.trees import Leaf, ModelInput, Split, walk_breadth_first
from loanlens.models import store
from loanlens.models.boosting import Trial, fit, fit_trials, to_ensemble
from loanlens.models.encoding import VectorEncoding
from loanlens.models.ensemble import TreeEnsemble
from loanlens.models.presets import Preset
from loanlens.models.scoring import score, score_with_models
from loanlens.models.store import describe_inputs, load_model, load_models, save_model
from loanlens.models.training_set import MIN_PARTITIONS, TrainingSet
from loanlens.operators.quantiles import NO_FOLD
from loanlens.plans.requests import validate_records, score_validated_records
from loanlens.sources.requests import REQUEST_SCHEMA
from tests.brute_force import pairwise_auc
from tests.compare import collect_rows, sorted_tuples

SCHEMA = "sk_id_curr bigint, target int, a double, b double, gappy double, noise double, blank double, job string"
PRESET = Preset("small", trees=70, depth=3, learning_rate=0.1)
HELD_OUT = 1
STUMP = TreeEnsemble(
    "stump",
    0.0,
    (ModelInput("x", fill_value=9.0), ModelInput("unused")),
    (Split("x", Leaf(-1.0, 3), Leaf(1.0, 1), threshold=0.5, cover=4),),
)


def generate_applicants(count: int) -> tuple[list[tuple], np.ndarray]:
    """Return synthetic applicant rows and their true margins.

    Risk is higher when ``a`` and ``b`` are both positive, when ``gappy`` is missing, and for certain jobs.
    """
    rng = np.random.default_rng(0)
    a, b, gappy, noise = rng.normal(size=(4, count))
    gappy[rng.random(count) < 0.3] = np.nan
    job = rng.choice(np.array(["clerk", "cook", "Cook", "", None], dtype=object), count)
    is_risky_job = np.array([name in ("Cook", None) for name in job])
    margins = (
        -2.5 + 2 * ((a > 0) & (b > 0)) + 1.5 * np.isnan(gappy) + 1.5 * is_risky_job
    )
    labels = rng.random(count) < 1 / (1 + np.exp(-margins))
    return [
        (n, int(labels[n]), a[n], b[n], gappy[n], noise[n], None, job[n])
        for n in range(count)
    ], margins


ROWS, TRUE_MARGINS = generate_applicants(9000)


def every_third_held_out(labels):
    return labels.selectExpr("*", f"if(sk_id_curr % 3 = 0, {HELD_OUT}, 2) AS fold")


def fit_mixed(table, preset=PRESET, split=every_third_held_out) -> TreeEnsemble:
    training_set = TrainingSet.from_table(table, split, with_categories=True)
    return fit(
        training_set,
        training_set.native_inputs(),
        preset,
        HELD_OUT if split else NO_FOLD,
    )


def depth(tree) -> int:
    return 0 if isinstance(tree, Leaf) else 1 + max(depth(tree.left), depth(tree.right))


@pytest.fixture(scope="module")
def table(frame):
    return frame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def model(table):
    return fit_mixed(table)


def test_holdout_auc_is_close_to_true_risk_auc(table, model):
    scored = collect_rows(score(table.where("sk_id_curr % 3 = 0"), model, "target"))
    labels = [row["target"] for row in scored]
    probabilities = [row["probability"] for row in scored]
    assert (
        pairwise_auc(labels, probabilities)
        > pairwise_auc([row[1] for row in ROWS[::3]], TRUE_MARGINS[::3]) - 0.015
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.02)


def test_trees_respect_preset_hyperparameters(model):
    assert (
        len(model.trees) == PRESET.trees
        and max(map(depth, model.trees)) == PRESET.depth
    )
    assert (
        min(node.cover for tree in model.trees for node in walk_breadth_first(tree))
        >= PRESET.min_leaf_rows
    )
    assert {tree.cover for tree in model.trees} == {6000}
    assert "blank" in model.features and "blank" not in model.used_features


def test_node_covers_count_all_training_rows(table, model):
    mean_margin = (
        score(table.where("sk_id_curr % 3 != 0"), model)
        .selectExpr("avg(margin)")
        .first()[0]
    )
    assert model.expected_margin == pytest.approx(mean_margin, abs=1e-9)


def test_fit_is_independent_of_row_order_partitioning_and_holdout_rows(
    frame, model, settings
):
    settings({"spark.sql.shuffle.partitions": str(MIN_PARTITIONS)})
    modified = [
        row if row[0] % 3 else (row[0], 1 - row[1], 9.0, 9.0, 9.0, 9.0, 9.0, "new")
        for row in reversed(ROWS)
    ]
    assert fit_mixed(frame(modified, SCHEMA).repartition(5)) == model


def test_concurrent_fits_match_individual_fits(table, model):
    training_set = TrainingSet.from_table(
        table, every_third_held_out, with_categories=True
    )
    short_trial = Trial(
        (ModelInput("gappy", fill_value=0.0), ModelInput("a")),
        replace(PRESET, trees=9),
        held_out=2,
    )
    models = fit_trials(
        training_set,
        [short_trial, Trial(training_set.native_inputs(), PRESET, HELD_OUT)],
    )
    assert models == [fit(training_set, *short_trial), model]


@pytest.mark.parametrize("partitions", [4, 20])
def test_learns_small_group_regardless_of_partition_count(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr("loanlens.models.training_set.MIN_PARTITIONS", partitions)
    assert min_planted_group_probability(spark, "int(id < 24)") > 0.5


@pytest.mark.parametrize(
    "mark",
    [
        "if(id < 24, 'rarest of 72', string(id % 71))",
        "if(id < 24, 'rarest of 301', string(id % 300))",
        "if(id < 24, NULL, xxhash64(id))",
    ],
)
def test_learns_rare_categories_and_rare_missing_values(spark, mark):
    assert min_planted_group_probability(spark, mark) > 0.5


def min_planted_group_probability(spark, marker_expr: str) -> float:
    """Return the minimum predicted probability for 24 defaulters planted among 10,000 applicants.

    ``marker_expr`` defines the only feature that distinguishes them from the other applicants.
    """
    label_expr = "int(id < 24 OR pmod(xxhash64(id, 1), 100) < 8) AS target"
    df = spark.range(10_000).selectExpr(
        "id AS sk_id_curr",
        label_expr,
        "xxhash64(id, 2) % 2 AS noise",
        f"{marker_expr} AS mark",
    )
    scored = score(
        df, fit_mixed(df, replace(PRESET, trees=3), split=None), "sk_id_curr"
    ).collect()
    assert np.mean([row.probability for row in scored]) < 0.2
    return min(row.probability for row in scored if row.sk_id_curr < 24)


def test_input_share_subsamples_features_per_split(table):
    def get_root_features(share: float) -> set[str]:
        stumps = fit_mixed(
            table,
            replace(PRESET, trees=12, depth=1, learning_rate=1e-6, input_share=share),
        ).trees
        return {tree.feature for tree in stumps[1:]}

    assert len(get_root_features(1.0)) == 1 < len(get_root_features(1 / 3))


def test_converted_model_matches_spark_ml_probabilities(spark, table):
    inputs = [
        ModelInput("gappy"),
        ModelInput("job", "category"),
        ModelInput("blank", fill_value=1.0),
        ModelInput("a"),
    ]
    edge_case_df = table.selectExpr(
        "* EXCEPT (a, job)",
        "CASE WHEN sk_id_curr < 150 AND target = 1 THEN NULL WHEN a > 3 THEN double('inf') ELSE a END AS a",
        "if(sk_id_curr > 8700 AND target = 1, string(sk_id_curr), job) AS job",
    )
    encoding = VectorEncoding.learn(edge_case_df, inputs, PRESET)
    assert encoding.rarely_missing == ("a",) and len(encoding.levels["job"]) == 5
    encoded_df = encoding.with_vector(edge_case_df)
    gbt_model = GBTClassifier(labelCol="target", maxIter=4, maxDepth=5).fit(encoded_df)
    predictions_df = gbt_model.transform(encoded_df).withColumnRenamed(
        "probability", "own"
    )
    scored = score(
        predictions_df,
        to_ensemble(spark, gbt_model, encoding, "converted", base_margin=-1.5),
        "own",
    ).collect()
    assert [row.probability for row in scored] == pytest.approx(
        [row.own[1] for row in scored], abs=1e-12
    )


def test_fits_tiny_single_class_dataset(frame):
    df = frame([(1, 0, 1.0), (2, 0, 2.0)], SCHEMA)
    assert all(
        0 < row.probability < 0.5
        for row in score(df, fit_mixed(df, replace(PRESET, trees=8))).collect()
    )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("a", "target"),
        ("target, job", "no numeric input"),
        ("5 AS target, a", "no row"),
    ],
)
def test_rejects_invalid_training_tables(table, columns, complaint):
    with pytest.raises(SchemaError, match=complaint):
        TrainingSet.from_table(table.selectExpr("sk_id_curr", *columns.split(",")))


def test_schema_error_names_missing_input_column(frame):
    with pytest.raises(SchemaError, match="x"):
        score(frame([], "y double"), STUMP)


def test_request_records_support_categorical_features(frame, model):
    body = '{"records": [{"job": "Cook"}, {"job": "cook"}, {}, {"job": 3}]}'
    records_df = validate_records(frame([(1, None, body)], REQUEST_SCHEMA), model)
    risky, safe, missing, invalid = (
        score_validated_records(records_df, model).orderBy("record_no").collect()
    )
    assert (
        min(risky.probability, missing.probability) > safe.probability
        and invalid.bad_field == "job"
    )


def test_scores_more_models_than_single_pass_limit(spark, frame, tmp_path):
    save_model(spark, STUMP, str(tmp_path / "one"))
    copies = spark.read.parquet(str(tmp_path / "one")).selectExpr(
        "inputs", "nodes", "explode(sequence(1, 33)) AS n"
    )
    copies.selectExpr(
        "*", "string(n) AS model_name", "double(n) AS base_margin"
    ).write.parquet(str(tmp_path / "many"))
    scored_df = score_with_models(
        frame([(0.0,)], "x double"), load_models(spark, str(tmp_path / "many"))
    )
    assert {row.model_name: row.margin for row in scored_df.collect()} == {
        str(n): n - 1 for n in range(1, 34)
    }


def test_rejects_missing_models_and_models_without_inputs(spark, frame, tmp_path):
    with pytest.raises(MissingInputError, match="train stage"):
        load_model(spark, str(tmp_path / "model"))
    save_model(spark, STUMP, str(tmp_path / "model"))
    with pytest.raises(MissingInputError, match="named other"):
        load_model(spark, str(tmp_path / "model"), "other")
    with pytest.raises(SchemaError, match="no inputs"):
        replace(STUMP, inputs=())
    with pytest.raises(PySparkException, match="bare has no inputs"):
        describe_inputs(frame([("bare", 0.0, [], [])], store.MODEL_SCHEMA)).collect()


def test_duplicate_input_keeps_first_position(frame):
    inputs = [{"feature": name} for name in ("b", "a", "b", "B")]
    inputs_df = describe_inputs(
        frame([("m", 0.0, inputs, [{"feature": "a"}, {}])], store.MODEL_SCHEMA)
    )
    assert sorted_tuples(inputs_df) == [
        ("m", 1, "b", 3, 0),
        ("m", 2, "a", 3, 1),
        ("m", 3, "B", 3, 0),
    ]
