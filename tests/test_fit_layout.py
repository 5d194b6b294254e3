"""Test training data partitioning and fit concurrency using synthetic applicants."""

from __future__ import annotations

import re
import threading
import time

import pytest
from loanlens.models.boosting import Trial, fit_trials
from loanlens.models.presets import BASELINE
from loanlens.models.training_set import (
    FIT_TASKS_CONF_KEY,
    TrainingSet,
    compute_partition_count,
)
from loanlens.operators.matrix import FeatureMatrix
from loanlens.operators.sampling import shuffled_folds
from loanlens.plans.studies import compare_feature_sets, score_unseen
from loanlens.sources.scratch import materialize


class PartitioningComplete(Exception):
    """Raised to abort a job once its training data is partitioned."""


@pytest.fixture
def table(spark, monkeypatch):
    """Return a DataFrame with enough values for 18 minimum-size partitions."""
    monkeypatch.setattr("loanlens.models.training_set.MIN_VALUES_PER_PARTITION", 10)
    return spark.range(180).selectExpr(
        "id AS sk_id_curr", "int(id % 2) AS target", "double(id) AS x"
    )


@pytest.fixture
def partitions_of(monkeypatch):
    def abort_with_partition_count(training_set, folds):
        raise PartitioningComplete(training_set.matrix.frame.rdd.getNumPartitions())

    def get_partition_count(job, *args) -> int:
        with pytest.raises(PartitioningComplete) as exc_info:
            job(*args)
        return exc_info.value.args[0]

    monkeypatch.setattr(TrainingSet, "median_inputs", abort_with_partition_count)
    return get_partition_count


def test_partition_count_plateaus_until_max_partition_size_is_reached():
    row_counts = (15_000, 150_000, 1_500_000, 9_000_000, 20_000_000)
    assert [compute_partition_count(256 * count) for count in row_counts] == [
        2,
        12,
        12,
        12,
        24,
    ]


def test_fit_tasks_config_sets_partition_count_and_preserves_rows(spark, table):
    spark.conf.set(FIT_TASKS_CONF_KEY, "5")
    try:
        training_set = TrainingSet.from_table(table)
    finally:
        spark.conf.unset(FIT_TASKS_CONF_KEY)
    assert (
        training_set.matrix.frame.rdd.getNumPartitions(),
        training_set.row_count,
    ) == (5, 180)


def test_compare_feature_sets_divides_tasks_across_folds(table, partitions_of):
    assert partitions_of(compare_feature_sets, table, {"all": ["x"]}) == 6


def test_score_unseen_divides_tasks_across_folds(table, partitions_of):
    assert partitions_of(score_unseen, table) == 6


@pytest.mark.parametrize(
    ("rows", "at_once"), [(1_000, 9), (300_000_000, 4), (5_000_000_000, 2)]
)
def test_fit_concurrency_is_limited_for_large_datasets(
    table, monkeypatch, rows, at_once
):
    thread_ids = set()

    def slow_fit(training, inputs, preset, held_out):
        thread_ids.add(threading.get_ident())
        time.sleep(0.5)
        return held_out

    monkeypatch.setattr("loanlens.models.boosting.fit", slow_fit)
    training_set = TrainingSet(FeatureMatrix.pack(table, []), {(1, 0): rows})
    trials = [
        Trial(training_set.native_inputs(), BASELINE, fold) for fold in range(2, 11)
    ]
    assert fit_trials(training_set, trials) == list(range(2, 11))
    assert len(thread_ids) == at_once


@pytest.mark.parametrize("session_partitions", ["3", "200"])
def test_fold_assignment_shuffles_features_once(
    table, settings, monkeypatch, capsys, session_partitions
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    settings({"spark.sql.shuffle.partitions": session_partitions})
    monkeypatch.setattr(
        "loanlens.models.training_set.materialize", explain_and_materialize
    )
    materialized_df = TrainingSet.from_table(table, shuffled_folds).matrix.frame
    assert (
        len(re.findall(r"\) Exchange\nInput .*numbers#", capsys.readouterr().out)) == 1
    )
    partition_exprs = ("sk_id_curr", "spark_partition_id()")
    expected_df = table.repartition(12, "sk_id_curr").sortWithinPartitions("sk_id_curr")
    assert (
        materialized_df.selectExpr(*partition_exprs).collect()
        == expected_df.selectExpr(*partition_exprs).collect()
    )


def test_fold_assignment_matches_inner_join_for_duplicate_and_null_ids(table):
    edge_case_df = table.selectExpr(
        "nullif(sk_id_curr DIV 2, 7) AS sk_id_curr", "target", "x"
    )
    expected_df = (
        shuffled_folds(edge_case_df)
        .select("sk_id_curr", "fold")
        .join(edge_case_df, "sk_id_curr")
    )
    materialized_df = TrainingSet.from_table(edge_case_df, shuffled_folds).matrix.frame
    actual_df = materialized_df.selectExpr("sk_id_curr", "fold", "target", "numbers[0]")
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
