"""Tests that rollups with many aggregates skip whole-stage codegen, even in an externally created session."""

from __future__ import annotations

import re

import pytest
from loanlens.models.training_set import TrainingSet
from loanlens.operators.rollup import Rollup
from loanlens.session import CODEGEN_MAX_FIELDS_SETTING, wide_steps_unfused
from loanlens.sources.scratch import materialize

UNFUSED_AGGREGATE = re.compile(r"- HashAggregate\(keys=\[sk_id_curr")


@pytest.fixture
def plain_session(spark, settings):
    """Return the session with the codegen field limit unset and AQE off, so plans show codegen stages up front."""
    settings({CODEGEN_MAX_FIELDS_SETTING: "100", "spark.sql.adaptive.enabled": "false"})
    spark.conf.unset(CODEGEN_MAX_FIELDS_SETTING)
    return spark


def test_codegen_field_limit_is_unset_after_exception(plain_session):
    with pytest.raises(KeyError), wide_steps_unfused(plain_session):
        raise KeyError
    assert plain_session.conf.get(CODEGEN_MAX_FIELDS_SETTING, None) is None


def test_existing_codegen_field_limit_is_preserved(spark, settings):
    settings({CODEGEN_MAX_FIELDS_SETTING: "100"})
    with wide_steps_unfused(spark):
        assert spark.conf.get(CODEGEN_MAX_FIELDS_SETTING) == "100"
    assert spark.conf.get(CODEGEN_MAX_FIELDS_SETTING, None) == "100"


def test_training_set_rollup_skips_whole_stage_codegen_with_same_results(
    plain_session, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    # Synthetic loans with 20 measures.
    measures = {f"m{n}": f"nullif(id % {n + 2}, 1)" for n in range(20)}
    loans_df = plain_session.range(200).selectExpr("id", "id % 30 AS sk_id_curr")
    rollup_df = (
        Rollup("sk_id_curr", "loan", measures)
        .apply(loans_df)
        .selectExpr("*", "int(sk_id_curr % 2) AS target")
    )
    monkeypatch.setattr(
        "loanlens.models.training_set.materialize", explain_and_materialize
    )
    materialized_df = TrainingSet.from_table(rollup_df).matrix.frame
    assert len(UNFUSED_AGGREGATE.findall(capsys.readouterr().out)) == 2
    codegen_results = {
        applicant_id: features for applicant_id, *features, _ in rollup_df.collect()
    }
    assert (
        dict(materialized_df.select("sk_id_curr", "numbers").collect())
        == codegen_results
    )
