"""Test reuse of encoded feature vectors across model fits, using synthetic applicants."""

from __future__ import annotations

from dataclasses import replace

import pytest

from loanlens.kernels.trees import ModelInput
from loanlens.models.boosting import Trial, fit, fit_trials
from loanlens.models.encoding import VectorEncoding
from loanlens.models.presets import Preset
from loanlens.models.training_set import TrainingSet
from loanlens.operators.sampling import dealt_folds

STUMP = Preset("stump", trees=1, depth=1)
INPUTS = (ModelInput("x", fill_value=0.0),)


@pytest.fixture
def training(spark):
    df = spark.range(300).selectExpr(
        "id AS sk_id_curr", "int(id % 170 < 60) AS target", "double(id) AS x"
    )
    return TrainingSet.from_table(df, dealt_folds)


def test_presets_on_same_fold_reuse_encoded_rows(training, monkeypatch):
    encodings = []
    original_with_vector = VectorEncoding.with_vector

    def spy_with_vector(encoding, df):
        encodings.append(encoding)
        return original_with_vector(encoding, df)

    monkeypatch.setattr(VectorEncoding, "with_vector", spy_with_vector)
    trials = [
        Trial(INPUTS, replace(STUMP, depth=depth), fold)
        for depth in (1, 2, 3)
        for fold in (1, 2)
    ]
    models = fit_trials(training, trials)
    assert len(encodings) == 2
    assert models[-1] == fit(
        TrainingSet(training.matrix, training.rows_by_fold_and_label), *trials[-1]
    )


def test_different_fill_values_bins_leaf_sizes_or_folds_are_encoded_separately(
    training,
):
    trials = [
        Trial(INPUTS, STUMP, 1),
        Trial((ModelInput("x", fill_value=1.0),), STUMP, 1),
        Trial(INPUTS, replace(STUMP, bins=8), 1),
        Trial(INPUTS, replace(STUMP, min_leaf_rows=5), 1),
        Trial(INPUTS, STUMP, 2),
    ]
    encoded_datasets = [training.encoded(*trial) for trial in trials]
    assert len({id(df) for _, df in encoded_datasets}) == len(trials)
