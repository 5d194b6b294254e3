"""Hyperparameter presets for the boosted-tree models fitted by the jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from loanlens.tables import SEED


@dataclass(frozen=True)
class Preset:
    """Hyperparameters for GBTs with log loss. ``input_share`` is the fraction of features sampled at each split."""

    name: str
    trees: int
    depth: int
    learning_rate: float = 0.05
    bins: int = 64
    min_leaf_rows: int = 20
    input_share: float = 1.0
    seed: int = SEED


BASELINE = Preset("gbt_baseline", trees=150, depth=5)
COLSAMPLE = Preset("gbt_colsample", trees=200, depth=5, input_share=0.8)
DEEP = Preset("gbt_deep", trees=200, depth=6)

# Default candidates for model comparison, in tie-breaking order.
COMPARISON_PRESETS = {
    preset.name: preset for preset in (replace(BASELINE, trees=120), COLSAMPLE, DEEP)
}

EXPLAINER_TREES = 250


def to_explainer_preset(preset: Preset) -> Preset:
    """Return ``preset`` with more trees, for the explainer model fitted on numeric and categorical features."""
    return replace(preset, trees=EXPLAINER_TREES)
