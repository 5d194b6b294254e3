"""Gradient-boosted trees with log loss, trained with Spark ML's ``GBTClassifier``.

Each split is chosen from histograms aggregated over all training rows. This takes one Spark job per tree level,
so independent models are fitted concurrently. The result is a standard ``TreeEnsemble`` that can be saved, scored
and explained like any other.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Row, SparkSession

from loanlens.errors import SchemaError
from loanlens.kernels.trees import Leaf, Node
from loanlens.models.encoding import VectorEncoding
from loanlens.models.ensemble import TreeEnsemble
from loanlens.models.presets import Preset
from loanlens.models.training_set import Inputs, TrainingSet
from loanlens.operators.quantiles import NO_FOLD
from loanlens.session import map_concurrently
from loanlens.sources import filesystem, scratch
from loanlens.tables import LABEL

# Each running fit caches four bytes per input value and scans that cache at every tree level. Two fits are always
# allowed, so one can use the cores while the other selects splits; more only if the caches total about 5 GB or less.
MAX_CACHED_VALUES = 1_250_000_000
MIN_CONCURRENT_FITS = 2


class Trial(NamedTuple):
    """Specification of one model to fit on all rows except fold ``held_out``."""

    inputs: Inputs
    preset: Preset
    held_out: int = NO_FOLD


def fit(
    training_set: TrainingSet, inputs: Inputs, preset: Preset, held_out: int = NO_FOLD
) -> TreeEnsemble:
    """Fit the preset's full number of trees on all rows except fold ``held_out``."""
    negative_count, positive_count = training_set.class_counts_outside(held_out)
    if not negative_count + positive_count:
        raise SchemaError("No labelled row is left to fit on")
    encoding, train_df = training_set.encoded(inputs, preset, held_out)
    classifier = GBTClassifier(
        labelCol=LABEL,
        maxIter=preset.trees,
        maxDepth=preset.depth,
        stepSize=preset.learning_rate,
        maxBins=preset.bins,
        minInstancesPerNode=preset.min_leaf_rows,
        featureSubsetStrategy=str(float(preset.input_share)),
        seed=preset.seed,
    )
    gbt_model = classifier.fit(train_df)
    prior_log_odds = math.log(max(positive_count, 0.5) / max(negative_count, 0.5))
    return to_ensemble(
        train_df.sparkSession, gbt_model, encoding, preset.name, prior_log_odds
    )


def fit_trials(
    training_set: TrainingSet, trials: Sequence[Trial]
) -> list[TreeEnsemble]:
    """Fit the trials concurrently, limiting concurrency for large ones, and return the models in input order."""
    cache_sizes = (
        sum(training_set.class_counts_outside(trial.held_out)) * len(trial.inputs)
        for trial in trials
    )
    max_concurrency = max(
        MIN_CONCURRENT_FITS, MAX_CACHED_VALUES // max([1, *cache_sizes])
    )
    return map_concurrently(
        training_set.matrix.frame.sparkSession,
        lambda trial: fit(training_set, *trial),
        trials,
        max_concurrency,
    )


def to_ensemble(
    spark: SparkSession,
    gbt_model: GBTClassificationModel,
    encoding: VectorEncoding,
    name: str,
    base_margin: float,
) -> TreeEnsemble:
    """Convert a Spark ML model to an equivalent ``TreeEnsemble``.

    Nodes are read from a saved copy of the model, which is the only place Spark ML exposes them as a table.
    Spark ML has no intercept, so ``base_margin`` is subtracted from the first tree's leaves.
    """
    model_path = scratch.new_scratch_path(spark, "mllib-model")
    gbt_model.write().save(model_path)
    nodes_by_tree: dict[int, dict[int, Row]] = defaultdict(dict)
    for node in (
        spark.read.parquet(filesystem.join(model_path, "data"))
        .select("treeID", "nodeData.*")
        .collect()
    ):
        nodes_by_tree[node.treeID][node.id] = node

    def build_subtree(tree_id: int, node_id: int, weight: float) -> Node:
        node = nodes_by_tree[tree_id][node_id]
        if node.leftChild < 0:
            # Spark ML's margin is half the log-odds.
            return Leaf(
                2 * weight * node.prediction - (0 if tree_id else base_margin),
                node.rawCount,
            )
        left = build_subtree(tree_id, node.leftChild, weight)
        right = build_subtree(tree_id, node.rightChild, weight)
        return encoding.split(
            node.split.featureIndex, node.split.leftCategoriesOrThreshold, left, right
        )

    trees = (
        build_subtree(tree_id, 0, weight)
        for tree_id, weight in enumerate(gbt_model.treeWeights)
    )
    return TreeEnsemble(name, base_margin, encoding.inputs, tuple(trees))
