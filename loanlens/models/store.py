"""Model persistence in an engine-independent Parquet table with one row per model."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from loanlens.errors import MissingInputError, SchemaError
from loanlens.functions import sql
from loanlens.kernels.trees import Leaf, ModelInput, Node, Split, walk_breadth_first
from loanlens.models.ensemble import TreeEnsemble
from loanlens.sources import filesystem
from loanlens.sources.reports import create_report_frame

MODEL_SCHEMA = """
    model_name string,
    base_margin double,
    inputs array<struct<feature string, kind string, fill_value double>>,
    nodes array<struct<
        tree_no int, node_no int, feature string, threshold double, categories array<string>,
        missing_left boolean, left_no int, right_no int, leaf_value double, cover bigint>>"""


def save_model(spark: SparkSession, model: TreeEnsemble, path: str) -> None:
    """Write ``model`` as a model table, overwriting any existing table at ``path``."""
    row = {
        "model_name": model.name,
        "base_margin": model.base_margin,
        "inputs": [model_input._asdict() for model_input in model.inputs],
        "nodes": [
            node
            for tree_no, tree in enumerate(model.trees, 1)
            for node in _tree_to_rows(tree_no, tree)
        ],
    }
    create_report_frame(spark, [row], MODEL_SCHEMA).write.parquet(
        path, mode="overwrite"
    )


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"No model at {path}; run the train stage first")
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def load_models(
    spark: SparkSession, path: str, name: str | None = None
) -> list[TreeEnsemble]:
    """Load all models sorted by name, or only the model called ``name``."""
    models_df = read_model_table(spark, path)
    if name is not None:
        models_df = models_df.where(f"model_name = {sql.text(name)}")
    rows = models_df.collect()
    if not rows:
        raise MissingInputError(f"No model{f' named {name}' if name else ''} at {path}")
    return sorted(map(_ensemble_from_row, rows), key=lambda model: model.name)


def load_model(spark: SparkSession, path: str, name: str | None = None) -> TreeEnsemble:
    """Load the model called ``name``. The name is optional if the table contains a single model."""
    model, *other_models = load_models(spark, path, name)
    if other_models:
        raise SchemaError(f"{path} holds several models; name the one to use")
    return model


def describe_inputs(models_df: DataFrame) -> DataFrame:
    """Return ``(model_name, input_no, feature, expected_feature_count, split_count)`` per distinct model input."""
    features_expr = """if(size(inputs) > 0, array_distinct(inputs.feature),
        raise_error(concat('Model ', model_name, ' has no inputs')))"""
    inputs = models_df.selectExpr(
        "model_name", f"{features_expr} AS features"
    ).selectExpr(
        "model_name",
        "size(features) AS expected_feature_count",
        "posexplode(features) AS (place, feature)",
    )
    splits = models_df.selectExpr("model_name", "explode(nodes.feature) AS feature")
    return inputs.join(
        splits.groupBy("model_name", "feature").count(),
        ["model_name", "feature"],
        "left",
    ).selectExpr(
        "model_name",
        "place + 1 AS input_no",
        "feature",
        "expected_feature_count",
        "coalesce(count, 0) AS split_count",
    )


def _tree_to_rows(tree_no: int, tree: Node) -> Iterator[dict[str, Any]]:
    child_numbers = itertools.count(1)
    for node_no, node in enumerate(walk_breadth_first(tree)):
        row = {"tree_no": tree_no, "node_no": node_no, "cover": node.cover}
        if isinstance(node, Leaf):
            yield row | {"leaf_value": node.value}
        else:
            yield row | {
                "feature": node.feature,
                "threshold": node.threshold,
                "categories": node.categories,
                "missing_left": node.missing_left,
                "left_no": next(child_numbers),
                "right_no": next(child_numbers),
            }


def _ensemble_from_row(row: Row) -> TreeEnsemble:
    inputs: dict[str, ModelInput] = {}
    for input_row in row.inputs:
        inputs.setdefault(input_row.feature, ModelInput(*input_row))
    nodes_by_tree: dict[int, dict[int, list]] = defaultdict(dict)
    for tree_no, node_no, *fields in row.nodes:
        nodes_by_tree[tree_no][node_no] = fields
    trees = tuple(
        _build_subtree(nodes_by_tree[tree_no], 0) for tree_no in sorted(nodes_by_tree)
    )
    return TreeEnsemble(row.model_name, row.base_margin, tuple(inputs.values()), trees)


def _build_subtree(nodes: Mapping[int, list], node_no: int) -> Node:
    (
        feature,
        threshold,
        categories,
        missing_left,
        left_no,
        right_no,
        leaf_value,
        cover,
    ) = nodes[node_no]
    if feature is None:
        return Leaf(leaf_value, cover)
    categories = None if categories is None else tuple(categories)
    left = _build_subtree(nodes, left_no)
    right = _build_subtree(nodes, right_no)
    return Split(feature, left, right, threshold, categories, missing_left, cover)
