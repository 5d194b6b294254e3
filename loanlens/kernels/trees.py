"""Vectorized decision tree inference over batches of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUMERIC, CATEGORY = "numeric", "category"


class ModelInput(NamedTuple):
    """An input feature. Missing numbers are imputed with ``fill_value``, or else follow each split's default branch."""

    feature: str
    kind: str = NUMERIC
    fill_value: float | None = None


class Leaf(NamedTuple):
    """A leaf node. ``value`` is added to the log-odds; ``cover`` is the number of training rows that reached it."""

    value: float
    cover: int = 0


class Split(NamedTuple):
    """A split node. Rows go left if their value is at most ``threshold``, or their category is in ``categories``."""

    feature: str
    left: Leaf | Split
    right: Leaf | Split
    threshold: float | None = None
    categories: tuple[str, ...] | None = None
    missing_left: bool | None = None
    cover: int = 0


Node = Leaf | Split
Columns = dict[str, np.ndarray | pa.DictionaryArray]


def walk_breadth_first(tree: Node) -> Iterator[Node]:
    """Yield a tree's nodes in breadth-first order, starting at the root."""
    nodes = [tree]
    for node in nodes:
        yield node
        if isinstance(node, Split):
            nodes += (node.left, node.right)


class InputLayout(NamedTuple):
    """The required ``inputs``, and the feature order within each row's numeric and categorical arrays."""

    inputs: Sequence[ModelInput]
    numeric: Sequence[str]
    categorical: Sequence[str]
    missing_category: str

    def columns(self, numbers: pa.Array, categories: pa.Array) -> Columns:
        """Return one contiguous column per input, with its fill value applied."""
        matrix = (
            numbers.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(numbers), len(self.numeric))
        )
        numeric_by_name = dict(zip(self.numeric, matrix.T.copy()))
        flat_categories = categories.flatten()
        columns: Columns = {}
        for name, kind, fill_value in self.inputs:
            if kind == CATEGORY:
                indices = np.arange(
                    self.categorical.index(name),
                    len(flat_categories),
                    len(self.categorical),
                )
                columns[name] = (
                    flat_categories.take(indices)
                    .fill_null(self.missing_category)
                    .dictionary_encode()
                )
            else:
                columns[name] = values = numeric_by_name[name]
                if fill_value is not None:
                    np.putmask(values, np.isnan(values), fill_value)
        return columns


def goes_left(split: Split, columns: Columns) -> np.ndarray:
    values = columns[split.feature]
    if split.categories is not None:
        is_left_category = pc.is_in(
            values.dictionary, pa.array(split.categories, values.dictionary.type)
        )
        return is_left_category.to_numpy(zero_copy_only=False)[
            values.indices.to_numpy()
        ]
    return (
        ~(values > split.threshold) if split.missing_left else values <= split.threshold
    )


def predict_leaf_values(tree: Node, columns: Columns) -> np.ndarray:
    """Return the value of the leaf that each row reaches, or a scalar if the tree has no splits."""
    leaf_values = []

    def get_leaf_indices(node: Node) -> np.ndarray:
        if isinstance(node, Leaf):
            leaf_values.append(node.value)
            return np.int32(len(leaf_values) - 1)
        left = get_leaf_indices(node.left)
        right = get_leaf_indices(node.right)
        # Branchless select: several times faster than ``np.where``, which suffers per-row branch mispredictions.
        return right + (left - right) * goes_left(node, columns)

    leaf_indices = get_leaf_indices(tree)
    return np.array(leaf_values).take(leaf_indices)


def predict_margins(
    base_margin: float, trees: Sequence[Node], columns: Columns, num_rows: int
) -> np.ndarray:
    margins = np.full(num_rows, base_margin)
    for tree in trees:
        margins += predict_leaf_values(tree, columns)
    return margins


def predict_staged_margins(
    base_margin: float, trees: Sequence[Node], columns: Columns, num_rows: int
) -> np.ndarray:
    """Return the margins after 0, 1, ... trees, with one row per stage and one column per input row."""
    staged_margins = np.full((len(trees) + 1, num_rows), base_margin)
    for stage, tree in enumerate(trees):
        staged_margins[stage + 1] = staged_margins[stage] + predict_leaf_values(
            tree, columns
        )
    return staged_margins


def to_list_array(values: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per input row, i.e. per *column* of ``values``."""
    list_size, num_rows = values.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * list_size, values.T.ravel()
    )
