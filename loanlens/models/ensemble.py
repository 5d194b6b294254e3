"""A fitted tree ensemble: ordered inputs with their fill values, a base margin and trees."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace
from functools import cached_property

from loanlens.errors import SchemaError
from loanlens.kernels.trees import Leaf, ModelInput, Node, Split, walk_breadth_first


@dataclass(frozen=True)
class TreeEnsemble:
    """Additive tree model. A row's margin (log-odds) is ``base_margin`` plus its leaf value from each tree."""

    name: str
    base_margin: float
    inputs: tuple[ModelInput, ...]
    trees: tuple[Node, ...] = ()

    def __post_init__(self) -> None:
        if not self.inputs:
            raise SchemaError(f"Model {self.name} has no inputs")

    @property
    def features(self) -> list[str]:
        return [model_input.feature for model_input in self.inputs]

    @cached_property
    def used_inputs(self) -> tuple[ModelInput, ...]:
        """The inputs used by at least one split. Only these need to be computed and sent to tasks."""
        split_features = {
            node.feature
            for tree in self.trees
            for node in walk_breadth_first(tree)
            if isinstance(node, Split)
        }
        return tuple(
            model_input
            for model_input in self.inputs
            if model_input.feature in split_features
        )

    @property
    def used_features(self) -> list[str]:
        return [model_input.feature for model_input in self.used_inputs]

    @cached_property
    def expected_margin(self) -> float:
        """The mean margin over the training rows, used as the base value for feature contributions."""
        return self.base_margin + sum(
            sum(
                node.value * node.cover
                for node in walk_breadth_first(tree)
                if isinstance(node, Leaf)
            )
            / tree.cover
            for tree in self.trees
        )

    @cached_property
    def fingerprint(self) -> str:
        """A short hash that distinguishes a refitted model from an earlier one with the same name."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:12]

    def first_trees(self, count: int) -> TreeEnsemble:
        return replace(self, trees=self.trees[:count])
