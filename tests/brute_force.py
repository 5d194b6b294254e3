"""Brute-force reference implementations for logic that SQL cannot express. They share no logic with the library."""

from __future__ import annotations

import itertools
import json
import math
import re
from collections.abc import Sequence
from decimal import Decimal

import numpy as np

from loanlens.functions.cells import MISSING_TOKENS
from tests.folders import read_rows

NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
INVALID = object()


def parse_csv_rows(content: bytes, encoding: str = "utf-8") -> list[list[str]]:
    """Parse a CSV file one character at a time and return its rows, including the header."""
    text = content.removeprefix(b"\xef\xbb\xbf").decode(encoding, "replace")
    rows = []
    fields = []
    field = ""
    in_quotes = False
    field_start = 0
    line_start = 0
    pos = 0
    while pos < len(text):
        step = 2 if text.startswith('""' if in_quotes else "\r\n", pos) else 1
        if in_quotes and text[pos] == '"' and step == 1:
            in_quotes = False
        elif in_quotes:
            field += text[pos]
        elif text[pos] == '"' and pos == field_start:
            in_quotes = True
        elif text[pos] == ",":
            fields = [*fields, field]
            field = ""
            field_start = pos + 1
        elif text[pos + step - 1] == "\n":
            rows += [[*fields, field]] if pos > line_start else []
            fields = []
            field = ""
            field_start = pos + step
            line_start = pos + step
        else:
            field += text[pos]
        pos += step
    return rows + ([[*fields, field]] if pos > line_start else [])


def parse_csv_table(
    content: bytes, encoding: str = "utf-8"
) -> tuple[list[str], list[dict[str, str | None]]]:
    """Return the header and the records as dicts keyed by column name, with None for missing values."""
    header, *records = parse_csv_rows(content, encoding) or [[]]
    padded_rows = (dict(zip(header, record + [""] * len(header))) for record in records)
    return header, [
        {name: None if cell in MISSING_TOKENS else cell for name, cell in row.items()}
        for row in padded_rows
    ]


def read_landed_csvs(data_dir: str, prefix: str = "") -> dict[str, bytes]:
    files = {
        row["file_name"]: row["content"] for row in read_rows(data_dir, "raw_files")
    }
    return {
        name: content
        for name, content in files.items()
        if name.startswith(prefix) and name.endswith(".csv")
    }


def parse_cell(cell: str | None, data_type: str):
    """Parse a cell as ``data_type``, returning None if it is missing or ``INVALID`` if it cannot be parsed."""
    if cell is None or data_type == "string":
        return cell
    if data_type == "boolean":
        return {"true": True, "false": False}.get(cell.lower(), INVALID)
    if not NUMBER_PATTERN.fullmatch(cell):
        return INVALID
    if data_type == "double":
        return float(cell)
    number = Decimal(cell.strip())
    limit = 2**63 if data_type == "bigint" else 2**31
    return (
        int(number) if -limit <= number < limit and number == int(number) else INVALID
    )


def parse_request_records(body: str | None) -> list[dict] | None:
    """Return the records in a request body, or None if the body is invalid."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        payload = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    records = payload.get("records") if isinstance(payload, dict) else None
    is_valid = (
        isinstance(records, list)
        and records
        and all(isinstance(record, dict) for record in records)
    )
    return records if is_valid else None


def parse_numeric_field(value: object):
    """Convert a JSON value to a model input: a float, None or ``INVALID``."""
    if value is None:
        return None
    if (
        isinstance(value, (int, float))
        or isinstance(value, str)
        and NUMBER_PATTERN.fullmatch(value)
    ):
        return float(value)
    return INVALID


class ReferenceModel:
    """A tree ensemble loaded from a model table row and evaluated by traversing each tree node by node."""

    def __init__(self, row: dict):
        self.base_margin = row["base_margin"]
        self.inputs = {
            input_spec["feature"]: input_spec for input_spec in row["inputs"]
        }
        self.trees: dict[int, dict[int, dict]] = {}
        for node in row["nodes"]:
            self.trees.setdefault(node["tree_no"], {})[node["node_no"]] = node

    @classmethod
    def stored(cls, data_dir: str, name: str) -> ReferenceModel:
        return next(
            cls(row)
            for row in read_rows(data_dir, "stored_models")
            if row["model_name"] == name
        )

    def goes_left(self, node: dict, row: dict) -> bool:
        input_spec = self.inputs[node["feature"]]
        value = row.get(node["feature"])
        if input_spec["kind"] == "category":
            return ("__MISSING__" if value is None else value) in node["categories"]
        value = (
            input_spec["fill_value"] if value is None or math.isnan(value) else value
        )
        return node["missing_left"] if value is None else value <= node["threshold"]

    def margin(self, row: dict) -> float:
        total = self.base_margin
        for tree in self.trees.values():
            node = tree[0]
            while node["feature"] is not None:
                node = tree[
                    node["left_no"] if self.goes_left(node, row) else node["right_no"]
                ]
            total += node["leaf_value"]
        return total

    def probability(self, row: dict) -> float:
        return 1 / (1 + math.exp(-self.margin(row)))

    def shapley_values(
        self, rows: Sequence[dict]
    ) -> tuple[dict[str, np.ndarray], float]:
        """Return each feature's Shapley value per row and the base value, enumerating coalitions for each leaf."""
        contributions = {name: np.zeros(len(rows)) for name in self.inputs}
        base_value = self.base_margin
        for tree in self.trees.values():
            for leaf_value, path in self._paths(tree, tree[0], rows):
                path_features = sorted({feature for feature, _, _ in path})
                coalition_values = {
                    frozenset(coalition): leaf_value
                    * math.prod(
                        branch_mask if f in coalition else cover_ratio
                        for f, branch_mask, cover_ratio in path
                    )
                    for size in range(len(path_features) + 1)
                    for coalition in itertools.combinations(path_features, size)
                }
                base_value += coalition_values[frozenset()]
                for coalition, feature in itertools.product(
                    coalition_values, path_features
                ):
                    if feature not in coalition:
                        inverse_weight = len(path_features) * math.comb(
                            len(path_features) - 1, len(coalition)
                        )
                        contributions[feature] += (
                            coalition_values[coalition | {feature}]
                            - coalition_values[coalition]
                        ) / inverse_weight
        return contributions, base_value

    def _paths(self, tree: dict[int, dict], node: dict, rows: Sequence[dict]):
        if node["feature"] is None:
            yield node["leaf_value"], []
            return
        left_mask = np.array([self.goes_left(node, row) for row in rows], dtype=float)
        for child, branch_mask in (
            (tree[node["left_no"]], left_mask),
            (tree[node["right_no"]], 1 - left_mask),
        ):
            for leaf_value, path in self._paths(tree, child, rows):
                yield leaf_value, [
                    (node["feature"], branch_mask, child["cover"] / node["cover"]),
                    *path,
                ]


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    labels = np.array(labels)
    scores = np.array(scores)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (
        float(((score_diffs > 0) + (score_diffs == 0) / 2).mean())
        if score_diffs.size
        else None
    )
