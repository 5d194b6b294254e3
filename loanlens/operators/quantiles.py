"""Medians and quantile bins of every numeric input at once.

``median`` and ``percentile`` hold all distinct values of a column in one task. These operators first
find out roughly where the quantiles lie, and then count exactly against that.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import sql
from loanlens.kernels.medians import (
    CLAMPED_SCHEMA,
    MEDIAN_BOUNDS_SCHEMA,
    clamp_to_brackets,
    compute_median_bounds,
)
from loanlens.operators.matrix import FeatureMatrix
from loanlens.operators.ranking import add_running_total
from loanlens.tables import LABEL

NO_FOLD = 0


def exact_medians(
    matrix: FeatureMatrix, folds: Sequence[int] = (NO_FOLD,)
) -> DataFrame:
    """``(fold, feature, present_count, median_value)`` over the rows *outside* each of ``folds``.

    ``NO_FOLD`` leaves no row out; any other fold needs a ``fold`` column in the matrix. An even count
    gives the mean of the two middle values. The matrix is read twice, so it should be a stored one.

    A median lies between the lowest and the highest median of any division of the rows into chunks.
    Clamping values to that bracket leaves it unchanged, and in well-mixed rows it collapses all but a few
    percent of them to the two ends. Only what remains is shuffled and ranked.
    """
    rows = matrix.frame.selectExpr(
        "-1 AS fold" if set(folds) == {NO_FOLD} else "fold", "numbers"
    )
    middles = rows.mapInArrow(
        lambda batches: compute_median_bounds(folds, batches), MEDIAN_BOUNDS_SCHEMA
    )
    brackets = {fold: np.full((2, len(matrix.numeric)), np.nan) for fold in folds}
    for fold, slot, low, high in (
        middles.groupBy("fold", "slot").agg(F.min("low"), F.max("high")).collect()
    ):
        brackets[fold][:, slot] = low, high
    clamped = rows.mapInArrow(
        lambda batches: clamp_to_brackets(brackets, batches), CLAMPED_SCHEMA
    )
    counts = clamped.groupBy("fold", "slot", "value").agg(
        F.expr("sum(copies) AS copies")
    )
    ranked = add_running_total(
        counts, ["value"], within=["fold", "slot"], weight="copies"
    )
    medians = ranked.groupBy("fold", "slot").agg(
        F.expr("max(group_total) AS present_count"),
        F.expr("min(value) FILTER (WHERE 2 * position >= group_total) AS lower"),
        F.expr("min(value) FILTER (WHERE 2 * position > group_total) AS upper"),
    )
    wanted = matrix.frame.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(str, folds))})) AS fold"
    )
    return (
        wanted.selectExpr(
            "fold", f"posexplode({sql.text_array(matrix.numeric)}) AS (slot, feature)"
        )
        .join(medians, ["fold", "slot"], "left")
        .selectExpr(
            "fold",
            "feature",
            "coalesce(present_count, 0) AS present_count",
            "if(lower = upper, lower, lower / 2 + upper / 2) AS median_value",
        )
    )


def exact_quantiles(
    matrix: FeatureMatrix, parts: int, rank_error: float = 0.002
) -> DataFrame:
    """``(slot, edges)``: of an input's n values, those at the ranks ceil(k * n / ``parts``) for 0 < k < ``parts``.

    A sketch brackets each of them within ``rank_error``. A value between two brackets is moved up to the next one,
    which changes no quantile and leaves few distinct values to shuffle and rank. The matrix should be a stored one.
    """
    values = matrix.present_values()
    shares = [
        sql.double(k / parts + side)
        for k in range(1, parts)
        for side in (-rank_error, rank_error)
    ]
    sketch = f"percentile_approx(value, {sql.array(shares, 'double')}, {_sketch_accuracy(rank_error)}) AS edges"
    brackets = values.groupBy("slot").agg(F.expr(sketch))
    # ``brackets`` has one row per input.
    placed = assign_bins(values.join(F.broadcast(brackets), "slot"), len(shares))
    moved = "if(bin % 2 = 1, value, coalesce(get(edges, bin), double('inf'))) AS value"
    ranked = add_running_total(
        placed.groupBy("slot", F.expr(moved)).count(),
        ["value"],
        within=["slot"],
        weight="count",
    )
    rank = f"(k * group_total + {parts - 1}) DIV {parts}"
    held = f"filter(sequence(1, {parts - 1}), k -> {rank} > position - count AND {rank} <= position)"
    edges = F.expr("sort_array(collect_list(value)) AS edges")
    return (
        ranked.selectExpr("slot", "value", f"explode({held})")
        .groupBy("slot")
        .agg(edges)
    )


def approx_medians(matrix: FeatureMatrix, rank_error: float = 0.001) -> DataFrame:
    """``(feature, present_count, approx_median)`` in one pass, within ``rank_error * count`` ranks."""
    values = matrix.present_values()
    medians = values.groupBy("slot").agg(
        F.expr("count(*) AS present_count"),
        F.expr(
            f"percentile_approx(value, 0.5D, {_sketch_accuracy(rank_error)}) AS approx_median"
        ),
    )
    return matrix.per_feature(medians).fillna({"present_count": 0})


def quantile_bins(
    matrix: FeatureMatrix, bins: int = 64, rank_error: float = 0.002, label: str = LABEL
) -> DataFrame:
    """``(feature, bin_no, min_value, max_value, row_count, target_1_count)`` for every non-empty bin.

    An input with at most ``bins`` distinct values gets one bin per value. Otherwise the edges are
    within ``rank_error * count`` ranks of the even quantiles. All counts are exact. The matrix is read
    twice, so it should be a stored one.
    """
    values = matrix.present_values(f"{sql.identifier(label)} AS label")
    quantiles = sql.array((sql.double(k / bins) for k in range(1, bins)), "double")
    # The distinct estimate only has to tell "possibly few" from "certainly many"; few are then counted.
    sketches = values.groupBy("slot").agg(
        F.expr(
            f"percentile_approx(value, {quantiles}, {_sketch_accuracy(rank_error)}) AS edges"
        ),
        F.expr(f"approx_count_distinct(value) <= {4 * bins} AS few_values"),
    )
    # ``sketches`` has one row per input.
    placed = assign_bins(values.join(F.broadcast(sketches), "slot"), bins - 1)
    cells = placed.groupBy(
        "slot", "bin", F.expr("if(few_values, value, NULL) AS own_value")
    ).agg(
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("count(*) AS row_count"),
        F.expr("count_if(label = 1) AS target_1_count"),
    )
    own_bin = f"if(count(*) OVER (PARTITION BY slot) <= {bins}, own_value, NULL)"
    return (
        cells.withColumn("own_value", F.expr(own_bin))
        .groupBy("slot", "bin", "own_value")
        .agg(
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(target_1_count) AS target_1_count"),
        )
        .selectExpr(
            f"{sql.text_array(matrix.numeric)}[slot] AS feature",
            "row_number() OVER (PARTITION BY slot ORDER BY min_value) AS bin_no",
            "* EXCEPT (slot, bin, own_value)",
        )
    )


def assign_bins(values: DataFrame, edge_count: int) -> DataFrame:
    """Add ``bin``, the number of ``edges`` below ``value``, by a binary search that stays in generated code."""
    values = values.selectExpr("*", "0 AS bin")
    for bit in reversed(range(edge_count.bit_length())):
        step = 1 << bit
        values = values.withColumn(
            "bin", F.expr(f"bin + if(get(edges, bin + {step - 1}) < value, {step}, 0)")
        )
    return values


def _sketch_accuracy(rank_error: float) -> int:
    """A sketch accuracy that spends only half of the allowed error, leaving room for rounded ranks."""
    return round(2 / rank_error)
