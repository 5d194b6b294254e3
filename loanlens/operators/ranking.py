"""Exact row numbers and running totals, computed without sorting a whole group in one task.

A window that is unpartitioned, or partitioned by a class label, runs in one or two tasks. These operators split
the sort order into contiguous ranges (slices) instead. Each slice is summed independently, and the slice totals,
a table whose size does not depend on the row count, give each slice its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import sql
from loanlens.sources.scratch import materialize

SLICE_COLUMN = "_slice"

_HASH_SLICE_BITS = 14


def add_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` into slices of similar size and add the ascending slice ID as ``SLICE_COLUMN``.

    Spark resamples the range boundaries each time it plans the result, so a caller that reads it twice must
    materialize it first.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def add_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    weight: str = "1L",
) -> DataFrame:
    """Add ``position``, the cumulative sum of ``weight`` including the current row, and ``group_total``.

    With the default weight these are the 1-based row number and the group size. ``order_by`` must have no
    ties. The ``within`` columns must be non-null and of bounded cardinality, such as class labels or column
    names; they may be heavily skewed.
    """
    return _running_total_by_slice(
        materialize(add_range_slices(df, [*within, *order_by])),
        order_by,
        within,
        weight,
    )


def add_random_position(
    df: DataFrame, key: str, within: Sequence[str], seed: int, salt: str
) -> DataFrame:
    """Add ``position`` and ``group_total`` like ``add_running_total``, in a pseudo-random order of the unique ``key``.

    The order depends only on the key, ``seed`` and ``salt``, never on row order or partitioning.
    Hashes are uniform, so their leading bits give evenly sized slices without sampling or materialization.
    """
    hash_expr = f"xxhash64({sql.text(salt)}, {seed}L, {sql.identifier(key)})"
    sliced_df = df.selectExpr(
        "*", f"shiftright({hash_expr}, {64 - _HASH_SLICE_BITS}) AS {SLICE_COLUMN}"
    )
    return _running_total_by_slice(sliced_df, [F.expr(hash_expr), key], within, "1L")


def add_report_rank(
    report_df: DataFrame, rank_column: str, *order_by: Column | str
) -> DataFrame:
    """Add a 1-based row number. Sorts in a single task, so use it only for reports with one row per model or column."""
    return report_df.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order_by))
    )


def _running_total_by_slice(
    sliced_df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    weight: str,
) -> DataFrame:
    partition_clause = (
        f"PARTITION BY {', '.join(map(sql.identifier, within))}" if within else ""
    )
    offsets = (
        sliced_df.groupBy(*within, SLICE_COLUMN)
        .agg(F.expr(f"sum({weight}) AS _weight"))
        .selectExpr(
            *map(sql.identifier, within),
            SLICE_COLUMN,
            f"sum(_weight) OVER ({partition_clause} ORDER BY {SLICE_COLUMN}) - _weight AS _start",
            f"sum(_weight) OVER ({partition_clause}) AS group_total",
        )
    )
    window = (
        Window.partitionBy(*within, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # ``offsets`` has at most one row per slice and group, so it is safe to broadcast.
    return (
        sliced_df.withColumn("_in_slice", F.expr(f"sum({weight})").over(window))
        .join(F.broadcast(offsets), [*within, SLICE_COLUMN])
        .selectExpr(
            *(
                sql.identifier(name)
                for name in sliced_df.columns
                if name != SLICE_COLUMN
            ),
            "_start + _in_slice AS position",
            "group_total",
        )
    )
