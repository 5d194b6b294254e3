"""Measure feature drift between the training population and pending applicants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import sql
from loanlens.functions.measures import as_number
from loanlens.operators.matrix import FeatureMatrix
from loanlens.operators.quantiles import assign_bins, exact_quantiles

NUM_PSI_BINS = 10
# Lower bound on a bin's proportion, which keeps the logarithm finite for empty bins.
MIN_BIN_PROPORTION = 0.0001
# Mathematically equal means can differ by floating-point error but must fall in the same bin.
EDGE_TOLERANCE = 1e-9


def compute_psi_by_feature(df: DataFrame) -> DataFrame:
    """Return (feature, bin_count, psi, unseen_rows) per input, given rows whose ``dataset`` is 'train' or 'test'.

    Numeric features are binned at the exact training deciles. Each category gets its own bin, as do missing
    values. ``psi`` is the population stability index over the non-empty bins, or null if either dataset is empty.
    ``unseen_rows`` counts the test rows in bins with no training rows.
    """
    matrix = FeatureMatrix.pack(
        df, keep=["dataset"], with_categories=True
    ).materialize()
    dataset_sizes = dict(matrix.frame.groupBy("dataset").count().collect())
    padded_edges_expr = f"transform(edges, edge -> nanvl(edge + {sql.double(EDGE_TOLERANCE)} * greatest(1, abs(edge)), edge))"
    edges_df = exact_quantiles(
        matrix.where("dataset = 'train'"), NUM_PSI_BINS
    ).withColumn("edges", F.expr(padded_edges_expr))
    numeric_values_df = matrix.frame.selectExpr(
        "dataset", "posexplode(numbers) AS (slot, value)"
    )
    # ``edges_df`` has only one row per feature, so it is safe to broadcast.
    binned_df = assign_bins(
        numeric_values_df.join(F.broadcast(edges_df), "slot", "left"), NUM_PSI_BINS - 1
    )
    numeric_bins_df = binned_df.withColumn(
        "bin", F.expr(f"nvl2({as_number('value')}, bin, NULL)")
    )
    category_bins_df = matrix.frame.selectExpr(
        "dataset", "posexplode(categories) AS (slot, bin)"
    )
    return _compute_psi_from_bins(numeric_bins_df, matrix.numeric, dataset_sizes).union(
        _compute_psi_from_bins(category_bins_df, matrix.categorical, dataset_sizes)
    )


def _compute_psi_from_bins(
    binned_df: DataFrame, feature_names: Sequence[str], dataset_sizes: Mapping[str, int]
) -> DataFrame:
    datasets = ("train", "test")
    min_proportion = sql.double(MIN_BIN_PROPORTION)
    expected, actual = (
        f"greatest({name} / {dataset_sizes.get(name, 1)}, {min_proportion})"
        for name in datasets
    )
    metric_exprs = {
        "bin_count": "count(*)",
        "psi": (
            f"sum(({actual} - {expected}) * ln({actual} / {expected}))"
            if len(dataset_sizes) == 2
            else "double(NULL)"
        ),
        "unseen_rows": "sum(if(train = 0, test, 0))",
    }
    bin_counts_df = binned_df.groupBy("slot", "bin").agg(
        *(F.expr(f"count_if(dataset = '{name}') AS {name}") for name in datasets)
    )
    slot_metrics_df = bin_counts_df.groupBy("slot").agg(
        *map(F.expr, sql.alias_expressions(metric_exprs))
    )
    features_df = binned_df.sparkSession.sql(
        f"SELECT posexplode({sql.text_array(feature_names)}) AS (slot, feature)"
    )
    return (
        features_df.join(slot_metrics_df, "slot", "left")
        .drop("slot")
        .fillna(0, ["bin_count", "unseen_rows"])
    )
