"""Join and union helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import sql

MAX_BROADCAST_KEYS = 1_000_000


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame with packed columns.

    Spark assumes one element per array, so it would underestimate the size of such a DataFrame.
    """
    return df.hint("merge")


def get_semi_join_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of a numeric key for a semi-join, broadcast if at most ``MAX_BROADCAST_KEYS``.

    Broadcasting lets Spark filter the other side as it is scanned, without a shuffle.
    """
    keys = df.select(key).distinct()
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def left_join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join ``df``, whose keys may be skewed, with ``lookup_df``, which has one row per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a
    shuffle, and a DataFrame that was just aggregated by the key does not. Adding the key's hash to the join
    key gives that side its own shuffle. A lookup table that Spark measures as small is still broadcast.
    """
    key_hash = F.expr(f"hash({', '.join(map(sql.identifier, key))})")
    df = df.withColumn("_key_hash", key_hash)
    lookup_df = lookup_df.withColumn("_key_hash", key_hash)
    return df.join(lookup_df, [*key, "_key_hash"], "left").drop("_key_hash")


def outer_join_all(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Full-outer-join DataFrames that have one row per key and no other column in common.

    A chain of full outer joins shuffles at every step, because the coalesced key has no known
    partitioning. A union followed by one aggregation shuffles once, or not at all if all inputs are
    already partitioned by the key.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    agg_exprs = {
        name: f"any_value({sql.identifier(name)}, true)"
        for name in unioned.columns
        if name != key
    }
    return unioned.groupBy(key).agg(*map(F.expr, sql.alias_expressions(agg_exprs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs_by_name: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union named DataFrames, with each name in a leading ``tag_column`` and nulls for missing columns."""
    tagged = (
        df.selectExpr(f"{sql.text(name)} AS {tag_column}", "*")
        for name, df in dfs_by_name.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
