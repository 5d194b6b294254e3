"""Repartitioning for transformations with a high per-row cost."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MAX_PARTS_PER_SPLIT = 4


def repartition_for_parallelism(
    df: DataFrame, key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` by ``key`` if its source ``scan`` has fewer input splits than there are cores.

    Spark sizes partitions by compressed bytes, which suits cheap transformations but leaves a small table to be
    parsed by a single task. If the scan has enough splits, ``df`` is returned unchanged. ``scan`` defaults to ``df``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = (df if scan is None else scan).rdd.getNumPartitions()
    return (
        df
        if splits >= cores
        else df.repartition(min(cores, _MAX_PARTS_PER_SPLIT * max(splits, 1)), key)
    )
