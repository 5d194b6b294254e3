"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import os
import re
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "LOANLENS_LOCAL_CHECKPOINTS"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A cluster must set it. A single-machine session that does not takes the folder in the environment variable
    ``LOANLENS_LOCAL_CHECKPOINTS``, or else one in Spark's warehouse.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            default_dir = filesystem.join(
                spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"
            )
            sc.setCheckpointDir(
                configured_dir or os.environ.get(LOCAL_FOLDER_VARIABLE, default_dir)
            )
        return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return filesystem.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving its partitions and their row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
