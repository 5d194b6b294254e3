"""SparkSession defaults and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_JOBS = 12

# By default, whole-stage codegen applies to operators with up to 100 columns. For an aggregation with 80 buffer
# fields, JIT compilation takes about 20 seconds, and until then it runs several times slower than without it.
CODEGEN_MAX_FIELDS_SETTING = "spark.sql.codegen.maxFields"
CODEGEN_MAX_FIELDS = 50

# Results do not depend on these settings, so every job also runs on an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Most jobs run the same six wide aggregations. These two settings let them reuse cached generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile methods above this size, so have Spark fall back from whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    CODEGEN_MAX_FIELDS_SETTING: str(CODEGEN_MAX_FIELDS),
    # Capturing the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state has one row per applicant or request, which is too large to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("loanlens").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def wide_steps_unfused(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to ``CODEGEN_MAX_FIELDS``, unless the session already sets a limit."""
    if spark.conf.get(CODEGEN_MAX_FIELDS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(CODEGEN_MAX_FIELDS_SETTING, CODEGEN_MAX_FIELDS)
    try:
        yield
    finally:
        spark.conf.unset(CODEGEN_MAX_FIELDS_SETTING)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[R]:
    """Apply ``action`` to each item in a thread pool so that the resulting Spark jobs run concurrently.

    Results preserve the order of ``items``. The threads inherit the caller's job group, so cancelling
    the group cancels all of their jobs.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run zero-argument callables with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
