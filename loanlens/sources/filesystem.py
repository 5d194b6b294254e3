"""File system helpers built on the Hadoop FileSystem API, so that any path the cluster supports works."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(directory: str, *names: str) -> str:
    """Join path components onto ``directory``."""
    return "/".join([str(directory).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for code that does not share its defaults."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names directly under ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_skipped_files(
    spark: SparkSession, directory: str
) -> tuple[list[str], list[str]]:
    """Return the names of the files that Spark scans skip: empty files, and non-empty ones starting with '_' or '.'."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    empty = (status for status in fs.listStatus(hadoop_path) if not status.getLen())
    hidden = (
        status
        for status in fs.globStatus(
            _get_filesystem_and_path(spark, join(directory, "[_.]*"))[1]
        )
        or ()
        if status.getLen()
    )
    return tuple(
        [status.getPath().getName() for status in statuses if status.isFile()]
        for statuses in (empty, hidden)
    )


def list_numbered(spark: SparkSession, directory: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of the entries named ``<prefix><N>`` in ``directory``, in ascending order."""
    matches = (
        re.fullmatch(re.escape(prefix) + r"(\d+)", name)
        for name in list_names(spark, directory)
    )
    return sorted(int(match[1]) for match in matches if match)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or Spark output directory, in epoch milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        status.isDirectory() and completed_at(spark, path)
    ) or status.getModificationTime()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot rename {source} to {target}")


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has a ``_SUCCESS`` marker. An interrupted write leaves none."""
    return exists(spark, join(directory, SUCCESS_MARKER))


def completed_at(spark: SparkSession, directory: str) -> int | None:
    """Return when the write to ``directory`` completed, in epoch milliseconds, or None if it did not."""
    fs, marker = _get_filesystem_and_path(spark, join(directory, SUCCESS_MARKER))
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Create the ``_SUCCESS`` marker in ``directory``."""
    fs, marker = _get_filesystem_and_path(spark, join(directory, SUCCESS_MARKER))
    fs.create(marker).close()
