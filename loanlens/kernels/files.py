"""File access from executor tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def read_file_contents(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each file named in ``batches`` from ``folder_uri`` and yield its (file_name, content)."""
    fs, folder = resolve_arrow_filesystem(folder_uri)
    for batch in batches:
        for file_name in batch["file_name"].to_pylist():
            with fs.open_input_file(f"{folder}/{file_name}") as file:
                yield pa.record_batch(
                    {"file_name": [file_name], "content": [file.read()]}
                )
