"""Store token ids in Arrow IPC stream files that a trainer can memory-map for zero-copy access.

A dataset is a directory of ``.arrows`` files and a Parquet ``manifest``. Each file contains whole documents,
concatenated in ascending id order and split into fixed-length sequences. Each sequence is one row with:

* ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids if the vocabulary requires them;
* ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
* ``doc_ids`` and ``doc_ends``: the documents that end in this sequence and their exclusive end offsets.

Each task attempt writes to unique file names, and only files listed in the committed manifest belong to the
dataset. Executor loss and speculative execution therefore cannot corrupt it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from loanlens.errors import MissingInputError
from loanlens.kernels.files import resolve_arrow_filesystem
from loanlens.llm.arrays import pack, iter_text_slices
from loanlens.llm.frames import broadcast_with_code, select_texts
from loanlens.llm.tokenizing import TOKEN_DTYPE, DocumentTokenizer, read_vocabulary
from loanlens.sources import filesystem

MANIFEST = "manifest"
SEQUENCES_PER_BATCH = 256

_MANIFEST_SCHEMA = (
    "file string, part long, file_no long, documents long, sequences long, tokens long"
)


class _DocumentBatch(NamedTuple):
    """A batch of consecutive documents, stored as a flat array of token ids with per-document offsets."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    sequence_length: int = 1024,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    pad_id: int = 0,
    file_tokens: int = 1 << 27,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to a new dataset and return its manifest.

    ``folder`` must be on shared storage. The manifest has one row per file: ``file``, its ``documents``,
    ``sequences`` and ``tokens`` counts, and ``first_token``, the total token count of all preceding files.
    The writer rolls over to a new file once the current one reaches ``file_tokens`` tokens.

    Null or empty text encodes to just ``end_id``, and long text spans multiple sequences. All rows are written,
    with null ids first and duplicate ids ordered by text. Empty input produces a dataset with no token files.
    Other columns are ignored. Raises ``FileExistsError`` instead of overwriting an existing dataset.
    """
    spark = docs.sparkSession
    manifest_path = filesystem.join(folder, MANIFEST)
    if filesystem.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds a token dataset")
    dataset_uri = filesystem.qualify_path(spark, folder)
    tokenizer = DocumentTokenizer(read_vocabulary(tokenizer_path), end_id)
    id_dtype = np.uint16 if max(tokenizer.largest_id, pad_id) < 1 << 16 else np.uint32
    tokenizer_bc = broadcast_with_code(spark, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_filesystem(dataset_uri)
        fs.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        slices = (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        )
        encoded_batches = (
            _DocumentBatch(rows["doc_id"], *tokenizer_bc.value(rows["text"]))
            for rows in slices
        )
        for file_no, first_batch in enumerate(encoded_batches):
            file_name = f"tokens-{partition_id:06d}-{file_no:04d}-{uuid.uuid4().hex[:12]}.arrows"
            with fs.open_output_stream(f"{root}/{file_name}") as sink:
                writer = _SequenceWriter(sink, sequence_length, id_dtype, pad_id)
                for doc_batch in chain([first_batch], encoded_batches):
                    writer.add(doc_batch)
                    if writer.counts["tokens"] >= file_tokens:
                        break
                writer.close()
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file": file_name,
                        "part": partition_id,
                        "file_no": file_no,
                        **writer.counts,
                    }
                ]
            )

    sorted_docs = (
        select_texts(docs, id_column, text_column)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    file_stats = sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    # The unpartitioned window is safe: it sees one small row per file, the same scale as any Spark write commit.
    first_token_expr = (
        "sum(tokens) OVER (ORDER BY part, file_no) - tokens AS first_token"
    )
    file_stats.selectExpr(
        "file", "documents", "sequences", "tokens", first_token_expr
    ).write.parquet(manifest_path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    path = filesystem.join(folder, MANIFEST)
    if not filesystem.is_complete(spark, path):
        raise MissingInputError(f"No complete token dataset at {folder}")
    return spark.read.parquet(path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset as (doc_id, start, ids) rows, where ``start`` is the document's global token offset."""
    manifest = read_manifest(spark, folder)
    dataset_uri = filesystem.qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_filesystem(dataset_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["first_token"]
            with fs.open_input_stream(f"{root}/{entry['file']}") as source:
                for doc_ids, ids, offsets in _split_documents(
                    pa.ipc.open_stream(source)
                ):
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": start + offsets[:-1],
                            "ids": pack(ids, offsets),
                        }
                    )
                    start += len(ids)
            if start != entry["first_token"] + entry["tokens"]:
                raise OSError(
                    f"{entry['file']} does not hold the {entry['tokens']} ids that the manifest lists"
                )

    partitioned_manifest = manifest.select("file", "first_token", "tokens").repartition(
        max(manifest.count(), 1)
    )
    return partitioned_manifest.mapInArrow(
        read_files, "doc_id long, start long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in a local token file. Opening it reads only the batch headers."""

    def __init__(self, path: str | os.PathLike):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(os.fspath(path))))
        self._length = sum(batch.num_rows for batch in self._batches)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and bit-packed attention mask as views of the memory-mapped file."""
        batch_index, row = divmod(range(self._length)[index], self._batches[0].num_rows)
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


class _SequenceWriter:
    """Buffer documents and write them in batches of ``SEQUENCES_PER_BATCH`` sequences; only the last may be smaller."""

    def __init__(
        self, sink: pa.NativeFile, sequence_length: int, id_dtype: type, pad_id: int
    ):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._length = sequence_length
        self._pad_id = pad_id
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)
        self.counts = {"documents": 0, "sequences": 0, "tokens": 0}

    def add(self, doc_batch: _DocumentBatch) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_batch.doc_ids])
        self._ends = np.concatenate(
            [self._ends, len(self._ids) + doc_batch.offsets[1:]]
        )
        self._ids = np.concatenate([self._ids, doc_batch.ids.astype(self._ids.dtype)])
        self.counts["documents"] += len(doc_batch.doc_ids)
        self.counts["tokens"] += len(doc_batch.ids)
        while len(self._ids) >= SEQUENCES_PER_BATCH * self._length:
            self._write(SEQUENCES_PER_BATCH * self._length)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()

    def _write(self, num_tokens: int) -> None:
        length = self._length
        num_rows = -(-num_tokens // self._length)
        ids = np.pad(
            self._ids[:num_tokens],
            (0, num_rows * length - num_tokens),
            constant_values=self._pad_id,
        )
        list_offsets = np.searchsorted(
            self._ends, np.arange(num_rows + 1) * length, "right"
        ).astype(np.int32)
        num_docs = int(list_offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(num_rows * length) < num_tokens), length
            ),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:num_docs]),
            pa.ListArray.from_arrays(
                list_offsets,
                pa.array((self._ends[:num_docs] - 1) % length + 1, pa.int32()),
            ),
        ]
        self._stream.write_batch(pa.record_batch(columns, self._schema))
        self._ids, self._doc_ids, self._ends = (
            self._ids[num_tokens:],
            self._doc_ids[num_docs:],
            self._ends[num_docs:] - num_tokens,
        )
        self.counts["sequences"] += num_rows


def _split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[_DocumentBatch]:
    """Yield the documents in one file. A document that spans batches is emitted with the batch in which it ends."""
    pending_chunks: list[np.ndarray] = []
    for batch in batches:
        ids = (
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
        )
        row_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
        doc_ends = (
            row_indices * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        if len(doc_ends):
            offsets = np.concatenate([[0], sum(map(len, pending_chunks)) + doc_ends])
            completed_ids = np.concatenate(
                [*pending_chunks, ids[: doc_ends[-1]]], dtype=TOKEN_DTYPE
            )
            yield _DocumentBatch(batch["doc_ids"].flatten(), completed_ids, offsets)
            pending_chunks, ids = [], ids[doc_ends[-1] :]
        pending_chunks.append(ids)
