"""Score document quality using similarity-weighted k-nearest neighbours (k-NN) in a latent semantic space.

The features are words, word shapes and phrase repetition distances. Their TF-IDF vectors are reduced by truncated
SVD (Deerwester et al., 1990). A bounded set of labelled training vectors is broadcast, and each document is
compared with all of them in an exact, blockwise search that needs no shuffle.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrays import (
    offsets_to_run_ids,
    pack_matrix,
    iter_text_slices,
    unpack_matrix,
)
from loanlens.llm.frames import (
    select_binary_labels,
    sample_labelled_documents,
    checkpoint_and_clean_up,
    broadcast_with_code,
    text_or_empty,
    select_texts,
)
from loanlens.llm.words import WordMapper

_WORD_TERMS = 512
_SHAPE_TERMS = 480
_REPEAT_TERMS = 32
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS
_WORD_DTYPE = np.dtype([("hash", "<u4"), ("term", "<u2"), ("shape_term", "<u2")])
_PHRASE_WORDS = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_DOCUMENTS_PER_BLOCK = 128
_GRAM_SHARDS = 4


class TermCounter:
    """Compute term frequencies using feature hashing."""

    def __init__(self) -> None:
        self._words = WordMapper(partial(map, _extract_word_features), _WORD_DTYPE)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the document-term count matrix for one slice of texts."""
        words, offsets = self._words(texts)
        doc_indices = offsets_to_run_ids(offsets)
        repeat_starts, distances = _find_repeated_phrases(words["hash"], doc_indices)
        repeat_terms = _NUM_TERMS - _REPEAT_TERMS + np.log2(distances).astype(np.int64)
        row_offsets = doc_indices * _NUM_TERMS
        flat_indices = np.concatenate(
            [
                row_offsets + words["term"],
                row_offsets + words["shape_term"],
                row_offsets[repeat_starts] + repeat_terms,
            ]
        )
        return (
            np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS)
            .reshape(-1, _NUM_TERMS)
            .astype(np.float32)
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """k-NN model holding the latent space and the training documents' unit ``vectors`` and ``labels``."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @property
    def prior(self) -> float:
        """The fraction of positive training labels, or 0.5 if the training set is empty."""
        return float(self.labels.mean()) if len(self.labels) else 0.5

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's k nearest neighbours, including ties at rank k."""
        scores = np.full(len(vectors), self.prior)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(vectors) if k else 0, _DOCUMENTS_PER_BLOCK):
            similarities = (
                vectors[start : start + _DOCUMENTS_PER_BLOCK] @ self.vectors.T
            )
            thresholds = np.maximum(
                np.partition(similarities, -k, axis=1)[:, -k] - 1e-12, 1e-12
            )
            rows, neighbour_indices = np.divmod(
                np.flatnonzero(similarities >= thresholds[:, None]), len(self.labels)
            )
            weights = similarities[rows, neighbour_indices]
            votes, total_weight = (
                np.bincount(rows, values, len(similarities))
                for values in (weights * self.labels[neighbour_indices], weights)
            )
            np.divide(
                votes,
                total_weight,
                out=scores[start : start + len(similarities)],
                where=total_weight > 0,
            )
        return scores


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column, scoring each row independently on its full text.

    Null, empty or blank text scores 0. Any other text with no similar training document gets the model's prior.
    Duplicate rows get the same score, nulls in other columns have no effect, and empty input gives empty output.
    """
    model_and_counter_bc = broadcast_with_code(
        docs.sparkSession, (model, TermCounter())
    )

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        knn_model, counter = model_and_counter_bc.value
        scores = np.zeros(len(texts))
        for rows in iter_text_slices(texts):
            counts = counter(texts[rows])
            scores[rows] = knn_model.vote(
                _embed(counts, knn_model.idf, knn_model.axes)
            ) * counts.any(axis=1)
        return pa.array(scores)

    return docs.withColumn("score", predict_quality(text_or_empty(text_column)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_training_rows: int = 10_000,
    dimensions: int = 64,
    neighbours: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit the latent space and k-NN model on at most ``max_training_rows`` documents labelled 0 or 1."""
    counter_bc = broadcast_with_code(docs.sparkSession, TermCounter())

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                counts = pack_matrix(counter_bc.value(batch["text"][rows]))
                yield batch[rows].select(["doc_id", "label"]).append_column(
                    "counts", counts
                )

    binary_labels = select_binary_labels(labels, id_column, label_column)
    training_docs = sample_labelled_documents(
        select_texts(docs, id_column, text_column), binary_labels, max_training_rows
    )
    term_counts = checkpoint_and_clean_up(
        training_docs.mapInArrow(count_terms, "doc_id long, label int, counts binary")
    )
    idf, axes = _fit_latent_space(term_counts, dimensions)

    @F.arrow_udf("binary")
    def embed_counts(counts: pa.Array) -> pa.Array:
        return pack_matrix(_embed(unpack_matrix(counts, np.float32), idf, axes))

    training_set = (
        term_counts.select("doc_id", "label", embed_counts("counts").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = (
        unpack_matrix(training_set["vector"], np.float64)
        if len(training_set)
        else np.zeros((0, axes.shape[1]))
    )
    return QualityModel(
        idf, axes, vectors, training_set["label"].to_numpy(), neighbours
    )


def _fit_latent_space(
    term_counts: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDF weights and the top right singular vectors of the training TF-IDF matrix."""

    def sum_over_shards(statistic_fn) -> np.ndarray:
        def aggregate_shard(shard: pa.Table) -> pa.Table:
            counts = unpack_matrix(shard.sort_by("doc_id")["counts"], np.float32)
            return pa.table(
                {"part": [statistic_fn(counts).astype(np.float32).tobytes()]}
            )

        shards = term_counts.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(_GRAM_SHARDS))
        ).groupBy("shard")
        partial_sums = sorted(
            bytes(row.part)
            for row in shards.applyInArrow(aggregate_shard, "part binary").collect()
        )
        zero_value = statistic_fn(np.zeros((0, _NUM_TERMS), np.float32)).astype(
            np.float64
        )
        return sum(
            (
                np.frombuffer(part, np.float32).reshape(zero_value.shape)
                for part in partial_sums
            ),
            zero_value,
        )

    *doc_frequencies, num_docs = sum_over_shards(
        lambda counts: np.append((counts > 0).sum(axis=0), len(counts))
    )
    idf = 1 + np.log((1 + num_docs) / (1 + np.array(doc_frequencies)))
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum_over_shards(lambda counts: (tf_idf := _tf_idf(counts, idf)).T @ tf_idf)
    )
    return idf, eigenvectors[:, -dimensions:] * (
        eigenvalues[-dimensions:] > 1e-6 * eigenvalues[-1]
    )


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF vectors, using square-root TF so that direction is independent of text length."""
    return _normalise_rows(np.sqrt(counts) * idf)


def _embed(counts: np.ndarray, idf: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return _normalise_rows(_tf_idf(counts, idf) @ axes)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _extract_word_features(text: bytes) -> bytes:
    features = bytearray()
    for word in text.decode(errors="replace").split():
        word_hash = xxhash.xxh32_intdigest(word.lower().encode())
        shape_term = (
            _WORD_TERMS
            + xxhash.xxh32_intdigest(_word_shape(word).encode()) % _SHAPE_TERMS
        )
        features += struct.pack("<IHH", word_hash, word_hash % _WORD_TERMS, shape_term)
    return bytes(features)


def _word_shape(word: str) -> str:
    """Return the word's pattern of uppercase, lowercase, digit and other characters, plus its length bucket."""
    char_classes = (
        (
            "A"
            if char.isupper()
            else "a" if char.isalpha() else "0" if char.isdigit() else char
        )
        for char in word
    )
    return (
        "".join(char_class for char_class, _ in groupby(char_classes))
        + f" {len(word).bit_length()}"
    )


def _find_repeated_phrases(
    word_hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each phrase repeated within a document and its distance in words to the previous occurrence."""
    num_phrases = max(len(word_hashes) - _PHRASE_WORDS + 1, 0)
    phrase_hashes = doc_indices[:num_phrases].astype(np.uint32)
    for shift in range(_PHRASE_WORDS):
        phrase_hashes = (
            phrase_hashes ^ phrase_hashes >> 15
        ) * _HASH_MULTIPLIER + word_hashes[shift : shift + num_phrases]
    starts = np.flatnonzero(
        doc_indices[:num_phrases] == doc_indices[_PHRASE_WORDS - 1 :]
    )
    sorted_keys = np.sort(phrase_hashes[starts].astype(np.int64) << 31 | starts)
    phrase_hashes = sorted_keys >> 31
    starts = sorted_keys & (1 << 31) - 1
    candidates = np.flatnonzero(phrase_hashes[1:] == phrase_hashes[:-1])
    earlier = starts[candidates]
    later = starts[candidates + 1]
    word_matches = [
        word_hashes[earlier + shift] == word_hashes[later + shift]
        for shift in range(_PHRASE_WORDS)
    ]
    is_repeat = np.logical_and.reduce(
        [doc_indices[earlier] == doc_indices[later], *word_matches]
    )
    return later[is_repeat], (later - earlier)[is_repeat]
