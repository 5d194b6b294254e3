"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Training uses FTRL-Proximal with elastic-net penalties (McMahan et al., 2013). In every epoch, each shard of the
training sample starts from the shared state, and the resulting states are averaged (McDonald, Hall and Mann, 2010).
Probabilities are then calibrated by temperature scaling on held-out documents (Guo et al., 2017). Prediction is
a single pass with no shuffle.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.errors import SchemaError
from loanlens.llm.arrays import (
    lengths_to_offsets,
    pack,
    run_offsets,
    sum_by_run,
    iter_text_slices,
    unpack,
    unpack_matrix,
)
from loanlens.llm.frames import (
    SEED,
    column,
    sample_labelled_documents,
    checkpoint_and_clean_up,
    broadcast_with_code,
    text_or_empty,
    select_texts,
)

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65

_MAX_NGRAM_LENGTH = 3
# Sized so that an n-gram hash and the text's index within its slice fit together in 32 bits.
_NGRAM_HASH_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 17
_TRAINING_SHARDS = 8
_CALIBRATION_SHARDS = 2
_STATE_SCHEMA = "label string, state binary"
_SEPARATOR, _MARK, _LETTER = range(3)


class SparseNgrams(NamedTuple):
    """A CSR matrix with one row per text: n-gram hashes or feature indices, their values, and the row offsets."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_table(cls, table: pa.Table | pa.RecordBatch) -> SparseNgrams:
        columns, offsets = unpack(table["grams"], np.uint32)
        return cls(columns, unpack(table["counts"], np.float32)[0], offsets)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights`` (one row per language), giving a (texts, languages) matrix."""
        return np.column_stack(
            [
                sum_by_run(row[self.columns] * self.values, self.offsets)
                for row in weights
            ]
        )


class NgramCounter:
    """Counts character 1- to 3-grams in lower-cased text, collapsing each run of non-letters to one space."""

    def __init__(self) -> None:
        kind_by_category = {"L": _LETTER, "M": _MARK}
        categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        self._kinds = np.array(
            [kind_by_category.get(category[0], _SEPARATOR) for category in categories],
            np.uint8,
        )

    def __call__(self, texts: pa.Array) -> tuple[SparseNgrams, np.ndarray]:
        """Return the n-gram counts for one slice of texts, and a mask of the texts that contain a letter."""
        lowered = [
            f" {text.decode(errors='replace').lower()} "
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        text_offsets = lengths_to_offsets(np.array([len(text) for text in lowered]))
        code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
        char_kinds = self._kinds[code_points]
        in_word = char_kinds != _SEPARATOR
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[text_offsets[:-1]] = True
        code_points = np.where(in_word, code_points, ord(" "))[keep_mask]
        text_prefixes = np.arange(len(lowered), dtype=np.uint32) << _NGRAM_HASH_BITS
        char_prefixes = np.repeat(
            text_prefixes, np.add.reduceat(keep_mask, text_offsets[:-1])
        )
        keys = []
        hashes = np.zeros(len(code_points), np.uint32)
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes[: len(code_points) - shift] + code_points[shift:]
            ) * _HASH_MULTIPLIER
            in_same_text = char_prefixes[: len(hashes)] == char_prefixes[shift:]
            keys.append(
                (char_prefixes[shift:] | hashes >> (32 - _NGRAM_HASH_BITS))[
                    in_same_text
                ]
            )
        keys = np.sort(np.concatenate(keys))
        key_offsets = run_offsets(keys)
        keys = keys[key_offsets[:-1]]
        offsets = np.append(np.searchsorted(keys, text_prefixes), len(keys))
        ngrams = SparseNgrams(
            keys & (1 << _NGRAM_HASH_BITS) - 1,
            np.diff(key_offsets).astype(np.float32),
            offsets,
        )
        return ngrams, np.maximum.reduceat(char_kinds, text_offsets[:-1]) == _LETTER


class Vocabulary(NamedTuple):
    """The feature index of each n-gram hash and the IDF of each feature. Index 0 means out of vocabulary."""

    features: np.ndarray
    idf: np.ndarray

    def tf_idf(self, ngrams: SparseNgrams) -> SparseNgrams:
        """Return L2-normalised TF-IDF rows with sublinear (logarithmic) term frequencies."""
        columns = self.features[ngrams.columns].astype(np.intp)
        values = (1 + np.log(ngrams.values)) * self.idf[columns]
        norms = np.maximum(np.sqrt(sum_by_run(values * values, ngrams.offsets)), 1e-12)
        return SparseNgrams(
            columns, values / np.repeat(norms, np.diff(ngrams.offsets)), ngrams.offsets
        )


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser. Its state array stacks the adjusted gradient sums and the squared gradient sums."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 8

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from ``state``. A weight is zero where the absolute gradient sum is below ``l1``."""
        grad_sums, squared_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )

    def run_epoch(
        self,
        state: np.ndarray,
        rows: SparseNgrams,
        targets: np.ndarray,
        class_weights: np.ndarray,
    ) -> np.ndarray:
        """Return the state after one pass over ``rows``. Each step updates only the features in its mini-batch."""
        state = state.copy()
        for start in range(0, len(targets), self.batch_rows):
            batch_targets = targets[start : start + self.batch_rows]
            offsets = rows.offsets[start : start + len(batch_targets) + 1]
            active_features, columns = np.unique(
                rows.columns[offsets[0] : offsets[-1]], return_inverse=True
            )
            batch = SparseNgrams(
                columns, rows.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            grad_sums, squared_sums = active_state = state[:, :, active_features]
            weights = self.weights(active_state)
            errors = (
                _softmax(batch.times(weights)) - np.eye(len(weights))[batch_targets]
            ) * class_weights[batch_targets, None]
            gradient_terms = (
                np.repeat(errors, np.diff(offsets), axis=0).T * batch.values
            )
            gradient = np.array(
                [
                    np.bincount(columns, row, len(active_features))
                    for row in gradient_terms
                ]
            )
            sigma = (
                np.sqrt(squared_sums + gradient**2) - np.sqrt(squared_sums)
            ) / self.alpha
            state[:, :, active_features] = (
                grad_sums + gradient - sigma * weights,
                squared_sums + gradient**2,
            )
        return state


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language classifier. ``weights`` has one row per language and one column per ``vocabulary`` feature."""

    languages: tuple[str, ...]
    counter: NgramCounter
    vocabulary: Vocabulary
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, ngrams: SparseNgrams) -> np.ndarray:
        return (
            self.vocabulary.tf_idf(ngrams).times(self.weights).astype(np.float64)
            / self.temperature
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct per text with the most likely language (``lang_pred``) and its probability (``score``)."""
        label_indices = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        for rows in iter_text_slices(texts, _SLICE_BYTES) if self.languages else ():
            ngrams, has_letter = self.counter(texts[rows])
            probabilities = _softmax(self.logits(ngrams))
            label_indices[rows] = (probabilities.argmax(axis=1) + 1) * has_letter
            scores[rows] = probabilities.max(axis=1) * has_letter
        labels = pa.array([UNDETERMINED, *self.languages]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` columns, classifying each row independently on its full text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties are broken by language name. Duplicate rows get the same prediction, nulls in other columns have no effect,
    and empty input returns an empty DataFrame.
    """
    prediction = _prediction_column(docs.sparkSession, model, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, predicted to be in one of ``languages`` with at least ``min_confidence``.

    ``languages`` defaults to the model's languages. If it is omitted and the model has none, there is nothing to
    classify, so every text that contains a letter is kept.
    """
    if languages is None and not model.languages:
        return docs.where(text_or_empty(text_column).rlike(r"\p{L}"))
    prediction = _prediction_column(docs.sparkSession, model, text_column)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_confidence)
    )


def fit_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    *,
    max_rows_per_language: int = 2_000,
    max_languages: int = 500,
    max_features: int = 65_536,
    optimiser: FtrlOptimiser = FtrlOptimiser(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a model on at most ``max_rows_per_language`` documents per language, with balanced class weights.

    Rows with no id, no label or no letters are excluded from training. The features are the ``max_features`` n-grams
    with the highest document frequency. The sample and the model grow with the number of labels, so a label column
    with more than ``max_languages`` distinct values raises ``SchemaError``.
    """
    labels = docs.select(
        column(id_column).cast("long"), column(label_column).cast("string")
    ).toDF("doc_id", "label")
    if (num_labels := labels.agg(F.count_distinct("label")).first()[0]) > max_languages:
        raise SchemaError(
            f"{label_column} has {num_labels} values, more than max_languages = {max_languages}"
        )
    sampled_docs = sample_labelled_documents(
        select_texts(docs, id_column, text_column),
        labels,
        max_rows_per_language,
        per_label=True,
    )
    counter = NgramCounter()
    sample = checkpoint_and_clean_up(_count_ngrams(sampled_docs, counter))
    label_counts = dict(
        sorted(sample.where("shard >= 0").groupBy("label").count().collect())
    )
    vocabulary = _fit_vocabulary(sample, sum(label_counts.values()), max_features)
    model = LanguageModel(
        tuple(label_counts),
        counter,
        vocabulary,
        _train(sample, label_counts, vocabulary, optimiser),
    )
    return replace(
        model, temperature=_fit_temperature(sample.where("shard < 0"), model)
    )


def _prediction_column(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    broadcast_model = broadcast_with_code(spark, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return predict_language(text_or_empty(text_column))


def _count_ngrams(sampled_docs: DataFrame, counter: NgramCounter) -> DataFrame:
    """Count each document's n-grams and assign it a ``shard``. Negative shards are held out for calibration."""
    broadcast_counter = broadcast_with_code(sampled_docs.sparkSession, counter)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _SLICE_BYTES):
                (ngrams, counts, offsets), has_letter = broadcast_counter.value(
                    batch["text"][rows]
                )
                columns = [
                    batch["doc_id"][rows],
                    batch["label"][rows],
                    pack(ngrams, offsets),
                    pack(counts, offsets),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "label", "grams", "counts"]
                ).filter(has_letter)

    # Assign shards round-robin within each language's bounded sample, so its first documents go to training.
    row_index_sql = f"row_number() OVER (PARTITION BY label ORDER BY xxhash64(doc_id, {SEED + 1}), doc_id) - 1"
    ngram_counts = sampled_docs.mapInArrow(
        count_batches, "doc_id long, label string, grams binary, counts binary"
    )
    return ngram_counts.selectExpr(
        "*",
        f"{_TRAINING_SHARDS - 1} - ({row_index_sql}) % {_TRAINING_SHARDS + _CALIBRATION_SHARDS} AS shard",
    )


def _fit_vocabulary(sample: DataFrame, num_docs: int, max_features: int) -> Vocabulary:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams, counts = np.unique(
                SparseNgrams.of_table(batch).columns, return_counts=True
            )
            yield pa.record_batch(
                {"gram": ngrams.astype(np.int64), "documents": counts}
            )

    partial_counts = sample.where("shard >= 0").mapInArrow(
        count_documents, "gram long, documents long"
    )
    doc_frequencies = partial_counts.groupBy("gram").agg(
        F.sum("documents").alias("documents")
    )
    top_ngrams = (
        doc_frequencies.orderBy(F.desc("documents"), "gram")
        .limit(max_features)
        .toArrow()
    )
    features = np.zeros(1 << _NGRAM_HASH_BITS, np.int32)
    features[top_ngrams["gram"].to_numpy()] = np.arange(len(top_ngrams)) + 1
    idf = 1 + np.log((1 + num_docs) / (1 + top_ngrams["documents"].to_numpy()))
    return Vocabulary(features, np.append(0, idf).astype(np.float32))


def _train(
    sample: DataFrame,
    label_counts: dict[str, int],
    vocabulary: Vocabulary,
    optimiser: FtrlOptimiser,
) -> np.ndarray:
    spark = sample.sparkSession
    languages = pa.array(list(label_counts), pa.string())
    class_weights = np.array(
        [
            sum(label_counts.values()) / len(label_counts) / count
            for count in label_counts.values()
        ]
    )

    def train_epoch(state: np.ndarray, epoch: int) -> np.ndarray:
        broadcast_inputs = broadcast_with_code(spark, (vocabulary, state))

        def train_shard(shard: pa.Table) -> pa.Table:
            vocab, start_state = broadcast_inputs.value
            shard = shard.sort_by("turn")
            targets = pc.index_in(shard["label"], languages).to_numpy()
            end_state = optimiser.run_epoch(
                start_state,
                vocab.tf_idf(SparseNgrams.of_table(shard)),
                targets,
                class_weights,
            )
            return pa.table(
                {
                    "label": languages,
                    "state": [
                        label_state.tobytes()
                        for label_state in end_state.swapaxes(0, 1)
                    ],
                }
            )

        shards = (
            sample.where("shard >= 0")
            .withColumn("turn", F.xxhash64("doc_id", F.lit(epoch)))
            .groupBy("shard")
        )
        by_language = shards.applyInArrow(train_shard, _STATE_SCHEMA).groupBy("label")
        mean_states = dict(
            by_language.applyInArrow(_average_states, _STATE_SCHEMA).collect()
        )
        broadcast_inputs.destroy()
        return np.stack(
            [
                np.frombuffer(mean_states[language], np.float32).reshape(2, -1)
                for language in label_counts
            ],
            axis=1,
        )

    initial_state = np.zeros((2, len(label_counts), len(vocabulary.idf)), np.float32)
    return optimiser.weights(
        reduce(
            train_epoch, range(optimiser.epochs if label_counts else 0), initial_state
        )
    )


def _average_states(states: pa.Table) -> pa.Table:
    """Average the shard states for one language, summing in a fixed order so the result is deterministic."""
    mean = unpack_matrix(states.sort_by("state")["state"], np.float32).mean(axis=0)
    return pa.table({"label": states["label"][:1], "state": [mean.tobytes()]})


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss on the held-out documents, or 1 if there are none."""
    broadcast_model = broadcast_with_code(holdout.sparkSession, model)

    def predict_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "logits": list(
                        broadcast_model.value.logits(SparseNgrams.of_table(batch))
                    ),
                }
            )

    rows = sorted(
        holdout.mapInArrow(
            predict_logits, "label string, logits array<double>"
        ).collect()
    )
    if not rows:
        return 1.0
    logits = np.array([row.logits for row in rows])
    num_languages = len(model.languages)
    # Label smoothing keeps the temperature finite when every document is classified correctly (Platt, 1999).
    one_hot = np.eye(num_languages)[[model.languages.index(row.label) for row in rows]]
    targets = (one_hot * len(rows) + 1 / num_languages) / (len(rows) + 1)

    def log_loss(temperature: float) -> float:
        return -np.sum(targets * np.log(_softmax(logits / temperature) + 1e-300))

    return float(min(np.geomspace(0.01, 100, 201), key=log_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
