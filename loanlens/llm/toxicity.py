"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Two components are fitted from labels: the *lexicon* of insult words and stems with their weights, and the
*calibration* that maps a document's total clause weight and length to a probability. Scoring is a single pass
with no shuffle, and only clauses containing an insult or a harm verb are evaluated by the grammar.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.abuse_grammar import (
    CLAUSE_END,
    HARM,
    INSULT,
    OTHER,
    QUOTE,
    SEED_WORDS,
    build_clause_grammar,
)
from loanlens.llm.arrays import lengths_to_offsets, iter_text_slices
from loanlens.llm.frames import (
    SEED,
    select_binary_labels,
    sample_labelled_documents,
    checkpoint_and_clean_up,
    broadcast_with_code,
    text_or_empty,
    select_texts,
)
from loanlens.llm.shingles import MinHasher, Shingler
from loanlens.llm.words import WordMapper

DEFAULT_THRESHOLD = 0.3
SEED_WEIGHT = 0.8

# Matches a French elision such as t', a word including its apostrophes, a clause terminator with any closing
# quotation marks, or a single quotation mark.
_TOKEN_PATTERN = re.compile(
    r"(?:[cdjlmnst]|qu)'(?=\w)|\w+(?:'\w+)*|[.!?;。][\"”“»]*|\n|[\"“”„«»]"
)
_STEM_LENGTHS = range(3, 9)
_DEDUP_HASH_COUNT = 4
# Texts with more tokens than this are down-weighted, because they contain more words by chance.
_FULL_COUNT_WORDS = 400
# Minimum G statistic for adding a word or stem to the lexicon (a p-value of roughly 1e-5).
_G_STATISTIC_THRESHOLD = 18.0
# Strength of the L2 regularisation that pulls the calibration towards the default coefficients.
_PRIOR_STRENGTH = 0.2
_WORD_CLASSES = {
    word: word_class
    for word_class, words in SEED_WORDS.items()
    for word in words.split()
} | {"\n": CLAUSE_END}


@dataclass(frozen=True)
class ToxicityModel:
    """An insult lexicon and calibration coefficients. The defaults can be used without labelled data.

    ``insults`` maps words and stems (written ``stem*``) to weights between 0 and 1. A text's log-odds are the dot
    product of ``coefficients`` with a constant 1, the log-scaled total clause weight and its log-scaled density.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_WORDS[INSULT].split(), SEED_WEIGHT)
    )
    coefficients: tuple[float, float, float] = (-4.5, 2.0, 2.5)

    def score(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return the probability that the text is toxic. Null text is treated as empty and scores low."""
        broadcast_scorer = broadcast_with_code(spark, ClauseScorer(self.insults))
        coefficients = np.array(self.coefficients)

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(_build_features(*broadcast_scorer.value(texts)) @ coefficients)
            )

        return predict_toxicity(text_or_empty(text_column))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column. Each row is scored independently on its full text.

    Duplicate rows and identical texts get the same score, nulls in other columns have no effect, null or empty
    text scores low, and an empty input produces an empty result.
    """
    return docs_df.withColumn("score", model.score(docs_df.sparkSession, text_column))


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs_df.where(model.score(docs_df.sparkSession, text_column) < threshold)


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_column: str = "toxic",
    *,
    max_training_rows: int = 20_000,
    max_insults: int = 5_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit the lexicon and calibration on at most ``max_training_rows`` documents labelled 0 or 1.

    Near-duplicate documents are counted once. The lexicon is limited to the ``max_insults`` most frequent
    entries. Returns the default model if either class is missing.
    """
    binary_labels_df = select_binary_labels(labels_df, id_column, label_column)
    sample_df = _deduplicate_sample(
        checkpoint_and_clean_up(
            sample_labelled_documents(
                select_texts(docs_df, id_column, text_column),
                binary_labels_df,
                max_training_rows,
            )
        )
    )
    if sample_df.select("label").distinct().count() < 2:
        return ToxicityModel()
    insults = _fit_insult_lexicon(_count_words(sample_df), max_insults)
    broadcast_scorer = broadcast_with_code(docs_df.sparkSession, ClauseScorer(insults))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, word_counts = broadcast_scorer.value(batch["text"])
            yield pa.record_batch(
                {"weight": weights, "words": word_counts, "label": batch["label"]}
            )

    rows = sample_df.mapInArrow(
        score_batches, "weight double, words long, label int"
    ).collect()
    weights, word_counts, labels = np.array(sorted(rows)).T
    return ToxicityModel(
        insults, _fit_calibration(_build_features(weights, word_counts), labels)
    )


class ClauseScorer:
    """Maps tokens to word classes and scores each clause that could match the grammar."""

    def __init__(self, insults: Mapping[str, float]):
        entries = {word: (INSULT, weight) for word, weight in insults.items()}
        entries |= {
            word: (word_class, SEED_WEIGHT)
            for word, word_class in _WORD_CLASSES.items()
            if word_class != INSULT
        }
        self._numbers = {
            word: entry_id for entry_id, word in enumerate(entries, start=1)
        }
        self._classes = np.array(
            [OTHER, *(word_class for word_class, _ in entries.values())], np.int8
        )
        self._weights = np.array([0.0, *(weight for _, weight in entries.values())])
        self._entries = WordMapper(partial(map, self._look_up), np.uint32)
        self._grammar = build_clause_grammar()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the total clause weight and the word count of each text."""
        total_weights = np.zeros(len(texts))
        word_counts = np.zeros(len(texts), np.int64)
        for row_slice in iter_text_slices(texts):
            entry_ids, offsets = self._entries(texts[row_slice])
            classes = self._classes[entry_ids]
            word_counts[row_slice] = np.diff(
                lengths_to_offsets((classes != CLAUSE_END) & (classes != QUOTE))[
                    offsets
                ]
            )
            clause_bounds = np.sort(
                np.concatenate([offsets, np.flatnonzero(classes == CLAUSE_END) + 1])
            )
            trigger_positions = np.flatnonzero((classes == INSULT) | (classes == HARM))
            candidate_clauses = np.unique(
                np.searchsorted(clause_bounds, trigger_positions, "right")
            )
            starts = clause_bounds[candidate_clauses - 1]
            ends = clause_bounds[candidate_clauses]
            for text_index, start, end in zip(
                row_slice.start + np.searchsorted(offsets, starts, "right") - 1,
                starts,
                ends,
            ):
                word_weights = self._weights[entry_ids[start:end]]
                total_weights[text_index] += self._grammar.weigh(
                    classes[start:end].tolist(), word_weights.tolist()
                )
        return total_weights, word_counts

    def _look_up(self, text: bytes) -> bytes:
        tokens = _tokenize(text.decode(errors="replace"))
        entry_ids = [
            next(
                filter(None, map(self._numbers.get, _candidate_lexicon_keys(token))), 0
            )
            for token in tokens
        ]
        return np.array(entry_ids, np.uint32).tobytes()


def _tokenize(text: str) -> list[str]:
    tokens = _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))
    return [
        token[0] if _WORD_CLASSES.get(token[0]) == CLAUSE_END else token
        for token in tokens
    ]


def _candidate_lexicon_keys(word: str) -> list[str]:
    """Return the lexicon keys that would match ``word``, most specific first."""
    return [
        word,
        *(
            word[:length] + "*"
            for length in reversed(_STEM_LENGTHS)
            if length < len(word)
        ),
    ]


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Remove near-duplicates, keeping documents that have the lowest ID in all of their MinHash buckets.

    Otherwise, many copies of one toxic text would make all of its rare words look like insults.
    """
    shingler = Shingler(5)
    hasher = MinHasher(_DEDUP_HASH_COUNT, SEED)

    @F.arrow_udf("array<long>")
    def compute_minhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hasher(shingles).tolist() for shingles in shingler(texts)],
            pa.list_(pa.int64()),
        )

    minhashes_df = sample_df.select(
        "doc_id", compute_minhashes("text").alias("minima")
    ).select("doc_id", F.posexplode_outer("minima"))
    first_in_bucket_df = (
        minhashes_df.groupBy("pos", "col")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    # Safe to broadcast because the sample size is capped.
    return checkpoint_and_clean_up(
        sample_df.join(
            F.broadcast(first_in_bucket_df.where(F.col("count") == _DEDUP_HASH_COUNT)),
            "doc_id",
            "left_semi",
        )
    )


def _count_words(sample_df: DataFrame) -> DataFrame:
    """Return (word, clean, toxic): each word's document frequency per class, with long documents down-weighted."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                counts_by_label = defaultdict(float), defaultdict(float)
                texts = batch["text"][row_slice].cast(pa.large_binary()).to_pylist()
                for text, label in zip(texts, batch["label"][row_slice].to_pylist()):
                    tokens = _tokenize(text.decode(errors="replace"))
                    doc_weight = _FULL_COUNT_WORDS / max(len(tokens), _FULL_COUNT_WORDS)
                    for word in set(tokens):
                        counts_by_label[label][word] += doc_weight
                for label, word_counts in enumerate(counts_by_label):
                    if word_counts:
                        columns = [
                            list(word_counts),
                            [label] * len(word_counts),
                            list(word_counts.values()),
                        ]
                        yield pa.record_batch(columns, ["word", "label", "count"])

    partial_counts_df = sample_df.mapInArrow(
        count_batches, "word string, label long, count double"
    )
    class_sums = F.expr("sum((1 - label) * count) AS clean"), F.expr(
        "sum(label * count) AS toxic"
    )
    return checkpoint_and_clean_up(partial_counts_df.groupBy("word").agg(*class_sums))


def _fit_insult_lexicon(
    word_counts_df: DataFrame, max_insults: int
) -> dict[str, float]:
    """Return weights for the seed insults and for words and stems that occur mostly in toxic documents.

    New entries must pass a G-test. A stem is evaluated only on words not covered by a more specific entry.
    """
    total_clean, total_toxic = (
        total or 0.0
        for total in word_counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    )
    base_rate = (total_toxic + 1) / (total_clean + total_toxic + 2)
    stem_exprs = (
        f"if(length(word) > {length}, left(word, {length}) || '*', NULL)"
        for length in _STEM_LENGTHS
    )
    patterns_df = word_counts_df.selectExpr(
        f"explode(array_compact(array(word, {', '.join(stem_exprs)}))) AS pattern", "*"
    )
    pattern_counts_df = patterns_df.groupBy("pattern").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    insults = dict(ToxicityModel().insults)
    min_toxic_rate = (1 + base_rate) / 2
    is_seed = F.col("pattern").isin(*insults)
    is_mostly_toxic = F.col("toxic") >= min_toxic_rate * (
        F.col("clean") + F.col("toxic")
    )
    candidates_df = (
        pattern_counts_df.where(is_seed | is_mostly_toxic)
        .orderBy(~is_seed, F.desc("toxic"), "pattern")
        .limit(max_insults)
    )

    covered_clean = Counter()
    covered_toxic = Counter()
    for row in sorted(
        candidates_df.collect(),
        key=lambda row: ("*" in row.pattern, -len(row.pattern), row.pattern),
    ):
        clean_count = max(row.clean - covered_clean[row.pattern], 0)
        toxic_count = max(row.toxic - covered_toxic[row.pattern], 0)
        if row.pattern in insults:
            insults[row.pattern] = (
                (toxic_count + math.sqrt(SEED_WEIGHT)) / (clean_count + toxic_count + 1)
            ) ** 2
        elif (
            toxic_count >= min_toxic_rate * (clean_count + toxic_count)
            and _g_statistic(clean_count, toxic_count, base_rate)
            >= _G_STATISTIC_THRESHOLD
        ):
            insults[row.pattern] = (toxic_count / (clean_count + toxic_count + 1)) ** 2
        else:
            continue
        for stem in _candidate_lexicon_keys(row.pattern.rstrip("*"))[1:]:
            covered_clean[stem] += clean_count
            covered_toxic[stem] += toxic_count
    return {pattern: round(weight, 6) for pattern, weight in insults.items()}


def _g_statistic(clean_count: float, toxic_count: float, base_rate: float) -> float:
    observed = [
        (count, expected_rate)
        for count, expected_rate in (
            (clean_count, 1 - base_rate),
            (toxic_count, base_rate),
        )
        if count
    ]
    return 2 * sum(
        count * math.log(count / (clean_count + toxic_count) / expected_rate)
        for count, expected_rate in observed
    )


def _build_features(weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            np.log1p(weights),
            np.log1p(100 * weights / (word_counts + 50)),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression by coordinate descent. Slopes are kept positive so more abuse never lowers a score."""
    prior = np.array(ToxicityModel.coefficients)
    coefficients = prior.copy()
    lower_bounds = (-np.inf, 0.01, 0.01)
    for _ in range(300):
        for index, feature in enumerate(features.T):
            predicted = _sigmoid(features @ coefficients)
            gradient = feature @ (predicted - labels) + _PRIOR_STRENGTH * (
                coefficients[index] - prior[index]
            )
            hessian = feature**2 @ (predicted * (1 - predicted)) + _PRIOR_STRENGTH
            coefficients[index] = max(
                coefficients[index] - np.clip(gradient / hessian, -1, 1),
                lower_bounds[index],
            )
    return tuple(coefficients.tolist())
