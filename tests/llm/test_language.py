"""Tests for language identification: n-gram features, the FTRL optimiser and accuracy."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from loanlens.errors import SchemaError
from loanlens.llm import queries
from loanlens.llm.language import (
    FtrlOptimiser,
    SparseNgrams,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.folders import read_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, in_fold, generate_text

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "aa": "ba de ki lo mu na po ri su te",
    "bb": "sch ung ei der ach lo ber",
    "cc": "да ни ко ру жи",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(cluttered):
    languages = ["aa"] * 150 + ["bb"] * 30 + ["cc"] * 2
    rows = [
        (doc_id, generate_text(doc_id, 40, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    edge_case_rows = [
        rows[0],
        (None, "no id", "dd"),
        (200, None, "ee"),
        (201, "123", "ff"),
        (202, "no label", None),
    ]
    return fit_language_model(
        cluttered(rows + edge_case_rows, LABELLED_SCHEMA), max_rows_per_language=50
    )


def test_counts_ngrams_per_document(model):
    ngrams, has_letter = model.counter(pa.array(["Ab, ab!", "", "42", "ÉÉ\n\nb"]))
    for (start, end), normalized in zip(
        pairwise(ngrams.offsets), [" ab ab ", " ", " ", " éé b "], strict=True
    ):
        expected = Counter(
            normalized[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(normalized) - size + 1)
        )
        assert sorted(ngrams.values[start:end]) == sorted(expected.values())
    assert has_letter.tolist() == [True, False, False, True]


def test_optimiser_matches_published_ftrl_update():
    rng = np.random.default_rng(0)
    optimiser = FtrlOptimiser(batch_rows=1, l1=0.3)
    dense_features = rng.random((20, 4))
    targets = rng.integers(0, 3, 20)
    z, n = np.zeros((3, 4)), np.zeros((3, 4))
    for x, target in zip(dense_features, targets):
        w = np.zeros((3, 4))
        for index in zip(*np.nonzero(np.abs(z) > optimiser.l1)):
            denominator = (
                optimiser.beta + math.sqrt(n[index])
            ) / optimiser.alpha + optimiser.l2
            w[index] = -(z[index] - math.copysign(optimiser.l1, z[index])) / denominator
        g = np.outer(np.exp(w @ x) / np.exp(w @ x).sum() - np.eye(3)[target], x)
        z = z + g - (np.sqrt(n + g * g) - np.sqrt(n)) / optimiser.alpha * w
        n = n + g * g
    sparse_features = SparseNgrams(
        np.tile(np.arange(4), 20), dense_features.ravel(), np.arange(21) * 4
    )
    assert optimiser.run_epoch(
        np.zeros((2, 3, 4)), sparse_features, targets, np.ones(3)
    ) == pytest.approx(np.stack([z, n]))


def test_learns_rare_languages(model, cluttered):
    docs_df = cluttered(
        (doc_id, generate_text(999, 30, syllables))
        for doc_id, syllables in enumerate(SYLLABLES.values())
    )
    assert [
        row.lang_pred for row in identify_language(docs_df, model).collect()
    ] == list(SYLLABLES)
    assert model.languages == tuple(SYLLABLES)
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ["bb"]).collect()
    ] == [1]
    assert model.temperature != 1


def test_corpus_model_weights_are_sparse(spark, corpus_dir):
    assert (
        np.mean(
            fit_language_model(
                spark.read.parquet(f"{corpus_dir}/documents.parquet")
            ).weights
            == 0
        )
        > 0.5
    )


def test_prediction_uses_full_text(model, cluttered):
    text = f"{generate_text(1, 2_000, SYLLABLES['aa'])} {generate_text(2, 50_000, SYLLABLES['bb'])}"
    assert identify_language(cluttered([(1, text)]), model).first().lang_pred == "bb"


def test_handles_edge_case_documents(model, odd_docs):
    rows = identify_language(odd_docs, model).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {doc_id for doc_id in predictions if predictions[doc_id] == ("und", 0)} == {
        1,
        2,
        3,
        10,
    }
    assert predictions[5] == predictions[6] and predictions[2**62][0] == "aa"
    filtered_df = filter_by_language(odd_docs, model, min_confidence=0)
    assert (
        filtered_df.dtypes == odd_docs.dtypes and filtered_df.count() == len(rows) - 4
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "only one", "aa")], ("aa", 1))]
)
def test_handles_zero_or_one_training_language(cluttered, no_docs, rows, expected):
    trivial_model = fit_language_model(cluttered(rows, LABELLED_SCHEMA))
    docs_df = cluttered([(1, "words"), (2, "123")])
    assert (
        identify_language(docs_df, trivial_model).select("lang_pred", "score").first()
        == expected
    )
    assert [
        row.doc_id for row in filter_by_language(docs_df, trivial_model).collect()
    ] == [1]
    assert identify_language(no_docs, trivial_model).collect() == []


def test_rejects_too_many_distinct_labels(cluttered):
    docs_df = cluttered(
        [(1, "one", "aa"), (2, "two", "bb"), (3, "three", "cc"), (4, "four", None)],
        LABELLED_SCHEMA,
    )
    with pytest.raises(SchemaError, match="lang has 3 values"):
        fit_language_model(docs_df, max_languages=2)


def test_held_out_accuracy_and_calibration(spark, corpus_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(corpus_dir, "documents")}
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == sorted(
        (doc_id, in_fold(doc_id, 2, 4)) for doc_id in labels
    )
    is_correct, scores = zip(
        *(
            (row.lang_pred == labels[row.doc_id], row.score)
            for row in rows
            if row.held_out
        )
    )
    assert np.mean(is_correct) >= 0.98
    assert np.mean(scores) == pytest.approx(np.mean(is_correct), abs=0.02)
