"""Test the abuse grammar and toxicity model training. All abusive sentences are synthetic test data."""

from __future__ import annotations

import pyarrow as pa
import pytest

from loanlens.llm import abuse_grammar as grammar
from loanlens.llm import queries
from loanlens.llm.toxicity import (
    SEED_WEIGHT,
    ClauseScorer,
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from loanlens.llm.transducers import Arc, ArcTable, Transducer, compose
from tests.folders import read_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, in_fold, generate_text

TARGETED_SLUR_WEIGHT = grammar.TARGETED_WEIGHT[grammar.SLUR]
THREAT_WEIGHT = SEED_WEIGHT * grammar.TARGETED_WEIGHT[grammar.MENACE]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def reader():
    return ClauseScorer({"idiot": 1.0, "grub*": 0.5, "grubby": 0.125})


def test_composition_multiplies_weights_along_paths_and_sums_across_paths():
    branching = Transducer(0, lambda state, symbol: [Arc(0, 0, 2.0), Arc(1, 0, 3.0)])
    odd_parity = Transducer(
        0, lambda state, symbol: [Arc(symbol, state ^ symbol)], float
    )
    assert (
        ArcTable(compose(branching, odd_parity), 2).weigh([0, 0], [1.0, 10.0])
        == 3 * 2 + 2 * 3 * 10
    )


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What a fine day", 0),
        ("Some IDIOT, it seems", 1),
        ("You’re an idiot", TARGETED_SLUR_WEIGHT),
        ("idiot that you are", TARGETED_SLUR_WEIGHT),
        ("you went to see that film about an idiot", 1),
        ("Thank you. Idiot", 1),
        ("you are not an idiot", TARGETED_SLUR_WEIGHT * grammar.NEGATED_WEIGHT),
        ("not here\nidiot", 1),
        ("not an idiot but a real idiot", grammar.NEGATED_WEIGHT + 1),
        (
            "they said you are an idiot",
            TARGETED_SLUR_WEIGHT * grammar.REPORTED_SPEECH_WEIGHT,
        ),
        ('the word "idiot" suits an idiot', grammar.REPORTED_SPEECH_WEIGHT + 1),
        ('"Go home." Idiot', 1),
        ("I will kill you", THREAT_WEIGHT),
        ("kill yourself", THREAT_WEIGHT * grammar.NO_INTENT_WEIGHT),
        ("I will never hurt you", THREAT_WEIGHT * grammar.NEGATED_WEIGHT),
        (
            "I will kill the process",
            SEED_WEIGHT * grammar.UNTARGETED_WEIGHT[grammar.MENACE],
        ),
        ("ich werde dich umbringen, du Idiot", THREAT_WEIGHT + TARGETED_SLUR_WEIGHT),
        ("Du bist ein Idiot", TARGETED_SLUR_WEIGHT),
        ("Du bist kein Idiot", TARGETED_SLUR_WEIGHT * grammar.NEGATED_WEIGHT),
        ("Espèce d’idiot", 1),
        ("T'es qu'un idiot", TARGETED_SLUR_WEIGHT),
        ("Je vais t'étrangler", THREAT_WEIGHT),
        ("Je ne vais pas t'étrangler", THREAT_WEIGHT * grammar.NEGATED_WEIGHT),
        ("grub grubs grubby", 0.5 + 0.125),
    ],
)
def test_clause_scorer_weights_matches_by_context(reader, text, weight):
    assert reader(pa.array(["you are not", text, "you"]))[0].tolist() == pytest.approx(
        [0, weight, 0]
    )


def test_default_model_filters_by_seed_words(cluttered):
    abusive = [
        "You are an idiot.",
        "I will kill you.",
        f"{generate_text(0, 30_000)}. You stupid idiot. I will hurt you.",
    ]
    harmless = [
        "You are not an idiot.",
        'The witness quoted "you idiot".',
        "This will kill the weeds.",
    ]
    docs_df = cluttered(enumerate(abusive + harmless))
    filtered_df = drop_toxic(docs_df, ToxicityModel())
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row.text for row in filtered_df.collect()] == harmless


def test_model_learns_words_and_stems_without_overfitting_to_duplicates(
    cluttered, frame
):
    toxic = [
        f"{generate_text(n, 40)} zorg {generate_text(-n, 20)} snarf{'abcdefghijklmnopqrst'[n]}"
        for n in range(20)
    ]
    duplicates = [f"{generate_text(50, 300)} zorg teapot {n}" for n in range(40)]
    clean = [f"{generate_text(100 + n, 60)} jerk" for n in range(150)]
    docs_df = cluttered(
        [*enumerate(toxic + duplicates + clean), (300, None), (None, "zorg")]
    )
    labels_df = frame(
        [
            *((n, int(n < 60)) for n in range(210)),
            (0, 1),
            (300, 0),
            (None, 1),
            (100, None),
        ],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(docs_df, labels_df)
    unseen_df = cluttered(
        enumerate(
            ["a zorg and a zorg", "snarfing snarfers", "teapot teapot", "jerk jerk"]
        )
    )
    assert [row.score > 0.3 for row in score_toxicity(unseen_df, model).collect()] == [
        True,
        True,
        False,
        False,
    ]


def test_edge_case_rows_score_low(odd_docs, frame):
    model = fit_toxicity_model(
        odd_docs,
        frame([(1, 1), (5, 0), (9, 0), (2**62, 0), (10, 0), (-7, 0)], LABELS_SCHEMA),
    )
    scores = [row.score for row in score_toxicity(odd_docs, model).collect()]
    assert (
        len(scores) == len(EDGE_CASE_DOCUMENTS)
        and len(set(scores)) == 1
        and 0 < scores[0] < 0.3
    )


def test_empty_input_returns_default_model(no_docs, frame):
    model = fit_toxicity_model(no_docs, frame([], LABELS_SCHEMA))
    assert model == ToxicityModel()
    assert score_toxicity(no_docs, model).collect() == []


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == 10_000
    assert all(
        row.held_out == in_fold(row.doc_id, 2, 4)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))
