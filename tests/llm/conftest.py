"""Fixtures for small test corpora and reference token IDs from the ``tokenizers`` library."""

from __future__ import annotations

import json

import pytest
from tokenizers import Tokenizer

from loanlens.llm.tokenizing import read_vocabulary
from tests.llm.samples import EDGE_CASE_DOCUMENTS

# Column names that the operators also use, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "score",
    "label",
    "group",
    "ids",
    "row",
    "place",
    "shard",
    "cell",
    "host",
    "_salt",
    "lang_pred",
)


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_str(json.dumps(read_vocabulary()))


@pytest.fixture(scope="session")
def ids_of(library_tokenizer):
    return lambda text: library_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def cluttered(frame):
    """Return a factory that creates a DataFrame coalesced to two partitions, with ``CLASHING_COLUMNS`` added."""

    def create_df(rows, schema: str = "doc_id long, text string"):
        return (
            frame(rows, schema)
            .coalesce(2)
            .selectExpr("*", *(f"'x' AS `{name}`" for name in CLASHING_COLUMNS))
        )

    return create_df


@pytest.fixture(scope="session")
def odd_docs(cluttered):
    return cluttered(EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(cluttered):
    return cluttered([])


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
