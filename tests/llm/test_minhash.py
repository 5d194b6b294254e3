"""Test near-duplicate detection and connected components against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import frames, minhash, queries, queries_sql
from loanlens.llm.components import connected_components
from loanlens.llm.minhash import SimilarityConfig, drop_near_duplicates, near_duplicates
from loanlens.llm.shingles import MinHasher, Shingler
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    reference_duplicate_groups,
    generate_text,
    shingle_set,
    reference_connected_components,
    query_table,
)


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def assert_groups(docs_df, documents, config):
    groups = reference_duplicate_groups(documents, config.shingle_words, config.percent)
    expected = [
        (
            doc_id,
            len(shingle_set(text, config.shingle_words)),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id, text in documents
    ]
    assert sorted(near_duplicates(docs_df, config).collect()) == sorted(expected)
    return groups


def test_connected_components_handles_chains_stars_and_edge_cases(frame):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (-3, 2**62),
        (-3, 2**62),
        (900, 900),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        frame([*edges, (None, 1)], "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [generate_text(1, 300), perturb_text(generate_text(1, 300), 2, 15)]
    first, second = (shingle_set(text, 3) for text in texts)
    signatures = list(map(MinHasher(4096, seed=1), Shingler(3)(pa.array(texts))))
    jaccard = len(first & second) / len(first | second)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(jaccard, abs=0.025)


def test_threshold_is_exact_and_only_ascii_is_normalized(cluttered):
    def make_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [
        make_text("a", 102),
        make_text("a", 87),
        make_text("b", 102),
        make_text("b", 86),
    ]
    texts += [
        "Two Words",
        "two\x0b\fwords\r\n",
        "two\xa0words",
        "É",
        "é",
        "one",
        "one one",
        "one one one one",
    ]
    groups = assert_groups(
        cluttered(enumerate(texts)), list(enumerate(texts)), SimilarityConfig(3, 85)
    )
    assert {doc_id: root for doc_id, root in groups.items() if doc_id != root} == {
        1: 0,
        5: 4,
    }


@pytest.mark.parametrize("few_blocks", [1, 1000])
def test_skewed_buckets_preserve_duplicate_groups(cluttered, monkeypatch, few_blocks):
    """Cover clusters that span many blocks: near duplicates, texts just below the threshold, and a shared passage."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(minhash, "_FEW_BLOCKS", few_blocks)
    similar = [perturb_text(generate_text(1, 200), seed, 1) for seed in range(80)]
    borderline = [perturb_text(generate_text(2, 200), seed, 4) for seed in range(80)]
    overlapping = [
        f"{generate_text(3, 150)} {generate_text(100 + seed, 40)}" for seed in range(60)
    ]
    variants = [
        perturb_text(text, 1000 + seed, 2)
        for seed, text in enumerate(borderline[:20] + overlapping[:20])
    ]
    texts = [
        *similar,
        *borderline,
        *overlapping,
        *variants,
        *[generate_text(4, 50)] * 100,
    ]
    documents = list(enumerate(random.Random(0).sample(texts, len(texts))))
    groups = assert_groups(
        cluttered(documents), documents, SimilarityConfig(3, 85, block_shingles=8_000)
    )
    assert 80 < len(set(groups.values())) < 145


def test_documents_sharing_only_one_passage_are_not_compared_across_blocks(
    cluttered, monkeypatch
):
    tile_counts = []
    original_confirmed_links = minhash._LinkSearch._confirmed_links

    def spy_confirmed_links(search, tiles):
        tile_counts.append(tiles.count())
        return original_confirmed_links(search, tiles)

    monkeypatch.setattr(minhash._LinkSearch, "_confirmed_links", spy_confirmed_links)
    monkeypatch.setattr(minhash, "_FEW_BLOCKS", 0)
    docs_df = cluttered(
        (doc_id, f"{generate_text(0, 150)} {generate_text(doc_id, 50)}")
        for doc_id in range(1, 200)
    )
    assert (
        near_duplicates(docs_df, SimilarityConfig(3, 85, block_shingles=8_000))
        .where("kept")
        .count()
        == 199
    )
    assert tile_counts[0] > 0 == tile_counts[1]


def test_deduplication_handles_edge_case_rows(cluttered):
    long_variant = (11, perturb_text(EDGE_CASE_DOCUMENTS[8][1], 0, 100))
    duplicate_id_rows = [
        (20, generate_text(1, 30)),
        (21, generate_text(2, 30)),
        (22, generate_text(1, 30)),
        (22, generate_text(2, 30)),
    ]
    rows = [*EDGE_CASE_DOCUMENTS, long_variant, *duplicate_id_rows]
    docs_df = cluttered(rows)
    groups = assert_groups(
        docs_df, [row for row in rows if row[0] is not None], SimilarityConfig()
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(groups.values())
    )
    assert set(groups.values()) == {-7, 1, 2, 3, 5, 9, 10, 11, 20}


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_near_duplicate_groups_match_sql_reference(spark, corpus_dir):
    expected = query_table(
        corpus_dir, "documents", queries_sql.NEAR_DUPLICATE_GROUPS_SQL
    )
    assert (
        sorted(queries.near_duplicate_groups(spark, corpus_dir).collect()) == expected
    )
