"""Test exact and approximate vector search against brute-force references."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from loanlens.errors import SchemaError
from loanlens.llm import graph_search, neighbour_graph, queries, queries_sql
from loanlens.llm.block_search import BlockIndex, split_into_blocks, quantize, top_k
from loanlens.llm.graph_search import (
    measure_recall,
    nearest_neighbours,
    search_to_recall,
)
from loanlens.llm.neighbour_graph import build_graph
from tests.folders import read_rows
from tests.llm.samples import query_table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(
    vectors: dict[int, list], query_ids, k: int, metric, sign: int = 1
) -> list[tuple]:
    dim = max(map(len, vectors.values()))
    padded = {
        vec_id: [*vector, *[0] * (dim - len(vector))]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in query_ids:
        top_matches = sorted(
            (sign * metric(padded[query_id], padded[vec_id]), vec_id)
            for vec_id in padded
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, sign * score)
            for rank, (score, vec_id) in enumerate(top_matches, start=1)
        ]
    return sorted(results)


def build_index(weights: np.ndarray, block_rows: int) -> BlockIndex:
    table = pa.table(
        {
            "shard": [0] * len(weights),
            "id": np.arange(len(weights)),
            "weights": list(weights),
        }
    )
    return BlockIndex(split_into_blocks(table, weights.shape[1], block_rows))


def assert_exact_top_k(
    index: BlockIndex, weights: np.ndarray, query_vectors: np.ndarray, k: int
) -> None:
    products = query_vectors @ weights.T
    expected_ids = np.argsort(-products, axis=1, kind="stable")[:, :k]
    _, ids, scores = index.search(query_vectors, k)
    assert ids.tolist() == expected_ids.ravel().tolist()
    assert (
        scores.tolist()
        == np.take_along_axis(products, expected_ids, axis=1).ravel().tolist()
    )


@pytest.mark.parametrize("largest", [1, 50, 10**8, 12 * 10**8])
@pytest.mark.parametrize("k", [1, 7, 500])
def test_block_search_is_exact_with_ties_and_large_weights(largest, k):
    weights = np.random.default_rng(k).integers(-largest, largest + 1, (300, 5))
    assert_exact_top_k(build_index(weights, 8), weights, weights[:40], k)


def test_block_search_prunes_unrelated_blocks():
    topics = np.repeat(np.eye(50, dtype=np.int64), 20, axis=0)
    weights = topics * 100 + np.random.default_rng(0).integers(-2, 3, topics.shape)
    index = build_index(weights, 10)
    assert_exact_top_k(index, weights, weights[::20], 5)
    assert index.blocks_scored <= 50 * 2

    index.blocks_scored = 0
    assert (
        len(index.search(weights[::20], 5, floors=20_000)[0])
        == index.blocks_scored
        == 0
    )


def test_top_k_across_shards_and_batches_with_edge_case_rows(cluttered):
    vectors = dict(
        enumerate(
            (np.random.default_rng(0).integers(-4, 5, (60, 3)) / 8).tolist(), start=-20
        )
    )
    vectors |= {2**62: [], 70: [0.0, 0.0, 0.0], 71: [-0.01], 72: [0.5, 0.5, 0.5, 0.5]}
    rows = [
        *vectors.items(),
        *INVALID_EMBEDDINGS,
        (94, [1e30, 1.0]),
        (72, vectors[72]),
        (71, [-9.0]),
    ]
    quantized_df = quantize(cluttered(rows, EMBEDDINGS_SCHEMA), 4).selectExpr(
        "*", "1 AS shard", "2 AS score"
    )
    result_df = top_k(
        quantized_df,
        quantized_df,
        6,
        exclude_own_id=True,
        block_rows=4,
        shard_rows=6,
        batch_rows=25,
    )
    quantized_vectors = {
        vec_id: [math.floor(4 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    assert sorted(result_df.collect()) == brute_force_top_k(
        quantized_vectors, quantized_vectors, 6, math.sumprod, sign=-1
    )
    assert (
        top_k(quantized_df.limit(0), quantized_df, 3).collect()
        == top_k(quantized_df, quantized_df.limit(0), 3).collect()
        == []
    )


def test_top_inner_products_match_sql_reference(spark, corpus_dir):
    expected = query_table(corpus_dir, "embeddings", queries_sql.TOP_INNER_PRODUCTS_SQL)
    assert sorted(queries.top_inner_products(spark, corpus_dir).collect()) == expected


def test_graph_search_handles_duplicates_ties_and_edge_case_rows(cluttered):
    vectors = {vec_id: [1.0, 1.0] for vec_id in range(10, 40)}
    vectors |= {
        -1: [2.0, 1.0],
        1: [0.0, 1.0],
        2: [-0.0, 1.0],
        3: [1.0],
        2**62: [5.0, 5.0],
        4: [2.0**100, 1.0],
    }
    embeddings_df = cluttered(
        [
            *vectors.items(),
            *INVALID_EMBEDDINGS,
            (95, [0.0, -0.0]),
            (96, []),
            (3, [1.0]),
            (3, [-4.0]),
        ],
        EMBEDDINGS_SCHEMA,
    )
    graph = build_graph(embeddings_df)
    result_df = nearest_neighbours(graph, embeddings_df, 5, exclude_own_id=True)
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, vectors, 5, math.dist
    )
    with pytest.raises(SchemaError):
        nearest_neighbours(
            graph, cluttered([(1, [1.0, 1.0, 1.0])], EMBEDDINGS_SCHEMA), 5
        )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_graph_search_handles_empty_and_tiny_graphs(cluttered, count):
    graph = build_graph(
        cluttered([(i, [i + 1.0]) for i in range(count)], EMBEDDINGS_SCHEMA)
    )
    result_df = nearest_neighbours(graph, cluttered([(7, [0.5])], EMBEDDINGS_SCHEMA), 3)
    assert sorted(result_df.collect()) == [(7, i + 1, i, i + 0.5) for i in range(count)]
    assert (
        nearest_neighbours(graph, cluttered([], EMBEDDINGS_SCHEMA), 3).collect() == []
    )


def test_nn_descent_has_high_recall_for_indexed_and_unseen_vectors(cluttered):
    points = np.random.default_rng(0).normal(size=(2030, 8))
    schema = "vec_id long, embedding array<double>"
    graph = build_graph(cluttered(enumerate(points[:2000].tolist()), schema), degree=12)
    true_neighbours = np.argsort(
        np.linalg.norm(points[:, None] - points[:2000], axis=2), axis=1
    )
    nodes = graph.nodes.collect()
    assert graph.layout.cells > 1 and max(len(node.links) for node in nodes) <= 24
    assert (
        np.mean([np.isin(true_neighbours[node.id, 1:13], node.links) for node in nodes])
        > 0.97
    )

    result_df = nearest_neighbours(
        graph,
        cluttered(enumerate(points[2000:].tolist(), start=2000), schema),
        10,
        beam=32,
    )
    assert (
        sum(row.id in true_neighbours[row.query_id, :10] for row in result_df.collect())
        >= 0.97 * 300
    )


def test_graph_search_finds_hub_node_when_skewed_load_is_split(cluttered, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "_LISTS_PER_POINT", 10)
    monkeypatch.setattr(graph_search, "_QUESTIONS_PER_TASK", 10)
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(300, 64)).round().tolist())
    ) | {-1: [0.125] * 64}
    embeddings_df = cluttered(vectors.items(), EMBEDDINGS_SCHEMA)
    graph = build_graph(embeddings_df, degree=16, max_rounds=2, cell_values=64 * 20)
    result_df = nearest_neighbours(
        graph, embeddings_df.where("vec_id % 10 = 0"), 2, exclude_own_id=True
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, range(0, 300, 10), 2, math.dist
    )


def test_search_for_indexed_duplicate_starts_at_canonical_node(cluttered):
    points = np.random.default_rng(0).normal(size=(600, 32)).tolist()
    embeddings_df = cluttered(
        [*enumerate(points), *enumerate(points[:20], start=1000)], EMBEDDINGS_SCHEMA
    )
    graph = build_graph(embeddings_df, degree=3, max_rounds=0)
    duplicates_df = embeddings_df.where("vec_id >= 1000")
    result_df = nearest_neighbours(
        graph, duplicates_df, 1, exclude_own_id=True, beam=2, expansions=2
    )
    assert graph.layout.cells > 1
    assert sorted(result_df.collect()) == [(1000 + i, 1, i, 0.0) for i in range(20)]


def test_graph_is_scale_invariant(cluttered):
    points = np.random.default_rng(0).normal(size=(100, 4))

    def build_adjacency(scale: float) -> dict[int, list[int]]:
        graph = build_graph(
            cluttered(enumerate((points * scale).tolist()), EMBEDDINGS_SCHEMA),
            degree=8,
            max_rounds=0,
        )
        return dict(graph.nodes.select("id", "links").collect())

    assert (
        build_adjacency(2.0**-100) == build_adjacency(1.0) == build_adjacency(2.0**100)
    )


def test_recall_is_measured_against_brute_force(cluttered, frame):
    graph = build_graph(cluttered([(i, [2.0**i]) for i in range(6)], EMBEDDINGS_SCHEMA))
    neighbours_df = frame(
        [(0, 1, 1), (0, 2, 2), (5, 1, 4), (5, 2, 0)], "query_id long, rank int, id long"
    )
    assert measure_recall(graph, neighbours_df, 2) == 0.75


def test_beam_width_increases_until_target_recall_is_reached(cluttered):
    embeddings_df = cluttered(
        enumerate(np.random.default_rng(0).normal(size=(500, 32)).tolist()),
        EMBEDDINGS_SCHEMA,
    )
    graph = build_graph(embeddings_df, degree=3, max_rounds=0)
    queries_df = embeddings_df.where("vec_id % 25 = 24")
    assert (
        measure_recall(
            graph,
            nearest_neighbours(graph, queries_df, 5, exclude_own_id=True, beam=64),
            5,
        )
        < 0.9
    )
    assert (
        search_to_recall(graph, queries_df, 5, min_recall=0.9, beam=64).first().recall
        >= 0.9
    )


def test_recall_on_embeddings_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10, math.dist
    )
    actual = sorted(queries.nearest_embeddings(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    distances = [
        math.dist(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(distances, rel=1e-14)
    hits = {(row.query_id, row.vec_id) for row in actual} & {
        row[::2] for row in expected
    }
    assert actual[0].recall == len(hits) / len(expected) >= 0.95
