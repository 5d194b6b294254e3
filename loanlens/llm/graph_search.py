"""Greedy best-first search of a neighbour graph, for any number of queries at once.

Each query keeps a beam of the nearest nodes visited so far. In each step it looks up the unvisited neighbours of
its best unexpanded nodes. Lookup requests (``questions``) are shuffled to the cells that store those neighbours,
which return the distance and adjacency list of each node close enough to enter the beam. A query finishes when
its whole beam is expanded. No task holds more than one graph cell or query group, and every step is checkpointed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanlens.errors import SchemaError
from loanlens.llm.arrays import lengths_to_offsets, pack, run_offsets, unpack_matrix
from loanlens.llm.frames import (
    top_n_per_key,
    checkpoint_and_clean_up,
    broadcast_with_code,
    with_group_aggregates,
)
from loanlens.llm.neighbour_graph import (
    StorageLayout,
    NeighbourGraph,
    select_searchable_vectors,
)

DEFAULT_BEAM_WIDTH = 256

_QUERIES_PER_GROUP = 48
_QUESTIONS_PER_TASK = 100_000
_PAIR_BATCH_SIZE = 4096
_LOOKUP_RESULT_SCHEMA = (
    "group long, query long, node long, distance double, links binary"
)
_BEAM_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "query": pa.int64(),
        "vector": pa.binary(),
        "bound": pa.float64(),
        "nodes": pa.list_(pa.int64()),
        "distances": pa.list_(pa.float64()),
        "unexpanded": pa.list_(pa.binary()),
        "seen": pa.binary(),
        "questions": pa.list_(
            pa.struct(
                {
                    "cell": pa.int64(),
                    "wanted": pa.list_(pa.int64()),
                    "entries": pa.int32(),
                }
            )
        ),
    }
)


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    beam: int = DEFAULT_BEAM_WIDTH,
    expansions: int = 96,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return (query_id, rank, id, distance) for up to ``k`` approximate nearest neighbours of each query.

    Distances are Euclidean, computed in double precision on the original vectors, and ties are broken by the
    smaller id. A wider ``beam`` improves recall, and more ``expansions`` per step reduce the number of steps.
    A query starts from entry points in an arbitrary cell, and from its own node if its id is indexed, even as
    a duplicate. Queries follow the same rules as the input rows of ``build_graph``, and must not have more
    dimensions than the indexed vectors. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    valid_queries = checkpoint_and_clean_up(
        select_searchable_vectors(queries, id_column, vector_column)
    )
    count, dimensions = valid_queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    if (dimensions or 0) > graph.layout.dimensions and not graph.nodes.isEmpty():
        raise SchemaError(
            f"A query has {dimensions} components, but the graph has only {graph.layout.dimensions}"
        )
    packed = StorageLayout(
        graph.layout.cells, max(graph.layout.dimensions, dimensions or 0), np.float64
    ).pack(valid_queries)
    # Identical query vectors would all hit the same cells, so deduplicate them and search once per vector.
    query_mapping = checkpoint_and_clean_up(
        with_group_aggregates(packed, ["vector"], "id", F.min("id").alias("query"))
    )
    kernel = _BeamSearchKernel(graph.layout, max(beam, k + 1), expansions)
    nearest_nodes = _beam_search(
        kernel,
        graph.nodes,
        query_mapping.where("id = query").join(graph.copies, "id", "left"),
        count,
        k + 1,
    )
    ids_by_node = top_n_per_key(graph.copies, k + 1, "node", "id").select("id", "node")
    hits = nearest_nodes.join(ids_by_node, "node").join(
        query_mapping.selectExpr("id AS query_id", "query"), "query"
    )
    ranked = top_n_per_key(
        hits.where("id != query_id") if exclude_own_id else hits,
        k,
        "query_id",
        "distance",
        "id",
    )
    return ranked.select("query_id", "rank", "id", "distance")


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.93,
    beam: int = DEFAULT_BEAM_WIDTH,
) -> DataFrame:
    """Run ``nearest_neighbours`` for indexed (vec_id, embedding) rows, excluding self-matches, and add ``recall``.

    Recall at a given beam width depends on the size and distribution of the data, so the width is doubled until
    the measured recall reaches ``min_recall`` or stops improving.
    """
    previous_recall = -1.0
    while True:
        results = checkpoint_and_clean_up(
            nearest_neighbours(graph, queries, k, exclude_own_id=True, beam=beam)
        )
        recall = measure_recall(graph, results, k)
        if recall >= min_recall or recall <= previous_recall:
            return results.withColumn("recall", F.lit(recall))
        previous_recall, beam = recall, 2 * beam


def measure_recall(
    graph: NeighbourGraph, results: DataFrame, k: int, max_queries: int = 200
) -> float:
    """Return the recall@k of ``results``, which must come from a search for indexed rows excluding self-matches.

    The ground truth is computed by brute force, comparing up to ``max_queries`` queries with every indexed row.
    """
    indexed_rows = graph.copies.join(
        graph.nodes.selectExpr("id AS node", "vector"), "node"
    ).select("id", "vector")
    sample_ids = (
        results.selectExpr("query_id AS id")
        .distinct()
        .orderBy(F.xxhash64("id"))
        .limit(max_queries)
    )
    sample = indexed_rows.join(F.broadcast(sample_ids), "id").toArrow()
    dtype = graph.layout.number
    if not len(sample):
        return 1.0
    broadcast_queries = broadcast_with_code(
        indexed_rows.sparkSession,
        list(zip(sample["id"].to_pylist(), unpack_matrix(sample["vector"], dtype))),
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = unpack_matrix(batch["vector"], dtype).astype(np.float64)
            for query_id, vector in broadcast_queries.value:
                distances = _euclidean_distances(vectors, vector)
                nearest = np.lexsort([ids, distances])[: k + 1]
                yield pa.record_batch(
                    {
                        "query": [query_id] * len(nearest),
                        "id": ids[nearest],
                        "distance": distances[nearest],
                    }
                )

    candidates = indexed_rows.mapInArrow(
        brute_force_search, "query long, id long, distance double"
    ).where("id != query")
    ground_truth = top_n_per_key(candidates, k, "query", "distance", "id").selectExpr(
        "query AS query_id", "id"
    )
    return (
        ground_truth.join(results, ["query_id", "id"], "left")
        .agg(F.count("rank") / F.count("*"))
        .first()[0]
    )


def _euclidean_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    differences = first - second
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def _beam_search(
    kernel: _BeamSearchKernel,
    nodes: DataFrame,
    queries: DataFrame,
    count: int,
    num_results: int,
) -> DataFrame:
    """Return (query, node, distance) for the top ``num_results`` nodes in each of ``count`` queries' final beams."""
    num_groups = math.ceil(count / _QUERIES_PER_GROUP) or 1
    initial_request = f"coalesce(node_cell, cell) AS cell, array(coalesce(node, query)) AS wanted, {kernel.expansions} AS entries"
    beams = queries.selectExpr(
        f"pmod(xxhash64(query), {num_groups}) AS group",
        "query",
        "vector",
        "double('inf') AS bound",
        "CAST(array() AS array<long>) AS nodes",
        "CAST(array() AS array<double>) AS distances",
        "CAST(array() AS array<binary>) AS unexpanded",
        "X'' AS seen",
        f"array(struct({initial_request})) AS questions",
    )
    finished = beams.limit(0)
    while not beams.isEmpty():
        requests = beams.selectExpr(
            "group", "query", "vector", "bound", "inline(questions)"
        )
        by_cell = _cogroup_by_cell(
            requests, nodes, may_crowd=count > _QUESTIONS_PER_TASK
        )
        responses = by_cell.applyInArrow(
            lambda cell_requests, cell: kernel.answer(cell_requests, cell),
            _LOOKUP_RESULT_SCHEMA,
        )
        by_group = beams.groupBy("group").cogroup(responses.groupBy("group"))
        updated = checkpoint_and_clean_up(
            by_group.applyInArrow(
                lambda group_beams, group_responses: kernel.advance(
                    group_beams, group_responses
                ),
                from_arrow_schema(_BEAM_SCHEMA),
            )
        )
        beams = updated.where("size(questions) > 0")
        finished = finished.union(updated.where("size(questions) = 0"))
    top_nodes_expr = f"slice(arrays_zip(nodes, distances), 1, {num_results})"
    return finished.selectExpr("query", f"inline({top_nodes_expr}) AS (node, distance)")


def _cogroup_by_cell(
    questions: DataFrame, nodes: DataFrame, may_crowd: bool
) -> PandasCogroupedOps:
    """Cogroup lookup requests with their cell's nodes. Hot cells, such as a hub's, are replicated to limit skew."""
    if not may_crowd:
        return questions.groupBy("cell").cogroup(nodes.groupBy("cell"))
    num_replicas = F.ceil(F.count("*") / _QUESTIONS_PER_TASK).alias("copies")
    with_replica_count = with_group_aggregates(
        questions, ["cell"], "query", num_replicas
    )
    salted_requests = with_replica_count.withColumn(
        "copy", F.pmod(F.xxhash64("query"), "copies")
    )
    requested_nodes = nodes.join(questions.groupBy("cell").agg(num_replicas), "cell")
    replicated_nodes = requested_nodes.withColumn(
        "copy", F.expr("explode(sequence(0L, copies - 1))")
    )
    return salted_requests.groupBy("cell", "copy").cogroup(
        replicated_nodes.groupBy("cell", "copy")
    )


class _BeamSearchKernel(NamedTuple):
    """Executor-side logic for one beam search step."""

    layout: StorageLayout
    beam: int
    expansions: int

    def answer(self, questions: pa.Table, cell: pa.Table) -> pa.Table:
        """Look up a cell's requested nodes and first ``entries`` nodes, returning those within the query's bound."""
        cell = cell.sort_by("id")
        ids = cell["id"].to_numpy()
        requested_ids = questions["wanted"].combine_chunks()
        node_idx = (
            pc.index_in(requested_ids.flatten(), pa.array(ids)).fill_null(-1).to_numpy()
        )
        entry_counts = np.minimum(questions["entries"].to_numpy(), len(ids))
        entry_request_idx, entry_node_idx = np.nonzero(
            np.arange(entry_counts.max(initial=0)) < entry_counts[:, None]
        )
        request_idx = np.concatenate(
            [
                pc.list_parent_indices(requested_ids).to_numpy()[node_idx >= 0],
                entry_request_idx,
            ]
        )
        node_idx = np.concatenate([node_idx[node_idx >= 0], entry_node_idx])
        distances = np.zeros(len(node_idx))
        if len(node_idx):
            query_vectors = unpack_matrix(questions["vector"], np.float64)
            node_vectors = unpack_matrix(cell["vector"], self.layout.number)
            for chunk in (
                slice(start, start + _PAIR_BATCH_SIZE)
                for start in range(0, len(node_idx), _PAIR_BATCH_SIZE)
            ):
                distances[chunk] = _euclidean_distances(
                    query_vectors[request_idx[chunk]], node_vectors[node_idx[chunk]]
                )
        within_bound = distances <= questions["bound"].to_numpy()[request_idx]
        links = cell["links"].combine_chunks().take(node_idx[within_bound])
        packed_links = pack(
            links.flatten().to_numpy(),
            lengths_to_offsets(links.value_lengths().to_numpy()),
        )
        response_columns = {
            "node": ids[node_idx[within_bound]],
            "distance": distances[within_bound],
            "links": packed_links,
        }
        return pa.table(
            {
                name: questions[name].take(request_idx[within_bound])
                for name in ("group", "query")
            }
            | response_columns
        )

    def advance(self, beams: pa.Table, responses: pa.Table) -> pa.Table:
        """Merge lookup responses into one group's beams and expand the nearest unexpanded nodes."""
        queries, nodes, distances = (
            responses[name].to_numpy() for name in ("query", "node", "distance")
        )
        links = responses["links"].combine_chunks()
        order = np.lexsort([nodes, distances, queries])
        queries = queries[order]
        rows = beams.drop_columns("questions").to_pylist()
        for row in rows:
            response_idx = order[queries == row["query"]][: self.beam]
            candidates = dict(
                zip(
                    zip(distances[response_idx].tolist(), nodes[response_idx].tolist()),
                    links.take(response_idx).to_pylist(),
                )
            )
            candidates |= zip(zip(row["distances"], row["nodes"]), row["unexpanded"])
            new_beam = sorted(candidates)[: self.beam]
            expanded_links = [
                candidates.pop(entry)
                for entry in [entry for entry in new_beam if candidates[entry]][
                    : self.expansions
                ]
            ]
            visited = np.union1d(
                np.frombuffer(row["seen"], np.int64), nodes[response_idx]
            )
            unvisited = np.setdiff1d(
                np.frombuffer(b"".join(expanded_links), np.int64), visited
            )
            row.update(
                bound=new_beam[-1][0] if len(new_beam) == self.beam else math.inf,
                nodes=[node for _, node in new_beam],
                distances=[distance for distance, _ in new_beam],
                unexpanded=list(map(candidates.get, new_beam)),
                seen=np.concatenate([visited, unvisited]).tobytes(),
                questions=self._questions(
                    unvisited, more=any(map(candidates.get, new_beam))
                ),
            )
        return pa.Table.from_pylist(rows, _BEAM_SCHEMA)

    def _questions(self, wanted: np.ndarray, more: bool) -> list[dict]:
        """Build one lookup request per cell for the ``wanted`` node ids.

        A query with nothing to look up but ``more`` nodes to expand sends an empty request to stay active.
        """
        cells = self.layout.cell_of(wanted)
        order = np.argsort(cells, kind="stable")
        indices_by_cell = [
            order[start:end] for start, end in pairwise(run_offsets(cells[order]))
        ]
        requests = [
            {"cell": cells[indices[0]], "wanted": wanted[indices], "entries": 0}
            for indices in indices_by_cell
        ]
        return requests or [{"cell": 0, "wanted": [], "entries": 0}] * more
