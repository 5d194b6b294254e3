"""Approximate Euclidean k-nearest-neighbour graph, built with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely a neighbour. Each round joins every point's links to
their vectors, compares the points around each centre pairwise, and keeps the nearest candidates for each point.

Points are hash-partitioned into *cells* of a fixed expected size, which are the unit of work. A vector is shuffled to
a cell once, however many of its centres link to it. Forward and reverse neighbour lists are bounded, so a round is
linear in the number of points. Identical vectors are deduplicated, so they cannot form a disconnected clique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from loanlens.llm.arrays import (
    offsets_to_run_ids,
    pack,
    pack_matrix,
    to_padded_matrix,
    rank_in_run,
    run_offsets,
    unpack,
    unpack_matrix,
)
from loanlens.llm.frames import (
    SEED,
    select_finite_vectors,
    top_n_per_key,
    checkpoint_and_clean_up,
    with_group_aggregates,
)

_GRAPH_SCHEMA = "cell long, id long, vector binary, radius float, links array<long>"
_NEIGHBOUR_LIST_SCHEMA = (
    "cell long, id long, nearest float, others binary, distances binary"
)
_RANDOM_GROUPINGS = 3
_CENTRE_BATCH_SIZE = 256
_LISTS_PER_POINT = 512
# The single-precision distance of a pair varies slightly depending on the centre it is computed from.
_ROUNDING_TOLERANCE = 1.001


class StorageLayout(NamedTuple):
    """Storage format for points: the number of ``cells``, the vector ``dimensions`` and the input dtype (``number``)."""

    cells: int
    dimensions: int
    number: type

    def cell_of(self, ids: np.ndarray) -> np.ndarray:
        hashes = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
        return (hashes % self.cells).astype(np.int64)

    def pack(self, vectors: DataFrame) -> DataFrame:
        """Convert (id, vector) to (cell, id, vector), with each vector zero-padded and serialised to bytes."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
                matrix = (
                    to_padded_matrix(batch["vector"], self.dimensions).astype(
                        self.number
                    )
                    + 0
                )
                cells = self.cell_of(batch["id"].to_numpy())
                yield pa.record_batch(
                    {"cell": cells, "id": batch["id"], "vector": pack_matrix(matrix)}
                )

        return vectors.mapInArrow(pack_batches, "cell long, id long, vector binary")


@dataclass(frozen=True)
class NeighbourGraph:
    """``nodes`` holds each distinct vector and its ``links``; ``copies`` maps each ``id`` to its ``node`` and ``node_cell``."""

    nodes: DataFrame
    copies: DataFrame
    layout: StorageLayout
    rounds: int


def select_searchable_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return (id, vector) for rows with an id and a finite, non-zero vector, keeping the greatest vector per id."""
    valid_vectors = select_finite_vectors(vectors, id_column, vector_column).where(
        "exists(vector, x -> x != 0)"
    )
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def build_graph(
    vectors: DataFrame,
    *,
    degree: int = 32,
    max_rounds: int = 20,
    min_gain: float = 0.01,
    cell_values: int = 1 << 18,
    seed: int = SEED,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighbourGraph:
    """Link each vector to its ``degree`` approximate nearest neighbours and its reverse neighbours, up to ``2 * degree``.

    Iteration stops once a round reduces the sum of squared neighbour-list radii by less than the fraction ``min_gain``.
    Each round is checkpointed. Rows without an id are excluded, as are vectors that are null, empty, all zero or contain
    a null or non-finite element. Shorter vectors are zero-padded, and any scale works. Empty input gives an empty graph.
    """
    valid_vectors = checkpoint_and_clean_up(
        select_searchable_vectors(vectors, id_column, vector_column)
    )
    mean_exponent = F.expr(
        "int(avg(floor(log2(array_max(transform(vector, x -> abs(double(x))))))))"
    )
    count, dimensions, exponent = valid_vectors.agg(
        F.count("*"), F.max(F.size("vector")), mean_exponent
    ).first()
    is_float32 = (
        valid_vectors.schema["vector"].dataType.elementType.typeName() == "float"
    )
    # Use smaller cells for small tables so that the work still runs on several cores.
    num_cells = max(
        math.ceil(count * (dimensions or 1) / cell_values), min(12, count // 256), 1
    )
    layout = StorageLayout(
        num_cells, dimensions or 1, np.float32 if is_float32 else np.float64
    )
    node_aggregates = F.min("id").alias("node"), F.min_by("cell", "id").alias(
        "node_cell"
    )
    node_mapping = checkpoint_and_clean_up(
        with_group_aggregates(
            layout.pack(valid_vectors), ["vector"], "id", *node_aggregates
        )
    )
    points = node_mapping.where("id = node").select("cell", "id", "vector")
    kernel = _NNDescentKernel(layout, degree, exponent or 0)

    initial_nodes = points.withColumn("radius", F.lit(math.inf).cast("float"))
    nodes = _run_round(
        kernel,
        points,
        _build_random_neighbourhoods(points, degree, num_cells, seed),
        initial_nodes,
    )
    rounds = 0
    prev_radius_sum = math.inf
    radius_sum = _sum_radii(nodes)
    while rounds < max_rounds and radius_sum < (1 - min_gain) * prev_radius_sum:
        nodes = _run_round(
            kernel,
            points,
            nodes.selectExpr("cell", "array_prepend(links, id) AS members"),
            nodes,
        )
        rounds = rounds + 1
        prev_radius_sum = radius_sum
        radius_sum = _sum_radii(nodes)
    return NeighbourGraph(
        nodes.drop("radius"),
        node_mapping.select("id", "node", "node_cell"),
        layout,
        rounds,
    )


def _run_round(
    kernel: _NNDescentKernel,
    points: DataFrame,
    neighbourhoods: DataFrame,
    nodes: DataFrame,
) -> DataFrame:
    """Compare the ``members`` of each neighbourhood (centre listed first) pairwise and return the updated graph."""

    def group_by_cell(neighbour_lists: DataFrame) -> GroupedData:
        # Limit skew: a hub node receives a list from every cell, but only the nearest lists can affect its result.
        if kernel.layout.cells > _LISTS_PER_POINT:
            neighbour_lists = top_n_per_key(
                neighbour_lists, _LISTS_PER_POINT, "id", "nearest", "others"
            )
        return neighbour_lists.groupBy("cell")

    member_ids = neighbourhoods.selectExpr(
        "cell AS visited", "explode(members) AS id"
    ).distinct()
    member_vectors = member_ids.join(nodes.select("id", "vector", "radius"), "id")
    cogrouped = neighbourhoods.groupBy("cell").cogroup(
        member_vectors.groupBy("visited")
    )
    candidates = cogrouped.applyInArrow(
        lambda centres, members: kernel.introduce(centres, members),
        _NEIGHBOUR_LIST_SCHEMA,
    )
    neighbours = group_by_cell(candidates).applyInArrow(
        lambda cell_candidates: kernel.choose(cell_candidates), _NEIGHBOUR_LIST_SCHEMA
    )
    points_with_neighbours = points.groupBy("cell").cogroup(group_by_cell(neighbours))
    return checkpoint_and_clean_up(
        points_with_neighbours.applyInArrow(
            lambda cell_points, cell_lists: kernel.link(cell_points, cell_lists),
            _GRAPH_SCHEMA,
        )
    )


def _build_random_neighbourhoods(
    points: DataFrame, size: int, num_cells: int, seed: int
) -> DataFrame:
    """Return initial (cell, members) neighbourhoods from several independent hashings into groups of about ``size``."""
    num_groups = math.ceil(points.count() / size) or 1
    assignments = points.selectExpr(
        "id", f"explode(sequence(1, {_RANDOM_GROUPINGS})) AS grouping"
    ).selectExpr(
        "id",
        f"grouping * {num_groups}L + pmod(xxhash64(id, grouping, {seed}), {num_groups}) AS number",
    )
    members = assignments.groupBy("number").agg(
        F.sort_array(F.collect_list("id")).alias("members")
    )
    return members.selectExpr(f"number % {num_cells} AS cell", "members")


def _sum_radii(nodes: DataFrame) -> float:
    return (
        nodes.where(F.col("radius") < math.inf).agg(F.sum("radius")).first()[0] or 0.0
    )


class _NeighbourLists(NamedTuple):
    """Directed edges from source (``owners``) to target (``others``), sorted by source, with squared distances."""

    owners: np.ndarray
    others: np.ndarray
    distances: np.ndarray

    @classmethod
    def nearest_of(cls, neighbour_lists: pa.Table, count: int) -> _NeighbourLists:
        """Merge ``_NEIGHBOUR_LIST_SCHEMA`` rows, keeping the ``count`` nearest neighbours per id."""
        targets, offsets = unpack(neighbour_lists["others"], np.int64)
        source_ids, sources = np.unique(
            neighbour_lists["id"].to_numpy(), return_inverse=True
        )
        target_ids, targets = np.unique(targets, return_inverse=True)
        merged = cls(
            sources[offsets_to_run_ids(offsets)],
            targets,
            unpack(neighbour_lists["distances"], np.float32)[0],
        ).nearest(count)
        return cls(
            source_ids[merged.owners], target_ids[merged.others], merged.distances
        )

    def nearest(self, count: int) -> _NeighbourLists:
        """Keep the ``count`` nearest distinct targets per source. Both must be small indices rather than ids.

        Each edge is bit-packed into one integer, because sorting integers is many times faster than sorting by
        three keys. Packing may truncate the lowest bits of the distance.
        """
        target_bits = int(self.others.max(initial=0)).bit_length()
        distance_bits = min(
            31, 63 - target_bits - int(self.owners.max(initial=0)).bit_length()
        )
        target_mask = (1 << target_bits) - 1
        distance_mask = (1 << distance_bits) - 1
        quantised = np.abs(self.distances).view(np.int32) >> (31 - distance_bits)
        keys = np.sort(
            (self.owners << target_bits | self.others) << distance_bits | quantised
        )
        keys = keys[run_offsets(keys >> distance_bits)[:-1]]
        sources = keys >> (distance_bits + target_bits)
        targets = keys >> distance_bits & target_mask
        keys = np.sort(
            (sources << distance_bits | keys & distance_mask) << target_bits | targets
        )
        keys = keys[rank_in_run(sources) < count]
        distances = (
            ((keys >> target_bits & distance_mask) << (31 - distance_bits))
            .astype(np.int32)
            .view(np.float32)
        )
        return _NeighbourLists(
            keys >> (distance_bits + target_bits), keys & target_mask, distances
        )

    def reversed(self) -> _NeighbourLists:
        order = np.argsort(self.others)
        return _NeighbourLists(
            self.others[order], self.owners[order], self.distances[order]
        )

    def to_table(self, layout: StorageLayout) -> pa.Table:
        offsets = run_offsets(self.owners)
        ids = self.owners[offsets[:-1]]
        packed_columns = {
            "others": pack(self.others, offsets),
            "distances": pack(self.distances, offsets),
        }
        min_distances = np.minimum.reduceat(self.distances, offsets[:-1])
        return pa.table(
            {
                "cell": layout.cell_of(ids),
                "id": ids,
                "nearest": min_distances,
                **packed_columns,
            }
        )


class _NNDescentKernel(NamedTuple):
    """Executor-side steps of an NN-descent round, each applied to one cell.

    Distances are in units of 2 ** ``exponent``, a typical vector's magnitude, so their squares fit in single precision.
    """

    layout: StorageLayout
    degree: int
    exponent: int

    def introduce(self, neighbourhoods: pa.Table, member_vectors: pa.Table) -> pa.Table:
        """Run the local join: find each member's nearest candidates in this cell, within its current radius."""
        member_vectors = member_vectors.sort_by("id")
        ids = member_vectors["id"].to_numpy()
        vectors = np.ldexp(
            unpack_matrix(member_vectors["vector"], self.layout.number), -self.exponent
        )
        radii = member_vectors["radius"].to_numpy() * np.float32(_ROUNDING_TOLERANCE)
        sizes = neighbourhoods["members"].combine_chunks().value_lengths().to_numpy()
        valid_mask = np.arange(sizes.max()) < sizes[:, None]
        members = (
            np.searchsorted(
                ids, to_padded_matrix(neighbourhoods["members"], sizes.max())
            )
            * valid_mask
        )
        candidates = []
        for start in range(0, len(members), _CENTRE_BATCH_SIZE):
            batch = members[start : start + _CENTRE_BATCH_SIZE]
            batch_mask = valid_mask[start : start + _CENTRE_BATCH_SIZE]
            centred = (vectors[batch] - vectors[batch[:, :1]]).astype(
                np.float32, copy=False
            )
            squared_norms = np.where(
                batch_mask, np.einsum("cmd,cmd->cm", centred, centred), np.nan
            )
            distances = (
                squared_norms[:, :, None]
                + squared_norms[:, None, :]
                - 2 * (centred @ centred.transpose(0, 2, 1))
            )
            thresholds = radii[batch]
            # Keep all of a centre's existing neighbours as candidates, so that its list never shrinks.
            thresholds[:, 0] = np.inf
            close_pairs = np.flatnonzero(
                (distances <= thresholds[:, :, None])
                & ~np.eye(batch.shape[1], dtype=bool)
            )
            sources, targets = np.divmod(close_pairs, batch.shape[1])
            candidates.append(
                _NeighbourLists(
                    batch.ravel()[sources],
                    batch[sources // batch.shape[1], targets],
                    distances.ravel()[close_pairs],
                )
            )
            if sum(len(edges.owners) for edges in candidates[1:]) > len(
                candidates[0].owners
            ):
                candidates = [
                    top_k := _NeighbourLists(
                        *map(np.concatenate, zip(*candidates))
                    ).nearest(self.degree)
                ]
                is_kth = rank_in_run(top_k.owners) == self.degree - 1
                radii[top_k.owners[is_kth]] = np.minimum(
                    radii[top_k.owners[is_kth]],
                    top_k.distances[is_kth] * _ROUNDING_TOLERANCE,
                )
        sources, targets, distances = _NeighbourLists(
            *map(np.concatenate, zip(*candidates))
        ).nearest(self.degree)
        return _NeighbourLists(ids[sources], ids[targets], distances).to_table(
            self.layout
        )

    def choose(self, candidates: pa.Table) -> pa.Table:
        """Select each point's ``degree`` nearest candidates and emit both the forward and the reverse edges."""
        neighbours = _NeighbourLists.nearest_of(candidates, self.degree)
        return pa.concat_tables(
            [
                neighbours.to_table(self.layout),
                neighbours.reversed().to_table(self.layout),
            ]
        )

    def link(self, points: pa.Table, neighbour_lists: pa.Table) -> pa.Table:
        """Add each point's nearest forward and reverse ``links``, and the squared ``radius`` of its own list."""
        points = points.sort_by("id")
        ids, (sources, targets, distances) = points[
            "id"
        ].to_numpy(), _NeighbourLists.nearest_of(neighbour_lists, 2 * self.degree)
        is_kth = rank_in_run(sources) == self.degree - 1
        radii = np.full(len(ids), np.inf, np.float32)
        radii[np.searchsorted(ids, sources[is_kth])] = distances[is_kth]
        links = pa.ListArray.from_arrays(
            np.append(np.searchsorted(sources, ids), len(sources)).astype(np.int32),
            targets,
        )
        return points.append_column("radius", pa.array(radii)).append_column(
            "links", links
        )
