"""Exact top-k search by integer inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

A document is a vector of term weights. The index splits documents into blocks of consecutive ids, and stores each
block's forward index and per-term minimum and maximum weights. A query's upper bound for a block is the sum of
its terms' maximum contributions; a negative query weight contributes most at the term's minimum. Each query
scores blocks in descending order of upper bound, and stops when the next bound is below its k-th score.

Blocks are partitioned into shards and queries into batches, both of bounded size. Each task searches one shard
for one batch, so neither side is broadcast or collected. Shards are searched in geometrically growing rounds.
A query's current k-th score becomes its threshold for the next round, so pruning starts immediately and only
the few rows that reach the threshold are returned.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import sql
from loanlens.llm.arrays import (
    pack,
    pack_matrix,
    to_padded_matrix,
    rank_in_run,
    run_offsets,
    unpack,
    unpack_matrix,
)
from loanlens.llm.frames import column, select_finite_vectors, checkpoint_and_clean_up

BLOCK_SCHEMA = "shard long, first_id long, ids binary, forward binary, maxima binary, minima binary"

_QUERY_BATCH_SIZE = 1024
_BATCH_GROWTH_FACTOR = 8
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def quantize(
    vectors: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return (id, weights), with each vector component x quantized to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    weights_expr = (
        f"transform(vector, x -> floor({sql.double(scale)} * double(x))) AS weights"
    )
    return select_finite_vectors(vectors, id_column, vector_column).selectExpr(
        "id", weights_expr
    )


def top_k(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    block_rows: int = 64,
    shard_rows: int = 16_384,
    batch_rows: int = 16_384,
    id_column: str = "id",
    weights_column: str = "weights",
) -> DataFrame:
    """Return (query_id, rank, id, score) for each query's top ``k`` documents, or all of them if there are fewer.

    Ties are broken by the smaller id. Shorter or empty vectors are zero-padded. A row is dropped if its id, its
    vector or any weight is null, or if its squared norm, and so potentially a score, overflows 64 bits. Duplicate
    ids keep the greatest vector. The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    documents, queries = (
        _filter_valid_vectors(df, id_column, weights_column)
        for df in (documents, queries)
    )
    size_aggs = F.count("*"), F.max(F.size("weights"))
    (document_count, num_terms), (query_count, num_query_terms) = (
        df.agg(*size_aggs).first() for df in (documents, queries)
    )
    num_terms = max(num_terms or 1, num_query_terms or 1)
    num_shards = math.ceil(document_count / shard_rows) or 1
    num_batches = math.ceil(query_count / batch_rows) or 1

    def search_shard(batch: pa.Table, blocks: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(blocks):
            index = BlockIndex(blocks)
            for chunk in batch.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
                query_ids = chunk["id"].to_numpy()
                floors = chunk["floor"].fill_null(_LOWEST).to_numpy()
                rows, ids, scores = index.search(
                    to_padded_matrix(chunk["weights"], num_terms),
                    k + exclude_own_id,
                    floors,
                )
                results.append(np.stack([query_ids[rows], ids, scores]))
        return pa.table(
            dict(zip(["query_id", "id", "score"], np.concatenate(results, axis=1)))
        )

    blocks, queries = checkpoint_and_clean_up(
        build_block_index(_distinct(documents), num_terms, num_shards, block_rows)
    ), checkpoint_and_clean_up(_distinct(queries))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    top_hits = queries.selectExpr(
        "id AS query_id", "0 AS rank", "id", "0L AS score"
    ).limit(0)
    shard_range = range(1)
    while shard_range:
        thresholds = top_hits.where(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        shard_queries = queries.join(thresholds, "id", "left").selectExpr(
            "*",
            f"explode(sequence({shard_range[0]}L, {shard_range[-1]}L)) AS shard",
            f"pmod(xxhash64(id), {num_batches}) AS batch",
        )
        shard_blocks = blocks.where(
            F.col("shard").between(shard_range[0], shard_range[-1])
        )
        shard_blocks = shard_blocks.selectExpr(
            "*", f"explode(sequence(0L, {num_batches - 1}L)) AS batch"
        )
        cogrouped = shard_queries.groupBy("shard", "batch").cogroup(
            shard_blocks.groupBy("shard", "batch")
        )
        hits = cogrouped.applyInArrow(
            search_shard, "query_id long, id long, score long"
        ).union(top_hits.drop("rank"))
        ranked = (hits.where("id != query_id") if exclude_own_id else hits).withColumn(
            "rank", rank
        )
        top_hits = checkpoint_and_clean_up(
            ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
        )
        shard_range = range(
            shard_range.stop, min(shard_range.stop * _BATCH_GROWTH_FACTOR, num_shards)
        )
    return top_hits


def build_block_index(
    documents: DataFrame, num_terms: int, num_shards: int, block_rows: int
) -> DataFrame:
    """Index (id, weights) rows as ``BLOCK_SCHEMA``. Adjacent ids are co-located because they are often similar."""
    shard = F.pmod(F.xxhash64(F.expr(f"id DIV {block_rows}")), F.lit(num_shards))
    by_shard = documents.withColumn("shard", shard).groupBy("shard")
    return by_shard.applyInArrow(
        lambda table: split_into_blocks(table, num_terms, block_rows), BLOCK_SCHEMA
    )


def split_into_blocks(shard: pa.Table, num_terms: int, block_rows: int) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    weights = to_padded_matrix(shard["weights"], num_terms)
    starts = np.arange(0, len(ids), block_rows)
    offsets = np.append(starts, len(ids))
    min_dtype = np.min_scalar_type(-int(np.abs(weights).max()) - 1)
    return pa.table(
        {
            "shard": shard["shard"].take(starts),
            "first_id": ids[starts],
            "ids": pack(ids, offsets),
            "forward": pack(weights.astype(min_dtype), offsets * num_terms),
            "maxima": pack_matrix(np.maximum.reduceat(weights, starts)),
            "minima": pack_matrix(np.minimum.reduceat(weights, starts)),
        }
    )


class BlockIndex:
    """Block-max index of one shard. ``blocks_scored`` counts the (query, block) pairs that were not pruned."""

    def __init__(self, blocks: pa.Table):
        blocks = blocks.sort_by("first_id")
        self._ids, self._offsets = unpack(blocks["ids"], np.int64)
        self._maxima, self._minima = (
            unpack_matrix(blocks[name], np.int64) for name in ("maxima", "minima")
        )
        forward = unpack(blocks["forward"], np.uint8)[0].reshape(len(self._ids), -1)
        self._forward = forward.view(
            f"i{forward.shape[1] // self._maxima.shape[1]}"
        ).astype(np.int64)
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, floors: np.ndarray | int = _LOWEST
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top ``k`` hits at or above its floor, as (query row, id, score) sorted by row and rank.

        Queries advance in lockstep and the number of blocks doubles on each iteration, so a block is scored
        in a single matrix multiplication for all queries that reach it in that iteration.
        """
        # float64 multiplication is much faster, and every partial sum is exact unless the weights are very large.
        max_abs_score = np.abs(queries).sum(axis=1, dtype=float).max(initial=0) * float(
            np.abs(self._forward).max()
        )
        dtype = (
            np.float64
            if max_abs_score < 2**53
            else np.int64 if max_abs_score < 2**62 else object
        )
        queries = queries.astype(dtype)
        bounds = (
            np.maximum(queries, 0) @ self._maxima.T
            + np.minimum(queries, 0) @ self._minima.T
        )
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        top_hits = np.zeros((3, 0), np.int64)
        kth_id = np.full(len(queries), _HIGHEST)
        kth_score = np.full(len(queries), floors)

        def can_enter_top_k(
            rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
        ) -> np.ndarray:
            return (scores > kth_score[rows]) | (
                (scores == kth_score[rows]) & (ids < kth_id[rows])
            )

        for step in range(block_order.shape[1].bit_length()):
            step_blocks = block_order[:, (1 << step) - 1 : (2 << step) - 1]
            rows, blocks = (
                np.repeat(np.arange(len(queries)), step_blocks.shape[1]),
                step_blocks.ravel(),
            )
            unpruned = np.flatnonzero(
                can_enter_top_k(
                    rows, self._ids[self._offsets[blocks]], bounds[rows, blocks]
                )
            )
            if not len(unpruned):
                break
            unpruned = unpruned[np.argsort(blocks[unpruned])]
            self.blocks_scored += len(unpruned)
            candidates = [top_hits]
            for start, end in pairwise(run_offsets(blocks[unpruned])):
                block = blocks[unpruned[start]]
                query_rows = rows[unpruned[start:end]]
                doc_slice = slice(*self._offsets[block : block + 2])
                ids, scores = self._ids[doc_slice], (
                    queries[query_rows] @ self._forward[doc_slice].T
                ).astype(np.int64)
                query_idx, doc_idx = np.nonzero(
                    can_enter_top_k(query_rows[:, None], ids, scores)
                )
                candidates.append(
                    np.stack(
                        [
                            query_rows[query_idx],
                            ids[doc_idx],
                            scores[query_idx, doc_idx],
                        ]
                    )
                )
            top_hits = np.concatenate(candidates, axis=1)
            top_hits = top_hits[:, np.lexsort([top_hits[1], -top_hits[2], top_hits[0]])]
            ranks = rank_in_run(top_hits[0])
            full_rows, kth_id[full_rows], kth_score[full_rows] = top_hits[
                :, ranks == k - 1
            ]
            top_hits = top_hits[:, ranks < k]
        return top_hits[0], top_hits[1], top_hits[2]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, weights_column: str
) -> DataFrame:
    weights = column(weights_column).cast("array<long>")
    projected = df.select(
        column(id_column).cast("long").alias("id"), weights.alias("weights")
    )
    return projected.where(
        "id IS NOT NULL AND aggregate(weights, 0D, (total, x) -> total + double(x) * x) < 9.2E18"
    )


def _distinct(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.max("weights").alias("weights"))
