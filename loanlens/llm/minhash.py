"""Near-duplicate detection using MinHash LSH banding, with every link verified by exact Jaccard similarity.

1. Documents with identical shingle sets are deduplicated first, so exact duplicates add no further cost.
2. Documents whose signatures match on a band share a bucket. Buckets with the same minimum id are merged into
   one *neighbourhood*, so a cluster of duplicates is processed once or a few times rather than once per band.
3. Neighbourhoods are hash-partitioned into *tiles* of bounded size. Each tile is prefiltered on full signatures,
   and only the remaining candidates are joined to their text. A tile emits a spanning forest, never all pairs.
4. Most neighbourhoods fit in one tile and need no more work. Larger ones are partitioned twice, which connects
   a cluster of any size in linear work. Members still outside the largest component are then compared with all
   other members, tile by tile, so no bucket is capped and no link is lost.
5. That step is quadratic when many members are outside, e.g. when many documents quote one passage. In that case
   a linear pass first prunes every document that shares too few shingles with all other components combined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.arrays import (
    lengths_to_offsets,
    pack_matrix,
    iter_text_slices,
    unpack_matrix,
)
from loanlens.llm.components import connected_components
from loanlens.llm.frames import (
    SEED,
    column,
    prefilter_by_keys,
    checkpoint_and_clean_up,
    broadcast_with_code,
    select_texts,
    with_group_aggregates,
)
from loanlens.llm.shingles import MinHasher, Shingler

# Signatures keep the low 16 bits of each MinHash value.
_MINHASH_DTYPE = np.dtype("<u2")
# Each document counts as at least this many shingles, which also bounds the number of documents per block.
_MIN_WEIGHT = 1000
# Up to this many blocks, comparing all of them is cheaper than counting their shingles for pruning.
_FEW_BLOCKS = 8
_TILE_KEY = ("leader", "first_block", "second_block")
_TILE_SCHEMA = "leader long, first_block long, second_block long, doc_id long, component long, signature binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``.

    The LSH bands and the signature filter are each sized for a false-negative rate of at most ``miss_rate`` on
    pairs exactly at the threshold; more similar pairs are missed far less often. ``block_shingles``
    controls task size and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 256
    miss_rate: float = 3e-6
    block_shingles: int = 400_000
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.hashes < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and hashes must be positive, and percent between 1 and 100"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``miss_rate``, which minimises false positives."""
        miss_rates = {
            n: (1 - (self.percent / 100) ** n) ** (self.hashes // n)
            for n in range(1, self.hashes + 1)
        }
        return max(
            (rows for rows in miss_rates if miss_rates[rows] <= self.miss_rate),
            default=1,
        )

    @cached_property
    def min_agreement(self) -> int:
        """The number of MinHash values that must match before two documents' shingle sets are compared."""
        match_prob = self.percent / 100
        num_hashes = self.hashes
        pmf = (
            math.comb(num_hashes, n)
            * match_prob**n
            * (1 - match_prob) ** (num_hashes - n)
            for n in range(num_hashes + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) per row. A component's smallest id identifies it and is kept.

    Null, empty or blank texts have no shingles and match nothing. Long texts are compared in full. Rows that
    share an id are treated as one document with the union of their links, and rows with a null id are dropped.
    Empty input returns no rows, and other columns are ignored.
    """
    search = _LinkSearch(
        select_texts(docs, id_column, text_column).where("doc_id IS NOT NULL"),
        similarity,
    )
    sketches = search.sketches.drop("signature")
    with_canonical_id = with_group_aggregates(
        sketches, ["digest"], "doc_id", F.min("doc_id").alias("original")
    )
    # A duplicate's id may also appear with another text, so exact matches go through connected components too.
    exact_links = with_canonical_id.where("n_shingles > 0").select("doc_id", "original")
    components = connected_components(exact_links.union(search.links_within_blocks()))
    cross_block_links = search.links_across_blocks(components)
    if not cross_block_links.isEmpty():
        components = connected_components(components.union(cross_block_links))
    return _with_component(sketches, components).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all columns. For duplicate ids, keep the first by text."""
    canonical_docs = near_duplicates(
        docs, similarity, id_column=id_column, text_column=text_column
    ).where("kept")
    rows = docs.select(
        column(id_column).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row")[text_column].asc_nulls_last())
    )
    return (
        rows.withColumn("place", row_number)
        .where("place = 1")
        .join(canonical_docs, "doc_id", "left_semi")
        .select("row.*")
    )


class _LinkSearch:
    def __init__(self, texts: DataFrame, similarity: SimilarityConfig):
        self._texts, self._similarity = texts, similarity
        self._comparer = kernel = broadcast_with_code(
            texts.sparkSession, _MinHashKernel(similarity)
        )
        schema = "doc_id long, n_shingles long, digest binary, signature binary"
        self.sketches = checkpoint_and_clean_up(
            texts.mapInArrow(lambda batches: kernel.value.sketch(batches), schema)
        )
        self._distinct = checkpoint_and_clean_up(
            self.sketches.where("n_shingles > 0")
            .groupBy("digest")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("doc_id", "n_shingles", "signature")
                )
            )
            .drop("digest")
        )
        self._members = self._neighbourhoods()

    def links_within_blocks(self) -> DataFrame:
        """Find links within each block, using two independent hash partitionings for multi-block neighbourhoods."""
        replicated = self._members.withColumn(
            "first_block", F.expr("explode(sequence(0L, least(blocks - 1, 1L)))")
        )
        block_sql = "pmod(xxhash64(doc_id, first_block), blocks)"
        return self._confirmed_links(
            replicated.selectExpr(
                "*", f"{block_sql} AS second_block", "doc_id AS component"
            )
        )

    def links_across_blocks(self, components: DataFrame) -> DataFrame:
        """Find links between different ``components`` in neighbourhoods that span multiple blocks."""
        multi_block = _with_component(self._members.where("blocks > 1"), components)
        unresolved = _filter_unresolved_neighbourhoods(multi_block)
        prune_candidates = unresolved.where(
            f"total - main.size > {_FEW_BLOCKS * self._similarity.block_shingles}"
        )
        if prune_candidates.count():
            isolated = prune_candidates.join(
                self._isolated(prune_candidates), "doc_id", "left_semi"
            )
            unresolved = _filter_unresolved_neighbourhoods(
                checkpoint_and_clean_up(
                    multi_block.join(isolated, ["leader", "doc_id"], "left_anti")
                )
            )
        # The largest component's blocks are numbered last and are paired only with the other components' blocks.
        block_pairs = unresolved.selectExpr(
            "*",
            f"ceil((total - main.size) / {self._similarity.block_shingles}) AS other_blocks",
            f"ceil(main.size / {self._similarity.block_shingles}) AS main_blocks",
            "component = main.component AS in_main",
        ).selectExpr(
            "*",
            "if(in_main, other_blocks, 0) + pmod(xxhash64(doc_id), if(in_main, main_blocks, other_blocks)) AS own",
            "explode(sequence(0L, other_blocks + if(in_main, 0, main_blocks) - 1)) AS met",
        )
        tiles = block_pairs.selectExpr(
            "*", "least(own, met) AS first_block", "greatest(own, met) AS second_block"
        )
        return checkpoint_and_clean_up(self._confirmed_links(tiles))

    def _neighbourhoods(self) -> DataFrame:
        """Return (leader, doc_id, signature, weight, blocks) for documents that share an LSH bucket with another."""
        band_bytes = self._similarity.band_rows * _MINHASH_DTYPE.itemsize
        num_bands = self._similarity.hashes // self._similarity.band_rows
        bucket_keys = (
            F.xxhash64(
                F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(num_bands)
        )
        buckets = self._distinct.select(
            "doc_id", F.explode(F.array(*bucket_keys)).alias("bucket")
        )
        aggregates = F.min("doc_id").alias("leader"), F.count("*").alias("size")
        collisions = with_group_aggregates(
            buckets, ["bucket"], "doc_id", *aggregates, keep="size > 1"
        )
        members = checkpoint_and_clean_up(
            collisions.select("leader", "doc_id").distinct()
        )
        weighted_members = members.join(
            prefilter_by_keys(self._distinct, members, "doc_id"), "doc_id"
        ).selectExpr(
            "leader",
            "doc_id",
            "signature",
            f"greatest(n_shingles, {_MIN_WEIGHT}) AS weight",
        )
        num_blocks = F.ceil(F.sum("weight") / self._similarity.block_shingles).alias(
            "blocks"
        )
        return checkpoint_and_clean_up(
            with_group_aggregates(weighted_members, ["leader"], "doc_id", num_blocks)
        )

    def _isolated(self, members: DataFrame) -> DataFrame:
        """Return the members that share too few shingles to form a link, even with all other components combined."""
        kernel = self._comparer
        docs = checkpoint_and_clean_up(members.select("doc_id", "component").distinct())
        schema = "doc_id long, component long, n_shingles long, shingle long"
        shingles = checkpoint_and_clean_up(
            self._with_texts(docs).mapInArrow(
                lambda batches: kernel.value.unnest(batches), schema
            )
        )
        spans_components = (F.min("component") < F.max("component")).alias("crosses")
        flagged_shingles = with_group_aggregates(
            shingles, ["shingle"], "doc_id", spans_components
        )
        below_threshold = F.expr(
            f"100 * count_if(crosses) < {self._similarity.percent} * min(n_shingles) AS too_few"
        )
        return flagged_shingles.groupBy("doc_id").agg(below_threshold).where("too_few")

    def _with_texts(self, df: DataFrame) -> DataFrame:
        return df.join(
            prefilter_by_keys(self._texts, df, "doc_id")
            .repartition("doc_id")
            .distinct(),
            "doc_id",
        )

    def _confirmed_links(self, tiles: DataFrame) -> DataFrame:
        kernel = self._comparer
        by_tile = tiles.select(*_TILE_KEY, "doc_id", "component", "signature").groupBy(
            *_TILE_KEY
        )
        candidates = checkpoint_and_clean_up(
            by_tile.applyInArrow(lambda tile: kernel.value.screen(tile), _TILE_SCHEMA)
        )
        with_texts = self._with_texts(candidates).groupBy(*_TILE_KEY)
        return with_texts.applyInArrow(
            lambda tile: kernel.value.link(tile), "a long, b long"
        )


def _filter_unresolved_neighbourhoods(members: DataFrame) -> DataFrame:
    """Keep multi-component neighbourhoods, adding their ``total`` weight and largest component (``main``)."""
    with_sizes = with_group_aggregates(
        members, ["leader", "component"], "doc_id", F.sum("weight").alias("size")
    )
    aggregates = F.max(F.struct("size", "component")).alias("main"), F.sum(
        "weight"
    ).alias("total")
    return checkpoint_and_clean_up(
        with_group_aggregates(
            checkpoint_and_clean_up(with_sizes),
            ["leader"],
            "doc_id",
            *aggregates,
            keep="total > main.size",
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


class _MinHashKernel:
    """Executor-side logic for sketching batches of documents, and for prefiltering and linking a tile's members."""

    def __init__(self, similarity: SimilarityConfig):
        self._shingles = Shingler(similarity.shingle_words)
        self._minima = MinHasher(similarity.hashes, similarity.seed)
        self._percent = similarity.percent
        self._min_agreement = similarity.min_agreement

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                shingle_sets = list(self._shingles(batch["text"][rows]))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_shingles": list(map(len, shingle_sets)),
                        "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                        "signature": pack_matrix(
                            np.stack(list(map(self._minima, shingle_sets))).astype(
                                _MINHASH_DTYPE
                            )
                        ),
                    }
                )

    def unnest(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode each document into one row per shingle, dropping the text column."""
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                shingle_sets = list(self._shingles(batch["text"][rows]))
                sizes = np.array([len(shingles) for shingles in shingle_sets])
                doc_rows = (
                    batch[rows]
                    .drop_columns("text")
                    .append_column("n_shingles", pa.array(sizes))
                )
                shingles = pa.array(np.concatenate(shingle_sets).view(np.int64))
                yield doc_rows.take(
                    np.arange(len(shingle_sets)).repeat(sizes)
                ).append_column("shingle", shingles)

    def screen(self, tile: pa.Table) -> pa.Table:
        """Keep the members that pass the signature filter against a member of another component."""
        is_candidate = np.zeros(len(tile), bool)
        for member, candidates in self._candidates(tile, tile["component"].to_numpy()):
            is_candidate[member] = is_candidate[candidates] = True
        return tile.filter(is_candidate)

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs by exact Jaccard similarity and return a spanning forest of the tile's links."""
        shingle_sets = list(self._shingles(tile["text"]))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        unique_shingles, codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        encoded_sets = np.split(codes, lengths_to_offsets(sizes)[1:-1])
        member_mask = np.zeros(len(unique_shingles), bool)
        ids = tile["doc_id"].to_numpy()
        components = tile["component"].to_numpy().copy()
        links = []
        for member, candidates in self._candidates(tile, components):
            member_mask[encoded_sets[member]] = True
            is_shared = member_mask[
                np.concatenate([encoded_sets[candidate] for candidate in candidates])
            ]
            member_mask[encoded_sets[member]] = False
            intersection = np.diff(
                lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
            )
            union = sizes[member] + sizes[candidates] - intersection
            matches = candidates[
                (100 * intersection >= self._percent * union) & (intersection > 0)
            ]
            merged_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            links += [
                (ids[member], match_id) for match_id in ids[matches[first_indices]]
            ]
            components[np.isin(components, merged_components)] = components[member]
        edges = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    def _candidates(
        self, tile: pa.Table, components: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member in id order with later members that pass the signature filter and aren't yet connected to it."""
        signatures = unpack_matrix(tile["signature"], _MINHASH_DTYPE)
        order = np.argsort(tile["doc_id"].to_numpy())
        for next_index, member in enumerate(order[:-1], start=1):
            unconnected = order[next_index:][
                components[order[next_index:]] != components[member]
            ]
            candidates = unconnected[
                (signatures[unconnected] == signatures[member]).sum(axis=1)
                >= self._min_agreement
            ]
            if len(candidates):
                yield member, candidates
