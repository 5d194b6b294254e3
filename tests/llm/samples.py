"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na po ri su te"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (None, "a row without an id"),
    (5, "The same row comes twice."),
    (5, "The same row comes twice."),
    (6, "The same row comes twice."),
    (-7, "naïve 日本語 🙂  it's<|endoftext|> over  \n\n  12,5%\x00\r\n"),
    (2**62, generate_text(0, 60_000)),
    (9, "x" * 20_000),
    (10, "12345 ... 678"),
]


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def query_table(data_dir: str, table: str, query: str) -> list[tuple]:
    """Run a DuckDB query on one table in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(query).fetchall())


def in_fold(doc_id: int, fold: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return (
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def reference_duplicate_groups(
    documents: list[tuple[int, str | None]], shingle_size: int, min_jaccard_percent: int
) -> dict[int, int]:
    shingle_sets = [shingle_set(text, shingle_size) for _, text in documents]
    inverted_index = defaultdict(list)
    for doc_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_index)
    intersection_sizes = Counter(
        pair
        for doc_indices in inverted_index.values()
        for pair in combinations(doc_indices, 2)
    )
    edges = [
        (documents[a][0], documents[b][0])
        for (a, b), intersection_size in intersection_sizes.items()
        if 100 * intersection_size
        >= min_jaccard_percent
        * (len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size)
    ]
    return reference_connected_components([doc_id for doc_id, _ in documents], edges)
