"""Queries that run the corpus operators on the full tables in a data directory. Each takes (spark, data_dir).

The directory contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``. Token ids are
reported as digests. Rows marked ``held_out`` are excluded from training, so they can measure classifier accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import block_search, bpe
from loanlens.llm.graph_search import search_to_recall
from loanlens.llm.language import fit_language_model, identify_language
from loanlens.llm.minhash import SimilarityConfig, near_duplicates
from loanlens.llm.neighbour_graph import build_graph
from loanlens.llm.packing import pack_documents
from loanlens.llm.quality import fit_quality_model, score_quality
from loanlens.llm.token_files import read_documents, write_token_files
from loanlens.llm.tokenizing import TOKEN_DTYPE
from loanlens.llm.toxicity import fit_toxicity_model, score_toxicity
from loanlens.llm.url_templates import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    contains_spam_words,
)
from loanlens.sources import filesystem, scratch

DECISION_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

_TOKEN_COUNT_EXPR = f"octet_length(ids) DIV {TOKEN_DTYPE.itemsize} AS n_tokens"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position and token checksum of each piece."""
    sequences = pack_documents(
        _read_table(spark, data_dir, "documents"),
        1024,
        end_id=0,
        pad_powers_of_two=False,
    )
    piece_ids_expr = f"substring(ids, int(offset) * {TOKEN_DTYPE.itemsize} + 1, int(length) * {TOKEN_DTYPE.itemsize})"
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({piece_ids_expr}) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files, read them back and return each document's offset and checksum."""
    output_dir = scratch.new_scratch_path(spark, "token-files")
    write_token_files(_read_table(spark, data_dir, "documents"), output_dir, end_id=2)
    return read_documents(spark, output_dir).selectExpr(
        "doc_id", "start", _TOKEN_COUNT_EXPR, "crc32(ids) AS ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose 3-word shingles have at least 85% Jaccard similarity."""
    return near_duplicates(
        _read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, _read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the weighted fraction of its nearest neighbours that are labelled high quality."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, _read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 inner-product matches for every 20th embedding, quantized in steps of 1/64."""
    vectors = block_search.quantize(_read_table(spark, data_dir, "embeddings"), 64)
    matches = block_search.top_k(
        vectors, vectors.where("id % 20 = 0"), 20, exclude_own_id=True
    )
    return matches.withColumnRenamed("id", "vec_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and decoded text."""
    encoded = bpe.encode(_read_table(spark, data_dir, "documents"), with_decoded=True)
    return encoded.selectExpr(
        "doc_id",
        _TOKEN_COUNT_EXPR,
        "sha2(ids, 256) AS ids_sha256",
        "sha2(binary(decoded), 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours for every 100th embedding, with recall against brute-force search."""
    vectors = _read_table(spark, data_dir, "embeddings")
    neighbours = search_to_recall(
        build_graph(vectors), vectors.where("vec_id % 100 = 0"), 10
    )
    return neighbours.withColumnsRenamed({"id": "vec_id", "distance": "score"})


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to crawl each page's URL. Pages are unlabelled, so spam words in the text serve as proxy labels."""
    return classify_urls(
        _read_table(spark, data_dir, "pages"), contains_spam_words(), URL_RULES
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
