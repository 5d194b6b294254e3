"""Pipeline from raw documents to training sequences: language and toxicity filtering, deduplication, packing.

Every stage is a function of (spark, docs, sf_dir) that processes the full output of the previous stage. The filters
return rows of ``docs`` unchanged. Each result is written to the shared checkpoint folder and read back, so losing
an executor only recomputes part of one stage. Every stage returns an empty table for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from loanlens.llm.language import fit_language_model, filter_by_language
from loanlens.llm.minhash import drop_near_duplicates
from loanlens.llm.packing import pack_documents
from loanlens.llm.toxicity import drop_toxic, fit_toxicity_model
from loanlens.session import build_session
from loanlens.sources import filesystem, scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` or id are classified like any other.
    If no row has a language label, only texts without letters are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the ``labels`` table. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        fit_toxicity_model(
            docs, spark.read.parquet(filesystem.join(sf_dir, "labels.parquet"))
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by sharing 80% of their 5-word shingles.

    Duplicate rows are kept once, all texts without words are kept, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 1,024 token ids, each listing the document segments it contains."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(filesystem.join(sf_dir, "documents.parquet"))
    checkpoint_dir = scratch.new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        path = filesystem.join(checkpoint_dir, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, de-duplicate and pack a corpus.")
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packed sequences")
    options = parser.parse_args()
    run_pipeline(build_session(), options.data).write.parquet(options.output)
