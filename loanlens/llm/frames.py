"""DataFrame helpers for the corpus operators: lineage truncation, skew handling, broadcasts and bounded sampling."""

from __future__ import annotations

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import sql
from loanlens.sources.scratch import materialize

SEED = 42
MAX_BROADCAST_IDS = 1_000_000

# One salt per bit of a long, so that a group's salts can be aggregated into a fixed-size bitmask.
_NUM_SALTS = 64


def column(name: str) -> Column:
    """Reference a column by name, escaping any special characters."""
    return F.col(sql.identifier(name))


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def select_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so other columns cannot collide with intermediate ones."""
    return docs.select(
        column(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def select_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` from the rows where both are non-null and every component is finite."""
    projected = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    return projected.where(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


class _PickledWithCode:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def checkpoint_and_clean_up(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage for iterative algorithms.

    Also clears two things that a plain checkpoint retains: upstream shuffle files, which remain until the next
    garbage collection, and the size estimate, which every join multiplies until query planning takes minutes.
    """
    spark = df.sparkSession
    checkpointed_jdf = materialize(df)._jdf
    df.rdd.cleanShuffleDependencies()
    jdf = spark._jsparkSession.internalCreateDataFrame(
        checkpointed_jdf.queryExecution().toRdd(), checkpointed_jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggregates: Column,
    keep: str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, dropping groups whose aggregates fail the ``keep`` condition.

    A window function would shuffle an entire group to one task. To avoid that skew, the aggregates are combined
    map-side, replicated once per salt that the group uses, and joined back on a salt derived from ``salt_by``.
    Keys must not be null.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("int")
    )
    used_salts = (
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    replicated_aggs = (
        salted.groupBy(*keys)
        .agg(*aggregates, F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"))
        .where(keep)
        .withColumn("_salt", F.explode(F.expr(used_salts)))
    )
    return salted.join(replicated_aggs, [*keys, "_salt"]).drop("_salt", "_salts")


def top_n_per_key(
    df: DataFrame, count: int, key: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``count`` rows per key with their ``rank``. Spark applies this limit before the shuffle too."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.where(F.col("rank") <= count)


def prefilter_by_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is not in ``wanted`` ahead of a join, using a broadcast semi-join to avoid a shuffle.

    If ``wanted`` has more than ``MAX_BROADCAST_IDS`` rows, return ``df`` unchanged and leave filtering to the join.
    """
    if wanted.count() > MAX_BROADCAST_IDS:
        return df
    return df.join(F.broadcast(wanted.select(key)), key, "left_semi")


def sample_labelled_documents(
    texts: DataFrame, labels: DataFrame, max_rows: int, per_label: bool = False
) -> DataFrame:
    """Sample up to ``max_rows`` (doc_id, text, label) rows, in total or per label, for training a classifier.

    ``labels`` has ``doc_id`` and ``label``; rows where either is null are skipped. Sampling is deterministic by
    id. Duplicate ids keep the greatest label and text. Only sampled texts are shuffled.
    """
    labelled = (
        labels.select("doc_id", "label")
        .dropna()
        .withColumn("stratum", F.col("label") if per_label else F.lit(0))
    )
    stratum_sizes = labelled.groupBy("stratum").agg(
        F.approx_count_distinct("doc_id").alias("size")
    )
    # Oversample by hash first, so that the exact selection only ranks a bounded number of rows.
    candidates = (
        labelled.withColumn("draw", F.xxhash64("doc_id", F.lit(SEED)) / 2.0**64 + 0.5)
        .join(F.broadcast(stratum_sizes), "stratum")
        .where(F.col("draw") * F.col("size") <= 2 * max_rows + 100)
        .groupBy("doc_id", "draw")
        .agg(F.max("label").alias("label"), F.max("stratum").alias("stratum"))
    )
    if per_label:
        sampled = top_n_per_key(candidates, max_rows, "stratum", "draw", "doc_id")
    else:
        sampled = candidates.orderBy("draw", "doc_id").limit(max_rows)
    return (
        texts.join(F.broadcast(sampled.select("doc_id", "label")), "doc_id")
        .repartition(texts.sparkSession.sparkContext.defaultParallelism, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def select_binary_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Select (doc_id, label) from the rows labelled 0 or 1."""
    projected = labels.select(
        column(id_column).cast("long"), column(label_column).cast("int")
    ).toDF("doc_id", "label")
    return projected.where("label IN (0, 1)")
