"""Test the physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from loanlens.operators.joins import left_join_skewed
from loanlens.plans.applications import read_applications
from loanlens.plans.history import HISTORY_FEATURES, build_history_table, with_history
from loanlens.plans.requests import validate_records, score_validated_records
from loanlens.queries import evaluation, features, files, preparation, requests
from loanlens.queries.data_dir import load_serving_model
from loanlens.sources.loads import IncrementalLoadTable
from loanlens.sources.raw_folder import RawFolder
from loanlens.sources.requests import REQUEST_SCHEMA
from loanlens.streaming.features import maintain_bureau_status_features
from loanlens.streaming.job import StreamJob

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts them as they are computed."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_history_tables_shuffle_once_per_aggregation_level(spark, tiny_dir, plan_of):
    applications, history = read_applications(RawFolder(spark, tiny_dir), "train")
    # Six rollups, one loan-level aggregation feeding a rollup, and both sides of the join between those levels.
    assert plan_of(build_history_table(history)).count("Exchange") == 9
    assert plan_of(with_history(applications, history)).count("Exchange") == 10


def test_prunes_columns_not_needed_for_requested_features(spark, tiny_dir, plan_of):
    applications, history = read_applications(RawFolder(spark, tiny_dir), "train")
    plan = plan_of(
        with_history(
            applications.select("sk_id_curr"), history, ["pos_cash_sk_dpd_max"]
        )
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "sk_id_curr:bigint",
        "sk_id_curr:bigint,sk_dpd:double",
    ]


def test_preview_pushes_down_applicant_filter(spark, tiny_dir, plan_of):
    assert (
        plan_of(features.preview_applications(spark, tiny_dir)).count(
            "LessThanOrEqual(sk_id_curr"
        )
        == 8
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.feature_auc,
        evaluation.segment_auc,
        files.csv_type_inference,
        preparation.stratified_folds,
        requests.request_field_coverage,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


def test_csv_scan_parses_only_selected_column(spark, tmp_path, plan_of):
    (tmp_path / "POS_CASH_balance.csv").write_text(
        "SK_ID_CURR,MONTHS_BALANCE,SK_DPD,SK_DPD_DEF\n1,-1,3,0\n"
    )
    plan = plan_of(
        RawFolder(spark, str(tmp_path)).read("pos_cash_balance").select("sk_dpd")
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == ["SK_DPD:string"]


def test_records_with_null_join_key_are_spread_across_partitions(
    spark, frame, tiny_dir
):
    model = load_serving_model(spark, tiny_dir)
    records_df = validate_records(
        frame([(n, None, '{"records": [{}]}') for n in range(200)], REQUEST_SCHEMA),
        model,
    )
    history_df = spark.range(5).selectExpr(
        "id AS sk_id_curr", *(f"0D AS {name}" for name in HISTORY_FEATURES)
    )
    scored = (
        score_validated_records(records_df, model, history_df)
        .selectExpr("has_history", "spark_partition_id() AS task")
        .collect()
    )
    assert (
        not any(row.has_history for row in scored)
        and len({row.task for row in scored}) == 8
    )


def test_load_shuffles_content_only_for_duplicate_file_names(spark, tmp_path, plan_of):
    def run_load(name_expr: str) -> tuple[int, bool]:
        plans = []
        table = IncrementalLoadTable(
            spark,
            str(tmp_path / str(len(name_expr))),
            "file_name string, reason string",
        )
        landing_df = spark.range(
            0, 4, 1, spark.sparkContext.defaultParallelism
        ).selectExpr(name_expr, "X'00'")

        def parse(df: DataFrame) -> DataFrame:
            plans.append(plan_of(df))
            return df.selectExpr("file_name", "string(NULL) AS reason")

        table.load(landing_df.toDF("file_name", "content"), parse)
        return table.accepted().count(), "Exchange" in plans[0]

    assert (run_load("string(id)"), run_load("string(id % 2)")) == (
        (4, False),
        (2, True),
    )


def test_status_micro_batch_scans_bureau_table_twice(spark, tiny_dir, tmp_path):
    (tmp_path / "source").mkdir()
    shutil.copy(f"{tiny_dir}/bureau_balance.parquet", tmp_path / "source")
    bureau_df = RawFolder(spark, tiny_dir).read("bureau")
    instrumented_df, rows_read = with_row_counter(bureau_df)
    job = StreamJob(
        spark, *(str(tmp_path / name) for name in ("source", "output", "progress"))
    )
    maintain_bureau_status_features(job, instrumented_df).final_table()
    # One additional scan builds the initial table, before any status has arrived.
    assert rows_read.value == 3 * bureau_df.count()


def test_skewed_join_splits_hot_key(spark, settings, plan_of):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 5 = 0, id, 0) AS loan", "xxhash64(id) AS applicant"
    )
    lookup_df = spark.range(1000).selectExpr("id % 500 AS loan").groupBy("loan").count()
    joined_df = left_join_skewed(skewed_df, lookup_df, ["loan"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)
