"""Parse logged request bodies, validate their records, align them to the model inputs and score them.

A body is valid if it is a JSON object whose ``records`` member is a non-empty array of objects. Field
names must match a model input exactly; other fields are ignored. A numeric input accepts a number, boolean or
numeric string, and a categorical input accepts a string. Null is treated as missing; anything else is a bad value.

All steps through scoring are row-wise, so the same transformations work for batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import json_text, sql
from loanlens.kernels.trees import CATEGORY, NUMERIC, ModelInput
from loanlens.models.ensemble import TreeEnsemble
from loanlens.models.scoring import score
from loanlens.operators.joins import force_sort_merge_join
from loanlens.operators.packing import as_packed_column, value_expressions
from loanlens.plans.history import HISTORY_FEATURES
from loanlens.tables import APPLICANT_ID

OK = "ok"
BAD_VALUE = "bad_value"
INVALID_REQUEST = "invalid_request"
RECORD_KEY = ("request_id", "record_no")

_APPLICANT_ID = json_text.token_to_long(f"fields[{sql.text(APPLICANT_ID)}]")
_INVALID_REASON = (
    "'the body is not a JSON object with a non-empty array of objects named records'"
)
_BAD_VALUE_REASON = "concat('record ', record_no, ' has a bad ', bad_field)"


def parse_bodies(requests_df: DataFrame) -> DataFrame:
    """Replace ``body`` with ``records``: an array of maps from field name to JSON token, or null for an invalid body."""
    records_expr = f"""if(size(objects) > 0 AND forall(objects, record -> record IS NOT NULL),
        transform(objects, record -> {json_text.to_member_map("record")}), NULL)"""
    return (
        requests_df.selectExpr(
            "* EXCEPT (body)", f"{json_text.parse_document('body')} AS document"
        )
        .selectExpr(
            "* EXCEPT (document)",
            f"{json_text.get_member_token('document', 'records')} AS token",
        )
        .selectExpr(
            "* EXCEPT (token)", f"{json_text.parse_object_array('token')} AS objects"
        )
        .selectExpr("* EXCEPT (objects)", f"{records_expr} AS records")
    )


def validate_records(requests_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Validate requests, returning one row per record and one row with a null ``record_no`` per invalid body.

    Columns: request_id, received_at, record_no, fields, the record-level ``status``, ``bad_field`` (the first
    in model input order) and ``reason``, and ``request_status``. One bad record fails the whole request.
    """
    validation_expr = f"transform(records, fields -> struct(fields, {_first_invalid_field_expr('fields', model)}))"
    element_type = "struct<fields map<string, string>, bad_field string>"
    request_status_expr = f"""CASE
        WHEN checked IS NULL THEN '{INVALID_REQUEST}'
        WHEN exists(checked, record -> record.bad_field IS NOT NULL) THEN '{BAD_VALUE}'
        ELSE '{OK}' END"""
    return (
        parse_bodies(
            requests_df.selectExpr(
                "*", f"nvl2(request_id, {_INVALID_REASON}, body) AS if_invalid"
            )
        )
        .selectExpr(
            "request_id",
            "received_at",
            "if_invalid",
            f"CAST({validation_expr} AS array<{element_type}>) AS checked",
        )
        .selectExpr("*", f"{request_status_expr} AS request_status")
        .selectExpr(
            "* EXCEPT (checked)", "posexplode_outer(checked) AS (place, record)"
        )
        .selectExpr(
            "request_id",
            "received_at",
            "request_status",
            "if_invalid",
            "place + 1 AS record_no",
            "record.*",
        )
        .selectExpr(
            "* EXCEPT (if_invalid)",
            f"if(record_no IS NULL, '{INVALID_REQUEST}', nvl2(bad_field, '{BAD_VALUE}', '{OK}')) AS status",
            f"if(record_no IS NULL, if_invalid, {_BAD_VALUE_REASON}) AS reason",
        )
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the invalid bodies and bad records to quarantine."""
    return records_df.where(f"status != '{OK}'").select(*RECORD_KEY, "status", "reason")


def align_model_inputs(records_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Project valid records onto exactly the model's inputs as typed columns. Omitted fields are null."""
    valid_df = records_df.where(f"status = '{OK}'").select(
        *RECORD_KEY, *_extract_packed_inputs(model.inputs)
    )
    value_exprs = value_expressions(valid_df)
    return valid_df.selectExpr(
        *RECORD_KEY,
        *sql.alias_expressions({name: value_exprs[name] for name in model.features}),
    )


def score_validated_records(
    records_df: DataFrame, model: TreeEnsemble, history_df: DataFrame | None = None
) -> DataFrame:
    """Replace ``fields`` with the applicant ID and ``probability``, which is null for invalid records.

    If ``history_df`` is given, history features missing from a record are looked up by applicant ID,
    and ``has_history`` indicates whether a matching row was found.
    """
    passthrough_columns = [
        *(name for name in records_df.columns if name != "fields"),
        APPLICANT_ID,
    ]
    inputs_df, lookup_features = (
        records_df.selectExpr("*", f"{_APPLICANT_ID} AS {APPLICANT_ID}"),
        [],
    )
    if history_df is not None:
        lookup_features = [
            name for name in model.used_features if name in HISTORY_FEATURES
        ]
        lookup_df = history_df.selectExpr(
            f"{APPLICANT_ID} AS known_id",
            f"{sql.array(lookup_features, 'double')} AS stored",
        )
        coalesced_expr = f"zip_with({_numeric_inputs_expr(lookup_features)}, coalesce(stored, array()), (sent, old) -> nvl(sent, old))"
        # Many records have no applicant ID. Salt these null join keys with a per-record hash to avoid skew.
        join_condition = f"coalesce({APPLICANT_ID}, xxhash64(request_id, record_no)) = known_id AND {APPLICANT_ID} IS NOT NULL"
        inputs_df = inputs_df.join(
            force_sort_merge_join(lookup_df), F.expr(join_condition), "left"
        ).select(
            "*",
            F.expr("stored IS NOT NULL AS has_history"),
            as_packed_column(coalesced_expr, "history", lookup_features),
        )
        passthrough_columns.append("has_history")
    request_inputs = _extract_packed_inputs(
        [entry for entry in model.used_inputs if entry.feature not in lookup_features]
    )
    scored_df = score(
        inputs_df.select("*", *request_inputs), model, *passthrough_columns
    )
    return scored_df.selectExpr(
        *passthrough_columns, f"if(status = '{OK}', probability, NULL) AS probability"
    )


def get_record_results(scored_df: DataFrame) -> DataFrame:
    """Return (request_id, record_no, status, bad_field, probability) for each record in a valid body."""
    return scored_df.where("record_no IS NOT NULL").select(
        *RECORD_KEY, "status", "bad_field", "probability"
    )


def build_responses(scored_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Build one response per request: its probabilities in record order, or the first rejection reason.

    A request's records all came from a single row, so collecting them again cannot create an oversized group.
    """
    malformed_line_key = F.expr("if(request_id IS NULL, reason, NULL)")
    responses_df = scored_df.groupBy(
        "request_id", F.expr("request_status AS status"), malformed_line_key
    ).agg(
        F.expr(
            "sort_array(collect_list(struct(record_no, probability))).probability AS probabilities"
        ),
        F.expr(
            "min(struct(record_no, reason)) FILTER (WHERE reason IS NOT NULL) AS refusal"
        ),
    )
    return responses_df.selectExpr(
        "request_id",
        f"{sql.text(model.name)} AS model_name",
        "status",
        "refusal.reason",
        f"if(status = '{OK}', size(probabilities), 0) AS records_scored",
        f"{len(model.inputs)} AS expected_feature_count",
        f"if(status = '{OK}', probabilities, NULL) AS probabilities",
    )


def get_latest_scores(scored_df: DataFrame) -> DataFrame:
    """Return each applicant's latest valid record, by (received_at, request_id, record_no), and valid record count."""
    return (
        scored_df.where(f"status = '{OK}' AND {APPLICANT_ID} IS NOT NULL")
        .groupBy(APPLICANT_ID)
        .agg(
            F.expr(
                "max(struct(received_at, request_id, record_no, probability)) AS latest"
            ),
            F.expr("count(*) AS times_scored"),
        )
        .select(APPLICANT_ID, "latest.*", "times_scored")
    )


def summarize_by_hour(scored_df: DataFrame) -> DataFrame:
    """Aggregate request counts by status, records scored and mean probability per hour of arrival."""
    # Avoid ``date_trunc``: it converts through the session time zone, where DST can skip an hour.
    hour_expr = "CAST(to_date(received_at) AS timestamp_ntz) + make_dt_interval(0, hour(received_at))"
    is_first_record = "coalesce(record_no, 1) = 1"
    return scored_df.groupBy(F.expr(f"{hour_expr} AS hour_start")).agg(
        F.expr(f"count_if({is_first_record}) AS request_count"),
        F.expr(
            f"count_if({is_first_record} AND request_status = '{OK}') AS ok_requests"
        ),
        F.expr(
            f"count_if({is_first_record} AND request_status = '{INVALID_REQUEST}') AS invalid_requests"
        ),
        F.expr(
            f"count_if({is_first_record} AND request_status = '{BAD_VALUE}') AS bad_value_requests"
        ),
        F.expr(f"count_if(request_status = '{OK}') AS records_scored"),
        F.expr(
            f"avg(if(request_status = '{OK}', probability, NULL)) AS mean_probability"
        ),
    )


def compute_field_coverage(requests_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Count null, usable numeric and unusable values per field. Model inputs that were never sent have zero counts."""
    request_fields_df = (
        parse_bodies(requests_df)
        .selectExpr("explode_outer(records) AS fields")
        .selectExpr("explode(fields) AS (field_name, token)")
        .selectExpr(
            "field_name",
            f"CASE WHEN token IS NULL THEN 'null' WHEN {json_text.token_to_double('token')} IS NULL THEN 'unusable' "
            "ELSE 'usable' END AS seen_as",
        )
    )
    model_inputs_df = requests_df.sparkSession.sql(
        f"SELECT explode({sql.text_array(model.features)}), 'input'"
    )
    return (
        request_fields_df.union(model_inputs_df)
        .groupBy("field_name")
        .agg(
            F.expr("bool_or(seen_as = 'input') AS is_model_input"),
            F.expr("count_if(seen_as != 'input') AS record_count"),
            *(
                F.expr(f"count_if(seen_as = '{kind}') AS {kind}_count")
                for kind in ("null", "usable", "unusable")
            ),
        )
    )


def _first_invalid_field_expr(fields_column: str, model: TreeEnsemble) -> str:
    is_invalid = f"{json_text.token_to_double('token')} IS NULL"
    if categorical_features := [
        entry.feature for entry in model.inputs if entry.kind == CATEGORY
    ]:
        is_categorical = f"array_contains({sql.text_array(categorical_features)}, name)"
        is_invalid = f"if({is_categorical}, {json_text.token_to_string('token')} IS NULL, {is_invalid})"
    input_names_expr = sql.text_array(model.features)
    invalid_names_expr = f"map_keys(map_filter({fields_column}, (name, token) -> token IS NOT NULL AND {is_invalid}))"
    positions_expr = f"array_remove(transform({invalid_names_expr}, name -> int(array_position({input_names_expr}, name))), 0)"
    return f"try_element_at({input_names_expr}, array_min({positions_expr}))"


def _extract_packed_inputs(inputs: Sequence[ModelInput]) -> tuple[Column, Column]:
    """Extract a record's values for ``inputs`` as packed numeric and categorical columns."""
    numeric_features = [entry.feature for entry in inputs if entry.kind == NUMERIC]
    categorical_features = [entry.feature for entry in inputs if entry.kind == CATEGORY]
    categories_expr = f"transform({sql.text_array(categorical_features)}, name -> {json_text.token_to_string('fields[name]')})"
    return as_packed_column(
        _numeric_inputs_expr(numeric_features), "numbers", numeric_features
    ), as_packed_column(categories_expr, "categories", categorical_features)


def _numeric_inputs_expr(feature_names: Sequence[str]) -> str:
    tokens_expr = f"transform({sql.text_array(feature_names)}, name -> fields[name])"
    return f"transform({tokens_expr}, token -> if(token IS NULL, NULL, {json_text.token_to_double('token')}))"
