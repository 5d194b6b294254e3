"""Compare batch and streaming scoring request queries with a pure-Python JSON parser and tree traversal."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from functools import cache
from typing import NamedTuple

import pytest

from loanlens.queries import requests, streams
from tests.brute_force import (
    INVALID,
    ReferenceModel,
    parse_numeric_field,
    parse_request_records,
)
from tests.compare import assert_rows_equal, history_by_applicant
from tests.folders import read_rows


class Record(NamedTuple):
    key: dict
    fields: dict
    inputs: dict
    bad_field: str | None
    probability: float | None

    @property
    def applicant(self) -> int | None:
        raw_id = self.fields.get("sk_id_curr")
        return raw_id if type(raw_id) is int and -(2**63) <= raw_id < 2**63 else None


class Request(NamedTuple):
    row: dict
    records: list[Record]

    @property
    def status(self) -> str:
        if not self.records:
            return "invalid_request"
        return "bad_value" if any(record.bad_field for record in self.records) else "ok"


@cache
def logged(data_dir) -> list[Request]:
    model = ReferenceModel.stored(data_dir, "baseline")

    def validate_and_score(request_id, record_no, fields):
        inputs = {name: parse_numeric_field(fields.get(name)) for name in model.inputs}
        bad_field = next(
            (name for name, value in inputs.items() if value is INVALID), None
        )
        key = {"request_id": request_id, "record_no": record_no}
        return Record(
            key,
            fields,
            inputs,
            bad_field,
            None if bad_field else model.probability(inputs),
        )

    rows_by_request_id = {
        row["request_id"]: row for row in read_rows(data_dir, "scoring_requests")
    }
    return [
        Request(
            row,
            [
                validate_and_score(request_id, *entry)
                for entry in enumerate(parse_request_records(row["body"]) or [], 1)
            ],
        )
        for request_id, row in rows_by_request_id.items()
    ]


def get_logged_records(data_dir) -> list[Record]:
    return [record for request in logged(data_dir) for record in request.records]


def test_score_requests(spark, data_dir):
    expected = [
        {
            "request_id": request.row["request_id"],
            "status": request.status,
            "records_scored": len(request.records) if request.status == "ok" else 0,
            "expected_feature_count": 256,
            "probabilities": (
                [record.probability for record in request.records]
                if request.status == "ok"
                else None
            ),
        }
        for request in logged(data_dir)
    ]
    assert_rows_equal(requests.score_requests(spark, data_dir), expected, "request_id")


@pytest.mark.parametrize(
    "query", [requests.score_records, streams.stream_score_records]
)
def test_score_records(spark, data_dir, query):
    expected = [
        key
        | {
            "status": "bad_value" if bad_field else "ok",
            "bad_field": bad_field,
            "probability": probability,
        }
        for key, _, _, bad_field, probability in get_logged_records(data_dir)
    ]
    assert_rows_equal(query(spark, data_dir), expected, "request_id record_no")


def test_align_request_records(spark, data_dir):
    expected = [
        record.key
        | dict(list(record.inputs.items())[:25])
        | {"history": list(record.inputs.values())[25:]}
        for record in get_logged_records(data_dir)
        if not record.bad_field
    ]
    assert_rows_equal(
        requests.align_request_records(spark, data_dir),
        expected,
        "request_id record_no",
    )


def test_score_records_with_history(spark, data_dir):
    model = ReferenceModel.stored(data_dir, "baseline")
    history = history_by_applicant(data_dir)

    def score_with_history(record):
        non_null_inputs = {
            name: value for name, value in record.inputs.items() if value is not None
        }
        probability = model.probability(
            history.get(record.applicant, {}) | non_null_inputs
        )
        return {
            "sk_id_curr": record.applicant,
            "has_history": record.applicant in history,
            "probability": probability,
        }

    expected = [
        record.key | score_with_history(record)
        for record in get_logged_records(data_dir)
        if not record.bad_field
    ]
    assert_rows_equal(
        requests.score_records_with_history(spark, data_dir),
        expected,
        "request_id record_no",
    )


def test_request_field_coverage(spark, data_dir):
    inputs = ReferenceModel.stored(data_dir, "baseline").inputs
    values_by_field = defaultdict(list, {name: [] for name in inputs})
    for record in get_logged_records(data_dir):
        for name, value in record.fields.items():
            values_by_field[name].append(parse_numeric_field(value))
    expected = [
        {
            "field_name": name,
            "is_model_input": name in inputs,
            "record_count": len(values),
            "null_count": values.count(None),
            "usable_count": sum(isinstance(value, float) for value in values),
            "unusable_count": values.count(INVALID),
        }
        for name, values in values_by_field.items()
    ]
    assert_rows_equal(
        requests.request_field_coverage(spark, data_dir), expected, "field_name"
    )


def test_stream_latest_scores(spark, data_dir):
    scores_by_applicant = defaultdict(list)
    for request in logged(data_dir):
        for record in request.records:
            if record.applicant is not None and not record.bad_field:
                sort_fields = {"received_at": request.row["received_at"], **record.key}
                scores_by_applicant[record.applicant].append(
                    sort_fields | {"probability": record.probability}
                )
    expected = [
        {
            "sk_id_curr": applicant,
            **max(scores, key=lambda score: tuple(score.values())),
            "times_scored": len(scores),
        }
        for applicant, scores in scores_by_applicant.items()
    ]
    assert_rows_equal(
        streams.stream_latest_scores(spark, data_dir), expected, "sk_id_curr"
    )


def test_stream_request_summary(spark, data_dir, settings):
    # Some request timestamps fall in this time zone's spring daylight saving time gap.
    settings({"spark.sql.session.timeZone": "America/New_York"})
    requests_by_hour = defaultdict(list)
    for request in logged(data_dir):
        requests_by_hour[
            request.row["received_at"].replace(minute=0, second=0, microsecond=0)
        ].append(request)

    def summarize_hour(hour, hourly_requests):
        status_counts = Counter(request.status for request in hourly_requests)
        scores = [
            record.probability
            for request in hourly_requests
            if request.status == "ok"
            for record in request.records
        ]
        return {
            "hour_start": hour,
            "request_count": len(hourly_requests),
            "ok_requests": status_counts["ok"],
            "invalid_requests": status_counts["invalid_request"],
            "bad_value_requests": status_counts["bad_value"],
            "records_scored": len(scores),
            "mean_probability": statistics.fmean(scores) if scores else None,
        }

    expected = [
        summarize_hour(hour, hourly_requests)
        for hour, hourly_requests in requests_by_hour.items()
    ]
    assert_rows_equal(
        streams.stream_request_summary(spark, data_dir), expected, "hour_start"
    )
