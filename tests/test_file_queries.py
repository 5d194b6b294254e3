"""Test queries over landed files against a character-by-character reference CSV parser."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanlens.errors import MissingInputError
from loanlens.queries import files, streams
from loanlens.queries.features_sql import INSTALLMENT_FEATURES, clean
from loanlens.tables import COLUMNS
from tests.brute_force import (
    INVALID,
    ReferenceModel,
    parse_csv_table,
    read_landed_csvs,
    parse_cell,
)
from tests.compare import assert_rows_equal, enriched_rows, run_sql

PAYMENT_COLUMNS = COLUMNS["installments_payments"]


def parse_typed_records(data_dir, prefix, column_types):
    for name, content in read_landed_csvs(data_dir, prefix).items():
        header, records = parse_csv_table(content)
        for record_no, record in enumerate(records, 1):
            values = {
                column: parse_cell(record.get(column), dtype)
                for column, dtype in column_types.items()
            }
            yield header, {"file_name": name, "record_no": record_no, **values}


def new_payments(data_dir):
    records = parse_typed_records(data_dir, "installments_payments_", PAYMENT_COLUMNS)
    return [
        record
        for header, record in records
        if set(PAYMENT_COLUMNS) <= set(header) and INVALID not in record.values()
    ]


def recompute_payment_features(data_dir):
    existing = pq.read_table(Path(data_dir) / "installments_payments.parquet")
    payments = pa.concat_tables(
        [existing, pa.Table.from_pylist(new_payments(data_dir), existing.schema)]
    )
    return run_sql(data_dir, INSTALLMENT_FEATURES, installments_payments=payments)


def test_raw_file_profile(spark, data_dir):
    def profile_file(name, content):
        header, records = parse_csv_table(content)
        missing_count = sum(
            cell is None for record in records for cell in record.values()
        )
        return {
            "file_name": name,
            "rows_profiled": len(records),
            "column_count": len(header),
            "missing_cells": missing_count,
            "missing_ratio": missing_count / (len(records) * len(header) or 1),
            "file_size_mb": len(content) / 2**20,
        }

    if expected := [profile_file(*file) for file in read_landed_csvs(data_dir).items()]:
        assert_rows_equal(
            files.raw_file_profile(spark, data_dir), expected, "file_name"
        )
    else:
        with pytest.raises(MissingInputError):
            files.raw_file_profile(spark, data_dir)


def test_csv_type_inference(spark, data_dir):
    def infer_type(cells):
        def all_parse_as(dtype):
            return all(parse_cell(cell, dtype) is not INVALID for cell in cells)

        if not cells:
            return "string"
        if (
            None not in cells
            and all_parse_as("bigint")
            and not re.search("[.eE]", "".join(cells))
        ):
            return "bigint"
        if all_parse_as("double"):
            return "double"
        return "boolean" if None not in cells and all_parse_as("boolean") else "string"

    expected = []
    for name, content in read_landed_csvs(data_dir).items():
        header, records = parse_csv_table(content)
        for column_no, column in enumerate(header, 1):
            cells = [record[column] for record in records]
            dtype = infer_type(cells)
            column_key = {
                "file_name": name,
                "column_no": column_no,
                "column_name": column,
            }
            column_profile = {
                "inferred_type": dtype,
                "is_numeric": dtype != "string",
                "missing_cells": cells.count(None),
            }
            expected.append(column_key | column_profile)
    assert_rows_equal(
        files.csv_type_inference(spark, data_dir), expected, "file_name column_no"
    )


def test_ingest_installment_files(spark, data_dir):
    assert_rows_equal(
        files.ingest_installment_files(spark, data_dir),
        new_payments(data_dir),
        "file_name record_no",
    )


def test_read_dictionary_encodings(spark, data_dir):
    expected = [
        {"file_name": name, "record_no": record_no}
        | {
            column: latin1.get(column)
            for column in ("source_name", "column_name", "description")
        }
        | {
            "description_utf8": utf8.get("description"),
            "damaged": "�" in (utf8.get("description") or ""),
        }
        for name, content in read_landed_csvs(data_dir, "columns_description_").items()
        for record_no, (latin1, utf8) in enumerate(
            zip(parse_csv_table(content, "latin-1")[1], parse_csv_table(content)[1]), 1
        )
    ]
    assert_rows_equal(
        files.read_dictionary_encodings(spark, data_dir),
        expected,
        "file_name record_no",
    )


def test_feature_dictionary(spark, data_dir):
    latest_descriptions = {
        (record.get("source_name"), record.get("column_name")): (
            record["description"],
            name,
        )
        for name, content in sorted(
            read_landed_csvs(data_dir, "columns_description_").items()
        )
        for record in parse_csv_table(content, "latin-1")[1]
        if record.get("description") and record.get("column_name")
    }
    pattern = "(bureau_balance|bureau|previous|pos_cash|installments|credit_card)_(?:record|(.*))_([a-z]+)"
    columns = (
        "feature",
        "feature_no",
        "source_name",
        "measure",
        "statistic",
        "description",
        "source_file",
    )
    expected = []
    for feature_no, feature in enumerate(
        list(ReferenceModel.stored(data_dir, "baseline").inputs)[25:], 1
    ):
        parts = re.fullmatch(pattern, feature).groups()
        expected.append(
            dict(
                zip(
                    columns,
                    (
                        feature,
                        feature_no,
                        *parts,
                        *latest_descriptions.get(parts[:2], (None, None)),
                    ),
                )
            )
        )
    assert_rows_equal(files.feature_dictionary(spark, data_dir), expected, "feature")


def test_refresh_installment_features(spark, data_dir):
    changed_ids = {payment["sk_id_curr"] for payment in new_payments(data_dir)}
    expected = [
        row | {"refreshed": row["sk_id_curr"] in changed_ids}
        for row in recompute_payment_features(data_dir)
    ]
    assert_rows_equal(
        files.refresh_installment_features(spark, data_dir), expected, "sk_id_curr"
    )


def test_rescore_changed_applicants(spark, data_dir):
    model = ReferenceModel.stored(data_dir, "baseline")
    new_payment_counts = Counter(
        payment["sk_id_curr"] for payment in new_payments(data_dir)
    )
    refreshed_features = {
        row["sk_id_curr"]: row for row in recompute_payment_features(data_dir)
    }
    expected = [
        {
            "sk_id_curr": row["sk_id_curr"],
            "new_payments": new_payment_counts[row["sk_id_curr"]],
            "old_probability": model.probability(row),
            "probability": model.probability(
                row | refreshed_features.get(row["sk_id_curr"], {})
            ),
        }
        for row in enriched_rows(data_dir, "dataset = 'test'")
    ]
    assert_rows_equal(
        files.rescore_changed_applicants(spark, data_dir), expected, "sk_id_curr"
    )


def test_stream_file_quality(spark, data_dir):
    cells_by_column = defaultdict(list)
    for name, content in read_landed_csvs(data_dir).items():
        header, records = parse_csv_table(content)
        for column in header:
            cells_by_column[
                re.sub(r"_\d+$", "", name.removesuffix(".csv")), column
            ].append([row[column] for row in records])
    expected = []
    for (file_kind, column), cells_per_file in cells_by_column.items():
        records, missing_count = sum(map(len, cells_per_file)), sum(
            cells.count(None) for cells in cells_per_file
        )
        counts = {
            "file_count": len(cells_per_file),
            "record_count": records,
            "missing_count": missing_count,
        }
        missing_percent = 100 * missing_count / records if records else None
        expected.append(
            {
                "file_kind": file_kind,
                "column_name": column,
                **counts,
                "missing_percent": missing_percent,
            }
        )
    assert_rows_equal(
        streams.stream_file_quality(spark, data_dir), expected, "file_kind column_name"
    )
