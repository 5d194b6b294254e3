"""Builders for test datasets. All added rows, files and requests are synthetic edge cases."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanlens.tables import RAW_TABLES

TABLES = (*RAW_TABLES, "scoring_requests", "raw_files", "stored_models")
HUGE_ID = 2**62 + 1

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  padded ",
    "N/A",
    "__MISSING__",
    '"',
    '""',
    'a "b", c',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "ends in return\r",
    "\n",
    "#hash",
    "\ttab",
    "café",
    "café",
    "～",
    "\U0001f3e6",
    "long " * 3000,
]

EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    '"records"',
    '{"records":[{}]}',
    ' {\n"records" : [ { } , { } ] }\n',
    '{"records":[{}]} trailing',
    '{"records":[{}]}{}',
    '{"records":[{}]},{"end":0}',
    '{"records":[{}]}]',
    '{"records":[{}]',
    '{"records":[{"amt_credit":"1}]}',
    "{'records':[{}]}",
    '{"Records":[{}]}',
    '{"records":"[{}]"}',
    '{"records":[{},1]}',
    '{"records":[{},[]]}',
    '{"records":[{},"{}"]}',
    '{"records":[{},null]}',
    '{"records":[{},]}',
    '{"records":[{"amt_credit":NaN}]}',
    '{"records":[{"amt_credit":01}]}',
    '{"records":5,"records":[{"ext_source_2":0.1}]}',
    '{"records":[{"ext_source_2":0.1}],"records":5}',
    '{"rec\\u006frds":[{"ext_source_\\u0032":0.05," ext_source_3":"x","EXT_SOURCE_3":"x","":1}]}',
    '{"records":[{"ext_source_2":"bad","ext_source_2":0.9,"ext_source_3":0.1,"ext_source_3":null}]}',
    '{"records":[{"ext_source_3":"x","amt_credit":[]},{"amt_credit":1},{"flag_own_car":"true"}]}',
    '{"records":[{"ext_source_2":" 2.5e-1 ","ext_source_3":"+.5","amt_credit":"5.","flag_own_car":true}]}',
    '{"records":[{"amt_credit":""},{"amt_credit":"1d"},{"amt_credit":"NaN"},{"amt_credit":"Infinity"}]}',
    '{"records":[{"amt_credit":"1\\n"},{"amt_credit":"\\u0661"},{"amt_credit":"0x10"},{"amt_credit":{}}]}',
    '{"records":[{"note":{"a":1,"a":2,"amt_credit":"x"},"remark":"say \\"hi\\" \\\\","~":"~","$1":"$0"}]}',
    '{"records":[{"sk_id_curr":7000003},{"sk_id_curr":"7000003"},{"sk_id_curr":7000003.0},{"sk_id_curr":7e6}]}',
    f'{{"records":[{{"sk_id_curr":{HUGE_ID}}},{{"sk_id_curr":{2**63}}},{{"sk_id_curr":true}},{{"sk_id_curr":-4}}]}}',
    '{"records":[{"sk_id_curr":7000003,"installments_days_late_mean":40,"bureau_record_count":null}]}',
    '{"records":[{"amt_credit":1e400,"amt_income":123456789012345678901234567890,"car_age":-0}]}',
    '{"records":[{"remark":"' + 'ab\\"' * 20_000 + '","ext_source_2":0.2}]}',
]

_PAYMENT_HEADER = (
    b"sk_id_prev,sk_id_curr,num_instalment_version,num_instalment_number,"
    b"days_instalment,days_entry_payment,amt_instalment,amt_payment"
)
EDGE_CASE_FILES = {
    "application_900.csv": b"\xef\xbb\xbf\r\n\nbranch_name,sk_id_curr,cnt_children,flag_own_car,amt_credit\r\n"
    b'"two\r\nlines",1,2.0,TRUE, 5e3 \r\n\r\n"x ""q"", y",2,2.5,yes,1 200\r\ncaf\xe9,3,3000000000\r\n'
    b'mid"quote,"4",1e1,false,.5,surplus\r\n"NA",NA\r\n \r\nlone\rreturn,9223372036854775807.0\r\n'
    b'\xe2\x82,9223372036854775808\r\ntiny,1e-999999999\r\nzero,0e999999999\r\nx,1\r\n"unclosed,5\n6',
    "application_901.csv": b"sk_id_curr\n1\n1\n1.00000000000000000000000000000000000000001\n",
    "application_0.csv": b"sk_id_curr,contract_type\n1,older\n7000001,older",
    "application_902.csv": b"contract_type\ncash\n",
    "application_903.CSV": b"sk_id_curr\n77\n",
    "application_904.csv": b"\n\r\n",
    "application_905.csv": b"\xef\xbb\xbf",
    "installments_payments_900.csv": _PAYMENT_HEADER
    + f"\n1,{HUGE_ID},1,1,-9,-2,10,5\n1,7000001,1,2,-9,,0,NA\n,,,,,,,\n1,7000001.5\n1,7e6,x\n1,7000001".encode(),
    "installments_payments_901.csv": b"sk_id_prev,sk_id_curr\n1,7000001\n",
    "installments_payments_902.csv": _PAYMENT_HEADER,
    "installments_payments_903.csv": b"",
    "columns_description_900.csv": b'description,column_name\ncaf\xc3\xa9,a\n"caf\xe9, x",b\nNULL\n\xef\xbf\xbd,c\n',
    "odd name+100%_7.csv": b"whole,gap,flag,flag_gap,big,,NA\n 1 ,1,tRuE,true,9223372036854775808,x\n+2,,False,,1\n",
}


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def write_empty_copy(source_dir: str, output_dir: Path) -> str:
    """Write an empty copy of every table except ``stored_models``, which is copied in full."""
    for name in TABLES:
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        pq.write_table(
            table if name == "stored_models" else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_copy(source_dir: str, output_dir: Path) -> str:
    """Copy every table, adding edge-case rows, shuffling the rows and splitting them across several part files."""
    for name in TABLES:
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        rows = table.to_pylist()
        rows += _make_edge_case_rows(name, rows, table.schema)
        random.Random(1).shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows[part::3], table.schema), path)
    return str(output_dir)


def _make_edge_case_rows(
    table_name: str, rows: list[dict], schema: pa.Schema
) -> list[dict]:
    def fill_columns(data_type: pa.DataType, value: object) -> dict:
        return {field.name: value for field in schema if field.type == data_type}

    if table_name == "stored_models":
        return []
    if table_name == "raw_files":
        return [
            {"file_name": file_name, "content": content}
            for file_name, content in EDGE_CASE_FILES.items()
        ]
    if table_name == "scoring_requests":
        start = datetime(2025, 3, 9, 1, 59, 59, 999_999)
        requests = [
            {
                "request_id": HUGE_ID + n,
                "received_at": start + timedelta(minutes=20 * (n // 2)),
                "body": body,
            }
            for n, body in enumerate(EDGE_CASE_BODIES)
        ]
        return requests + requests[::3]
    if table_name == "sample_submission":
        return [{"sk_id_curr": HUGE_ID, "target": math.nan}, {"sk_id_curr": -99}]
    if table_name.startswith("application"):
        text_cases = [
            fill_columns(pa.string(), text)
            for text in EDGE_CASE_TEXTS[: None if table_name.endswith("test") else -3]
        ]
        numeric_cases = [
            {},
            fill_columns(pa.float64(), math.nan),
            fill_columns(pa.float64(), -0.0),
            fill_columns(pa.float64(), 1e-300),
        ]
        return [
            fields | {"sk_id_curr": HUGE_ID + n, "target": (0, 1, 0, 2, None)[n % 5]}
            for n, fields in enumerate(numeric_cases + text_cases)
        ]
    keys = fill_columns(pa.int64(), HUGE_ID)
    null_join_keys = keys | {
        "sk_id_bureau" if table_name == "bureau_balance" else "sk_id_curr": None
    }
    numeric_cases = [
        fill_columns(pa.float64(), value) for value in (None, math.nan, 0.0, -0.0, -2.5)
    ]
    hot_key_rows = [rows[0]] * (len(rows) // 2)
    return [
        key | fields for key in (keys, null_join_keys) for fields in numeric_cases
    ] + hot_key_rows
