"""Tests for CSV, numeric and JSON text handling. All malformed inputs are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from loanlens.errors import MissingInputError, SchemaError
from loanlens.functions import cells, json_text
from loanlens.functions.cells import MISSING_TOKENS
from loanlens.operators.landed_csv import parse_csv_records
from loanlens.plans.requests import parse_bodies
from loanlens.sources.csv_tables import read_csv, write_csv
from loanlens.sources.landing import LANDING_SCHEMA, read_landed_files
from loanlens.sources.raw_folder import RawFolder
from tests.brute_force import (
    INVALID,
    parse_csv_rows,
    parse_numeric_field,
    parse_request_records,
    parse_cell,
)
from tests.compare import collect_rows, sorted_tuples
from tests.folders import EDGE_CASE_FILES, EDGE_CASE_TEXTS


def generate_random_sequences(tokens, count: int, max_tokens: int) -> list:
    rng = random.Random(7)
    return [
        tokens[0][:0].join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]


def test_csv_parsing_matches_reference_parser_on_random_bytes(frame):
    csv_tokens = [
        b"a",
        b",",
        b'"',
        b'"',
        b"\n",
        b"\r\n",
        b"\r",
        b" ",
        b"\\",
        b"\xef\xbb\xbf",
    ]
    invalid_utf8 = [
        b"\xc3",
        b"\xa9",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f",
        b"\xff",
    ]
    contents = generate_random_sequences(
        [*csv_tokens, *invalid_utf8, b"\x00", b"\xc2\x85", b"\xe2\x80\xa8"], 4000, 14
    )
    records_df = parse_csv_records(
        frame([(str(n), content) for n, content in enumerate(contents)], LANDING_SCHEMA)
    )
    actual = [[] for _ in contents]
    for row in collect_rows(
        records_df.where("header IS NOT NULL").orderBy("record_no")
    ):
        actual[int(row["file_name"])].append(row["fields"])
    assert [
        content
        for content, lines in zip(contents, actual)
        if lines != parse_csv_rows(content)
    ] == []


@pytest.mark.parametrize("data_type", ["double", "bigint", "int", "boolean"])
def test_cell_casting_matches_reference_parser(frame, data_type):
    tokens = [
        "0",
        "1",
        "5",
        ".",
        "e",
        "E",
        "-",
        "+",
        " ",
        "\n",
        "d",
        "2147483647",
        "9223372036854775807",
    ]
    texts = [
        text
        for text in generate_random_sequences(tokens, 5000, 5)
        if len(text.lower().partition("e")[2]) < 12
    ]
    texts += [
        "TRUE",
        "False",
        " true",
        "t",
        "NaN",
        "Infinity",
        "-9223372036854775808.00",
        "0." + "0" * 60 + "7e61",
    ]
    rows = collect_rows(
        frame([(text,) for text in texts], "cell string").selectExpr(
            "*", cells.to_type("cell", data_type)
        )
    )
    for text, value in map(dict.values, rows):
        expected = parse_cell(text, data_type)
        assert value == (None if expected is INVALID else expected), text


def test_body_parsing_matches_strict_json_parser_on_corrupted_input(frame):
    rng = random.Random(3)
    valid_body = json.dumps(
        {
            "note": 'a"\\',
            "records": [{"a": -1.5e3, "b": "7", "a ": True}, {"c": [{}], "b": None}],
        }
    )

    def corrupt_body(body: str) -> str:
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(["", *"\"\\{}[],: \na0.e-~'"])
                + body[pos + rng.randint(0, 1) :]
            )
        return body

    bodies = [corrupt_body(valid_body) for _ in range(6000)]
    to_doubles_expr = f"transform_values(fields, (name, token) -> {json_text.token_to_double('token')})"
    parsed_df = parse_bodies(frame(enumerate(bodies), "n int, body string"))
    for n, actual in parsed_df.selectExpr(
        "n", f"transform(records, fields -> {to_doubles_expr})"
    ).collect():
        records = parse_request_records(bodies[n])
        expected = records and [
            {
                name: (
                    None
                    if parse_numeric_field(value) is INVALID
                    else parse_numeric_field(value)
                )
                for name, value in record.items()
            }
            for record in records
        ]
        assert actual == expected, bodies[n]


def test_write_csv_produces_valid_csv_and_round_trips(spark, frame, tmp_path):
    texts = EDGE_CASE_TEXTS + generate_random_sequences(
        ["a", ",", '"', "\n", "\r", " ", "\\", "#", "é", "\x00", "\t"], 3000, 6
    )
    rows = [(text, n, text) for n, text in enumerate(texts)]
    write_csv(
        frame(rows, "first string, n int, last string").repartition(3),
        str(tmp_path / "export"),
    )

    parsed_parts = [
        parse_csv_rows(path.read_bytes())
        for path in (tmp_path / "export").glob("part-*")
    ]
    assert [lines[0] for lines in parsed_parts] == [["first", "n", "last"]] * 3
    assert sorted(
        (a, int(n), b) for lines in parsed_parts for a, n, b in lines[1:]
    ) == sorted(rows)

    reloaded_df = read_csv(
        spark,
        str(tmp_path / "export"),
        {"first": "string", "n": "int", "last": "string"},
    )
    expected = [
        (None, n, None) if text in MISSING_TOKENS else (text, n, text)
        for text, n, _ in rows
    ]
    assert [tuple(row) for row in reloaded_df.orderBy("n").collect()] == expected


def test_write_csv_preserves_numeric_precision(spark, frame, tmp_path):
    rows = [
        (-(2**63), 0.1 + 0.2),
        (0, 5e-324),
        (1, math.inf),
        (2**63 - 1, -1.7976931348623157e308),
    ]
    write_csv(
        frame([*rows, (None, math.nan)], "id bigint, amount double"),
        str(tmp_path / "export"),
    )
    reloaded_df = read_csv(
        spark, str(tmp_path / "export"), {"id": "bigint", "amount": "double"}
    )
    assert sorted_tuples(reloaded_df) == [(None, None), *rows]


def test_undeclared_column_types_are_inferred_from_all_values(spark, tmp_path):
    path = tmp_path / "t.csv"
    lines = [
        b"\xef\xbb\xbfID,gap,blank,flag,day,Note",
        b'1,NA,,True,2025-01-02,"x ""q"", y"',
        b"2,3,,false,,caf\xe9",
    ]
    path.write_bytes(b"\r\n".join(lines))
    df = read_csv(spark, str(path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert sorted_tuples(df.select("id", "gap", "note")) == [
        (1, None, 'x "q", y'),
        (2, 3.0, "caf�"),
    ]


@pytest.mark.parametrize("ending", ["", "\nmore"])
@pytest.mark.parametrize(
    ("encoding", "sign"), [("ISO-8859-1", "\x80"), ("latin1", "\x80"), ("cp1252", "€")]
)
def test_encoding_is_configurable(spark, tmp_path, encoding, sign, ending):
    (tmp_path / "notes.csv").write_bytes(
        b'NOTE\x80\n"caf\xe9 \x80' + ending.encode() + b'"\n'
    )
    notes_df = RawFolder(spark, str(tmp_path), encoding=encoding).read("notes")
    assert collect_rows(notes_df) == [{f"note{sign}": f"café {sign}{ending}"}]


@pytest.mark.parametrize("note", ["plain", '"two\r\nlines, ""quoted""\n"'])
@pytest.mark.parametrize(("header_end", "record_end"), [("\n", "\r\n"), ("\r\n", "\n")])
def test_large_file_is_partitioned_regardless_of_line_endings(
    spark, tmp_path, settings, header_end, record_end, note
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    records = "".join(f"{n},{note},1{record_end}" for n in range(2000))
    (tmp_path / "bureau_balance.csv").write_bytes(
        f"SK_ID_BUREAU,NOTE,STATUS{header_end}{records}".encode()
    )
    df = (
        RawFolder(spark, str(tmp_path))
        .read("bureau_balance")
        .where("sk_id_bureau >= 0")
    )
    rows = df.selectExpr("*", "spark_partition_id()").collect()
    [[expected_note]] = parse_csv_rows(note.encode())
    assert sorted(row[:3] for row in rows) == [
        (n, expected_note, "1") for n in range(2000)
    ]
    assert max(Counter(row[3] for row in rows).values()) < 1000


def test_read_csv_matches_reference_parser_across_partition_boundaries(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    body = b"".join(
        generate_random_sequences(
            [b"a", b",", b'"', b'"', b"\n", b"\r\n", b"\r", b" ", b"\xc3", b"\xa9"],
            1500,
            14,
        )
    )
    content = b'\n\r\nA,B,C\n1,"' + b"long\n" * 300 + b'"\n' + body + b"end"
    (tmp_path / "t.csv").write_bytes(content)
    expected = [
        tuple(cell or None for cell in [*line, "", ""][:3])
        for line in parse_csv_rows(content)[1:]
    ]
    actual_df = read_csv(spark, str(tmp_path / "t.csv"), dict.fromkeys("abc", "string"))
    assert Counter(actual_df.collect()) == Counter(expected)


@pytest.mark.parametrize("quoted_line_breaks", [True, False])
def test_raw_csv_tables_are_read_by_column_name(spark, tmp_path, quoted_line_breaks):
    (tmp_path / "Bureau_Balance.csv").write_text(
        "STATUS,EXTRA,MONTHS_BALANCE,SK_ID_BUREAU\n1,x,NULL,7.0\n\n0,y,-2\n"
    )
    raw_folder = RawFolder(spark, str(tmp_path), quoted_line_breaks=quoted_line_breaks)
    df = raw_folder.read("bureau_balance", ["sk_id_bureau", "months_balance", "status"])
    assert sorted_tuples(df) == [(None, -2.0, "0"), (7, None, "1")]
    with pytest.raises(SchemaError, match="sk_id_curr"):
        raw_folder.read("bureau_balance", ["sk_id_curr"])
    with pytest.raises(MissingInputError, match="bureau.csv"):
        raw_folder.read("bureau")


@pytest.mark.parametrize(
    ("cell", "data_type"),
    [
        ("unknown", "double"),
        ("1d", "double"),
        ("5f", "double"),
        ("y", "boolean"),
        ("1.5", "int"),
    ],
)
def test_read_csv_raises_on_type_mismatch(spark, tmp_path, cell, data_type):
    (tmp_path / "t.csv").write_text(f"VALUE\nNA\n{cell}\n")
    with pytest.raises(PySparkException, match=f"holds: {cell}"):
        read_csv(spark, str(tmp_path / "t.csv"), {"value": data_type}).collect()


def test_read_csv_raises_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()
    (tmp_path / "one.csv").write_text('a,b\n1,"two\nlines"\n')
    with pytest.raises(SchemaError, match="different headers"):
        read_csv(spark, str(tmp_path))


def test_read_landed_files_returns_all_files_with_original_names(spark, tmp_path):
    files = EDGE_CASE_FILES | {
        "empty one+50%.csv": b"",
        "_late_1.csv": b"a\n1\n",
        "_empty.csv": b"",
        ".dot.csv": b"b",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert sorted_tuples(read_landed_files(spark, str(tmp_path))) == sorted(
        files.items()
    )
