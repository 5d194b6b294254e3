"""Splittable reader for CSV files with line breaks inside quoted fields.

Spark's ``multiLine`` mode reads each file in a single task, because a split cannot tell whether it starts inside
quotes. However, each line, and therefore each split, defines a transition of that quote state. Composing the
transitions, first within splits and then across them, determines whether each line starts a new record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.errors import SchemaError
from loanlens.functions import csv_text, sql
from loanlens.sources.scratch import materialize


def has_single_line_records(spark: SparkSession, path: str) -> bool:
    """Return whether every line is one record with well-formed quoting, so Spark's CSV source can read by line."""
    return (
        _read_lines(spark, path)
        .where(f"NOT {csv_text.is_plain_line('value')}")
        .isEmpty()
    )


def read_cells(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into one string column per header field."""
    names_expr = csv_text.fields("lower(text)")
    cells_expr = csv_text.fields("text")
    # Header rows get null cells so that casts never see header text, even if Spark reorders a later filter.
    parse_exprs = (
        f"if(is_header, {names_expr}, NULL) AS names",
        f"if(is_header, NULL, {cells_expr}) AS cells",
    )
    records = materialize(_records(spark, path, encoding).selectExpr(*parse_exprs))
    header, *other_headers = (
        records.where("names IS NOT NULL").select("names").distinct().take(2)
    )
    if other_headers:
        raise SchemaError(f"The files of {path} have different headers")
    columns = {
        name or f"_c{index}": f"get(cells, {index})"
        for index, name in enumerate(header.names)
    }
    return records.where("names IS NULL").selectExpr(*sql.alias_expressions(columns))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n")


def _records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Return ``(is_header, text)`` for each non-empty record, with its line ending stripped."""
    lines = _read_lines(spark, path).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
        f"{csv_text.decode('binary(value)', encoding)} AS text",
    )
    split_window = "PARTITION BY file, split ORDER BY line_no"
    transitions = {
        "from_outside": csv_text.has_unclosed_quote("text"),
        "from_inside": csv_text.has_unclosed_quote("""concat('"', text)"""),
    }
    lines = materialize(
        _accumulate_quote_state(
            lines.selectExpr("*", *sql.alias_expressions(transitions)), split_window
        )
    )
    first_non_empty = F.expr(
        "min(struct(split, line_no)) FILTER (WHERE text NOT IN ('', '\\r')) AS first_filled"
    )
    split_transitions = (F.max_by(name, "line_no").alias(name) for name in transitions)
    splits = lines.groupBy("file", "split").agg(first_non_empty, *split_transitions)
    file_window = "PARTITION BY file ORDER BY split"
    starts_in_quotes = f"lag(from_outside, 1, false) OVER ({file_window}) AS inside"
    header_position = "min(first_filled) OVER (PARTITION BY file) AS header"
    start_states = _accumulate_quote_state(splits, file_window).selectExpr(
        "file", "split", starts_in_quotes, header_position
    )
    # ``start_states`` is small enough to broadcast: one row per split, as many as the scan has tasks.
    annotated_lines = (
        lines.join(F.broadcast(start_states), ["file", "split"])
        .selectExpr(
            "*",
            "struct(split, line_no) AS place",
            "if(inside, from_inside, from_outside) AS open",
        )
        .selectExpr(
            "*",
            f"coalesce(lag(open) OVER ({split_window}), inside) AS continued",
            "place = header AS is_header",
        )
    )
    fragments = _merge_continuation_lines(annotated_lines, ["file", "split"], "line_no")
    cross_split_records = _merge_continuation_lines(
        fragments.where("continued OR open"), ["file"], "place"
    )
    records = fragments.where("NOT (continued OR open)").union(cross_split_records)
    strip_cr_expr = (
        "if(NOT open AND endswith(text, '\\r'), left(text, length(text) - 1), text)"
    )
    return records.selectExpr("is_header", f"{strip_cr_expr} AS text").where(
        "text != ''"
    )


def _accumulate_quote_state(df: DataFrame, window_spec: str) -> DataFrame:
    """Replace each row's quote-state transition with the cumulative transition up to and including that row.

    A transition records whether the text ends inside quotes when it starts outside (``from_outside``) or inside
    (``from_inside``) them. It preserves the state, toggles it, or resets it to a constant, so the result depends
    only on the last reset and the parity of the toggles since.
    """
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    reset_expr = "if(from_outside = from_inside, from_outside != flipped, NULL)"
    return (
        df.selectExpr(
            "*",
            f"count_if(from_outside AND NOT from_inside) {running_window} % 2 = 1 AS flipped",
        )
        .selectExpr("*", f"last({reset_expr}, true) {running_window} AS anchor")
        .selectExpr(
            "* EXCEPT (from_outside, from_inside, flipped, anchor)",
            "coalesce(anchor, false) != flipped AS from_outside",
            "coalesce(anchor, true) != flipped AS from_inside",
        )
    )


def _merge_continuation_lines(
    fragments: DataFrame, partition_by: list[str], order_by: str
) -> DataFrame:
    """Append each ``continued`` record fragment to the preceding fragment."""
    record_no = f"count_if(NOT continued) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}) AS record_no"
    merged = (
        fragments.selectExpr("*", record_no)
        .groupBy(*partition_by, "record_no")
        .agg(
            F.expr("min(place) AS place"),
            F.expr(
                "array_join(sort_array(collect_list(struct(place, text))).text, '\\n') AS text"
            ),
            F.expr("bool_and(continued) AS continued"),
            F.expr("bool_and(open) AS open"),
            F.expr("bool_or(is_header) AS is_header"),
        )
    )
    return merged.select("file", "place", "text", "continued", "open", "is_header")
