"""Read the scoring request log from a Parquet table (a path ending in ``.parquet``) or from JSON Lines.

A truncated or otherwise malformed line becomes a request with a null ID and timestamp, whose body is an error
message quoting the line. Scoring rejects it like any other invalid body, with that message as the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.errors import MissingInputError
from loanlens.operators.partitioning import repartition_for_parallelism
from loanlens.sources import filesystem
from loanlens.sources.streams import stream_table

REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the request log, deduplicating requests that were delivered more than once."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"No scoring requests at {path}")
    request_log = spark.read.load(path, *_format_and_schema(path))
    return repartition_for_parallelism(
        _deduplicate_requests(request_log), "request_id", scan=request_log
    )


def stream_requests(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the deduplicated request log. Duplicates can arrive arbitrarily late, so no watermark expires the IDs."""
    file_format, schema = _format_and_schema(path)
    return _deduplicate_requests(
        stream_table(spark, path, schema, files_per_batch, file_format)
    )


def _format_and_schema(path: str) -> tuple[str, str]:
    return (
        ("parquet", REQUEST_SCHEMA)
        if str(path).rstrip("/").endswith(".parquet")
        else ("text", "line string")
    )


def _deduplicate_requests(request_log: DataFrame) -> DataFrame:
    if request_log.columns != ["line"]:
        return request_log.dropDuplicates(["request_id"])
    parse_expr = f"from_json(line, '{REQUEST_SCHEMA}, fault string', map('columnNameOfCorruptRecord', 'fault')) AS parsed"
    malformed_line_expr = "if(parsed.fault IS NULL AND parsed.request_id IS NOT NULL, NULL, make_valid_utf8(line)) AS unreadable"
    requests = (
        request_log.where("trim(line) != ''")
        .selectExpr("line", parse_expr)
        .selectExpr("parsed.*", malformed_line_expr)
    )
    normalized = requests.selectExpr(
        "nvl2(unreadable, NULL, request_id) AS request_id",
        "nvl2(unreadable, NULL, received_at) AS received_at",
        "coalesce('the log line is not a request: ' || unreadable, body) AS body",
        "unreadable",
    )
    return normalized.dropDuplicates(["request_id", "unreadable"]).drop("unreadable")
