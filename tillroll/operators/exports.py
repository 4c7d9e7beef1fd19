"""Validate CSV exports and map their fields to columns by header name.

The input is a table of file lines (file_name, line_no, line_text) with one record per line. Each
file's header is joined to its lines, so a large file is parsed in parallel across its partitions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    min_by,
    regexp_replace,
    size,
    transform,
    when,
)

from tillroll.functions.parsing import text_or_null
from tillroll.functions.records import split_fields, unquote, strip_carriage_return
from tillroll.schema import EXPORT_HEADERS, LINE_COLUMNS
from tillroll.workspace import Store, materialise

GOOD = "good"
EMPTY = "empty"
MALFORMED = "malformed"


class ParsedExports(NamedTuple):
    """The result of parsing a set of export files."""

    transactions: DataFrame
    malformed_records: DataFrame
    rejected_files: DataFrame


def file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with the required columns' positions and whether each appears exactly once."""
    header = strip_carriage_return(
        regexp_replace(min_by("line_text", "line_no"), "^\ufeff", "")
    )
    header_cols = col("names")
    required_cols = lit(list(EXPORT_HEADERS.values()))
    missing_cols = array_sort(array_except(required_cols, header_cols))
    match_count = size(
        F.filter(header_cols, lambda name: array_contains(required_cols, name))
    )
    return (
        lines.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            (count("*") - 1).alias("data_lines"),
            coalesce(transform(split_fields(header), unquote), array()).alias("names"),
        )
        .select(
            "file_name",
            ((size(missing_cols) == 0) & (match_count == len(EXPORT_HEADERS))).alias(
                "accepted"
            ),
            missing_cols.alias("missing_columns"),
            "data_lines",
            "header_no",
            size(header_cols).alias("width"),
            transform(
                required_cols,
                lambda name: array_position(header_cols, name).cast("int") - 1,
            ).alias("places"),
        )
    )


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split the data lines of each accepted file into fields and assign each line a status."""
    text = col("line_text")
    status = (
        when(text == "", EMPTY)
        .when(array_size("fields") <= col("width"), GOOD)
        .otherwise(MALFORMED)
    )
    return (
        lines.join(headers.filter("accepted"), "file_name")
        .filter("line_no > header_no")
        # Single-row generators block predicate pushdown, so status filters don't repeat the parsing.
        .withColumn("line_text", explode(array(strip_carriage_return(text))))
        .withColumn("fields", explode_outer(array(split_fields(text))))
        .withColumn("status", status)
    )


def parse_exports(lines: DataFrame, store: Store = materialise) -> ParsedExports:
    """Parse file lines into raw invoice lines, malformed records and rejected files.

    Values remain untrimmed strings with leading zeros intact. Missing-value markers and absent
    trailing fields become null.
    """
    headers = store(file_headers(lines), "file_headers")
    records = _parse_records(lines, headers)
    field_exprs = {
        name: expr(f"get(fields, places[{index}])")
        for index, name in enumerate(LINE_COLUMNS)
    }
    transactions = (
        records.filter(col("status") == GOOD)
        .select(
            "file_name",
            *(unquote(field).alias(name) for name, field in field_exprs.items()),
        )
        .select("file_name", *(text_or_null(name).alias(name) for name in LINE_COLUMNS))
    )
    return ParsedExports(
        transactions,
        records.filter(col("status") == MALFORMED).select(
            "file_name", "line_no", "line_text"
        ),
        headers.filter("NOT accepted").select(
            "file_name", "missing_columns", "data_lines"
        ),
    )


def validate_exports(lines: DataFrame) -> DataFrame:
    """Return one validation summary per file, with line counts by status. These are null for rejected files."""
    headers = materialise(file_headers(lines), "file_headers")
    status = col("status")
    conditions = {
        "empty_lines": status == EMPTY,
        "malformed_records": status == MALFORMED,
        "good_records": status == GOOD,
        "short_records": (status == GOOD) & (array_size("fields") < col("width")),
    }
    counts = _parse_records(lines, headers).groupBy("file_name")
    counts = counts.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )

    def get_count_if_accepted(col_name: str) -> Column:
        return when(col("accepted"), coalesce(col_name, lit(0))).alias(col_name)

    return headers.join(counts, "file_name", "left").select(
        "file_name",
        "accepted",
        "missing_columns",
        "data_lines",
        *map(get_count_if_accepted, conditions),
    )
