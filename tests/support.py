"""Helpers for building small inputs and comparing results."""

import datetime
import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillroll.plans.statements import load_statement
from tillroll.schema import LINE_COLUMNS

TABLES = ("sales_raw", "invoice_feed", "export_records", "charge_codes")
RAW_FIELDS = [(name, pa.string()) for name in LINE_COLUMNS]
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

DEFAULT_LINE = {
    "invoice_no": "1",
    "stock_code": "A1",
    "description": "MUG",
    "quantity": "1",
    "invoice_date": "05/06/2024 09:07",
    "unit_price": "2.50",
    "customer_id": "10",
    "country": "France",
}


class Stopped(Exception):
    """Raised to simulate a crash."""


def stop(*_):
    raise Stopped


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return Spark's metrics for each executed stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_ids = [
        stage_id
        for stage_id in stage_ids
        if (stage := tracker.getStageInfo(stage_id)) and stage.numCompletedTasks
    ]
    assert executed_ids
    return [store.lastStageAttempt(stage_id) for stage_id in executed_ids]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def generate_raw_lines(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Generate distinct, valid raw lines: 10 per invoice and 1,000 per day, starting on 2024-01-01."""
    columns = {name: lit(text) for name, text in DEFAULT_LINE.items()} | {
        "invoice_no": expr("string(id div 10)"),
        "stock_code": expr("'P' || id % 500"),
        "customer_id": expr("string(id div 100)"),
        "invoice_date": expr(
            "date_format(DATE '2024-01-01' + int(id div 1000), 'dd/MM/yyyy') || ' 09:07'"
        ),
    }
    return spark.range(start, end, numPartitions=2).select(
        *(column.alias(name) for name, column in columns.items())
    )


def line(**cells) -> dict:
    """Return the default raw line with the given column values overridden."""
    overrides = {
        name: value if value is None or name not in LINE_COLUMNS else str(value)
        for name, value in cells.items()
    }
    return DEFAULT_LINE | overrides


def format_invoice_date(day_offset: float) -> str:
    """Return the invoice date string for ``day_offset`` days after 2024-01-01."""
    return (
        datetime.datetime(2024, 1, 1)
        + datetime.timedelta(minutes=round(day_offset * 1440))
    ).strftime("%d/%m/%Y %H:%M")


def create_raw_df(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(lines), pa.schema(RAW_FIELDS))
    )


def create_feed_table(lines: Iterable[Mapping]) -> pa.Table:
    """Build a feed table, using fixed defaults where delivery_id or received_at is missing."""
    defaults = {"delivery_id": 1, "received_at": datetime.datetime(2024, 7, 1)}
    schema = pa.schema(
        [("delivery_id", pa.int64()), ("received_at", pa.timestamp("us")), *RAW_FIELDS]
    )
    return pa.Table.from_pylist([defaults | dict(row) for row in lines], schema)


def write_tables(
    folder: Path,
    sales: Iterable[Mapping] = (),
    feed: Iterable[Mapping] = (),
    exports: Mapping[str, Sequence[str]] | None = None,
) -> str:
    """Write the source tables to ``folder`` as Parquet, with SHIP and FEE as the charge codes."""
    records = [
        {"file_name": name, "line_no": 7 + 3 * index, "line_text": text}
        for name, lines in (exports or {}).items()
        for index, text in enumerate(lines)
    ]
    record_schema = pa.schema(
        [
            ("file_name", pa.string()),
            ("line_no", pa.int64()),
            ("line_text", pa.string()),
        ]
    )
    tables = {
        "sales_raw": pa.Table.from_pylist(list(sales), pa.schema(RAW_FIELDS)),
        "invoice_feed": create_feed_table(feed),
        "export_records": pa.Table.from_pylist(records[::-1], record_schema),
        "charge_codes": pa.table(
            {
                "stock_code": ["SHIP", "FEE"],
                "charge_kind": ["shipping", "fee"],
                "wording": ["DELIVERY", None],
            }
        ),
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(folder: str, name: str) -> list[dict]:
    """Run the library's SQL statement ``name`` and return its rows."""
    return run_sql(folder, load_statement(name)).to_pylist()


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in order as tuples of the given columns (all columns by default)."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} != {expected_field}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
