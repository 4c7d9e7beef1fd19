"""Value-level tests for type casting and cleaning rules. The malformed values are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import line, create_raw_df, collect_tuples
from tillroll.functions.money import exact_total, rounded_mean, rounded_percent
from tillroll.functions.parsing import NULL_MARKERS
from tillroll.functions.times import days_between, minutes_between
from tillroll.operators import audit, cleaning
from tillroll.schema import LINE_COLUMNS

VALID_DATES = {
    "05/06/2024 09:07": datetime(2024, 6, 5, 9, 7),
    "5/6/2024 9:07": datetime(2024, 6, 5, 9, 7),
    "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
    "31/03/2024 01:30": datetime(2024, 3, 31, 1, 30),
    "31/3/2024 1:30": datetime(2024, 3, 31, 1, 30),
    "10/10/1582 00:00": datetime(1582, 10, 10),
    "1/1/0001 0:00": datetime(1, 1, 1),
    "31/12/9999 23:59": datetime(9999, 12, 31, 23, 59),
}
INVALID_DATES = [
    "31/04/2024 10:00",
    "31/4/2024 10:00",
    "29/02/2023 10:00",
    "06/13/2024 10:00",
    "00/01/2024 10:00",
    "05/06/2024 24:00",
    "5/6/2024 24:00",
    "05/06/2024 09:60",
    "05/06/2024 9:7",
    "05/06/24 09:07",
    "05/06/0000 09:07",
    "005/06/2024 09:07",
    "05/06/2024 09:07:00",
    "05/06/2024",
    "2024-06-05 09:07",
    "05/06/2024T09:07",
    " 05/06/2024 09:07",
    "05/06/2024 09:7 ",
    "05/06/2024  9:07",
    "05/06/2024 09:07\n",
    "\u06605/06/2024 09:07",
]
VALID_NUMBERS = {
    "2": 2,
    "2.50": 2.5,
    " 4 ": 4,
    "+2": 2,
    "-1.80E+01": -18,
    ".5": 0.5,
    "5.": 5,
    "1e-3": 0.001,
    "007": 7,
}
INVALID_NUMBERS = [
    "2,95",
    "6 pcs",
    "inf",
    "-Infinity",
    "NAN",
    "1d",
    "2f",
    "0x10",
    "1e999",
    "1e",
    "e1",
    ".",
    "-",
    "+-1",
    "1 2",
    "1.2.5",
    "1_000",
    "\t2",
    "2\n",
    "\u00a02",
    "\u0663",
    " ",
]


def parse_column_values(spark, column, values):
    raw_df = create_raw_df(
        spark, [line(**{column: value}) for value in values]
    ).withColumn("cell", col(column))
    return dict(collect_tuples(cleaning.cast_columns(raw_df), "cell", column))


def test_dates_are_parsed_strictly_as_day_first(spark):
    assert parse_column_values(
        spark, "invoice_date", [*VALID_DATES, *INVALID_DATES]
    ) == VALID_DATES | dict.fromkeys(INVALID_DATES)


def test_only_finite_decimal_numbers_are_parsed(spark):
    assert parse_column_values(
        spark, "quantity", [*VALID_NUMBERS, *INVALID_NUMBERS]
    ) == VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)


def test_null_markers_become_null_in_every_column(spark):
    raw_df = create_raw_df(
        spark, [dict.fromkeys(LINE_COLUMNS, marker) for marker in NULL_MARKERS]
    )
    assert set(collect_tuples(cleaning.cast_columns(raw_df))) == {(None,) * 8}


def test_null_markers_require_exact_match(spark):
    values = ["na", " NA", "NONE", "Null", " ", "#N/A N/A "]
    assert parse_column_values(spark, "country", values) == {
        value: value for value in values
    }


def test_parses_custom_date_format(spark):
    raw_df = create_raw_df(spark, [line(invoice_date="2024-03-31 01:30:15"), line()])
    parsed_df = cleaning.parse_invoice_dates(raw_df, "yyyy-MM-dd HH:mm:ss")
    assert collect_tuples(parsed_df, "invoice_date") == [
        (datetime(2024, 3, 31, 1, 30, 15),)
    ]


def test_columns_are_resolved_by_name(spark):
    raw_df = create_raw_df(spark, [line()])
    reordered_df = raw_df.select(lit("x").alias("till"), *reversed(LINE_COLUMNS))
    assert collect_tuples(cleaning.clean_sales(reordered_df)) == collect_tuples(
        cleaning.clean_sales(raw_df)
    )
    with pytest.raises(ValueError, match="quantity, country"):
        cleaning.clean_sales(raw_df.drop("quantity", "country"))


def test_calendar_columns_and_durations_ignore_daylight_saving(spark):
    sales_df = cleaning.clean_sales(
        create_raw_df(spark, [line(invoice_date="31/03/2024 01:30")])
    )
    assert collect_tuples(
        sales_df, "year", "month", "month_name", "day_of_week", "hour"
    ) == [(2024, 3, "Mar 2024", "Sunday", 1)]
    start = col("invoice_date")
    end = expr("TIMESTAMP_NTZ '2024-04-01 01:30:00.5'")
    durations_df = sales_df.select(
        minutes_between(start, end).alias("on"),
        minutes_between(end, start).alias("back"),
        days_between(start, end),
    )
    assert collect_tuples(durations_df) == [(1440, -1441, 1.0)]


def test_deduplicates_on_parsed_values_before_filling_guest_ids(spark):
    lines = [
        line(),
        line(unit_price="2.5", quantity="1.0", invoice_date="5/6/2024 9:07"),
    ]
    lines += [
        line(customer_id=customer_id)
        for customer_id in (None, "", "NA", "\t", "\u00a0", "GUEST")
    ]
    assert sorted(
        collect_tuples(
            cleaning.clean_sales(create_raw_df(spark, lines)),
            "customer_id",
            "customer_type",
        )
    ) == [
        ("10", "Registered"),
        *[("GUEST", "Guest")] * 3,
        ("GUEST", "Registered"),
    ]


def test_only_uppercase_c_prefix_marks_cancellation(spark):
    raw_df = create_raw_df(
        spark,
        [line(invoice_no=invoice_no) for invoice_no in ("C1", "c1", " C1", "1C", None)],
    )
    active_df, cancelled_df = cleaning.split_cancellations(
        cleaning.parse_invoice_dates(raw_df)
    )
    assert collect_tuples(cancelled_df, "invoice_no") == [("C1",)]
    assert active_df.count() == 4


def test_line_revenue_rounds_half_to_even_in_double_arithmetic(spark):
    expected = {0.125: 0.12, 0.375: 0.38, 0.004: 0.0, 1.005: 1.0, 0.285: 0.28}
    sales_df = cleaning.clean_sales(
        create_raw_df(spark, [line(unit_price=price) for price in expected])
    )
    assert dict(collect_tuples(sales_df, "unit_price", "revenue")) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_totals_are_exact_regardless_of_partitioning(spark, partitions):
    lines_df = spark.range(0, 100_001, numPartitions=partitions).select(
        lit(0.1).alias("revenue")
    )
    assert lines_df.agg(exact_total()).first()[0] == 10_000.1


def test_ratios_round_half_up_on_exact_values(spark):
    ratios_df = spark.range(1).select(
        rounded_percent(lit(1), lit(16)),
        rounded_mean(lit(2.01), lit(2)),
        rounded_percent(lit(1), lit(0)),
    )
    assert tuple(ratios_df.first()) == (6.3, 1.01, None)


def test_cleaning_log_omits_noop_date_step_and_formats_guest_count(spark):
    raw_df = create_raw_df(
        spark,
        [line(invoice_no=invoice_no, customer_id=None) for invoice_no in range(1234)],
    )
    log = sorted(collect_tuples(audit.cleaning_log(raw_df)))
    assert [step[0] for step, _, _ in log] == list("23456")
    assert "1,234" in log[-1][2]
