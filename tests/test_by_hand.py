"""Test queries on small synthetic inputs against hand-computed results."""

from datetime import datetime

import pytest

from tests.support import (
    HEADER,
    assert_same_rows,
    line,
    format_invoice_date,
    collect_tuples,
    write_tables,
)
from tillroll.plans.registry import all_queries

pytestmark = pytest.mark.background
QUERIES = all_queries()


def run(spark, source_dir, query_name, *columns, **tables):
    return collect_tuples(
        QUERIES[query_name](spark, write_tables(source_dir, **tables)), *columns
    )


def test_large_unmatched_cancellation_does_not_affect_later_sales(spark, tmp_path):
    events = [("C1", -5_012_345_678_900), ("2", 0.4), ("C3", -0.4), ("4", 6)]
    sales = [
        line(
            invoice_no=invoice_no, quantity=units, invoice_date=format_invoice_date(day)
        )
        for day, (invoice_no, units) in enumerate(events)
    ]
    allocations = run(
        spark,
        tmp_path,
        "allocate_cancelled_units",
        "invoice_no",
        "units_cancelled",
        sales=sales,
    )
    assert allocations == [("2", 0.4)]


def test_censored_customers_are_at_risk_only_for_complete_weeks(spark, tmp_path):
    orders = [
        ("quick", 0),
        ("quick", 3),
        ("slow", 0),
        ("slow", 10),
        ("waiting", 1),
        ("new", 10),
    ]
    sales = [
        line(invoice_no=n, customer_id=customer, invoice_date=format_invoice_date(day))
        for n, (customer, day) in enumerate(orders)
    ]
    assert_same_rows(
        run(spark, tmp_path, "time_to_second_order", sales=sales),
        [(1, 3, 1, 100 / 3), (2, 1, 1, 100.0)],
    )


def test_parses_dates_with_first_matching_format(spark, tmp_path):
    equivalent_dates = ["05/06/2024 09:07", "5/6/2024 9:07:00", "2024-06-05 09:07"]
    invalid_dates = [
        "06/25/2024 09:07",
        "05/06/2024 09:07:60",
        "05/06/2024 09:07:5",
        "2024-6-05 09:07",
        "05/06/2024 ",
    ]
    sales = [
        line(invoice_date=text)
        for text in (
            *equivalent_dates,
            "31/03/2024 01:30:59",
            "5/06/2024",
            *invalid_dates,
            None,
        )
    ]
    expected = [
        datetime(2024, 3, 31, 1, 30, 59),
        datetime(2024, 6, 5),
        datetime(2024, 6, 5, 9, 7),
    ]
    assert sorted(
        run(spark, tmp_path, "publish_with_date_layouts", "invoice_date", sales=sales)
    ) == list(zip(expected))


def test_export_validation_accounts_for_every_line(spark, tmp_path):
    valid_record = "1,A1,MUG,1,05/06/2024 09:07,2.50,10,France"
    exports = {
        "a": [
            HEADER,
            valid_record,
            valid_record,
            "",
            "1,A1",
            f"{valid_record},extra",
            '"open',
        ],
        "b": [HEADER[10:], valid_record],
        "c": [HEADER],
    }
    assert sorted(run(spark, tmp_path, "validate_export_files", exports=exports)) == [
        ("a", True, [], 6, 1, 2, 3, 1),
        ("b", False, ["InvoiceNo"], 1, None, None, None, None),
        ("c", True, [], 0, 0, 0, 0, 0),
    ]


DIRTY_LINES = [
    line(invoice_no=1),
    line(invoice_no=1, unit_price="2.5"),
    line(invoice_no=2, invoice_date="2024-06-05 09:07", unit_price="NA"),
    line(invoice_no=5, unit_price="2,95"),
    line(invoice_no=6, quantity="6 pcs"),
    line(invoice_no=6, quantity=" "),
    line(invoice_no="C7", quantity=-1, unit_price=0),
]


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "rejected_lines",
            ["invoice_no", "step"],
            [
                ("2", "1-date-parse"),
                ("5", "4-bad-prices"),
                ("6", "5-bad-quantity"),
                ("6", "5-bad-quantity"),
            ],
        ),
        (
            "duplicate_lines",
            ["invoice_no", "quantity", "copies"],
            [("1", 1.0, 2), ("6", None, 2)],
        ),
        (
            "repaired_lines",
            ["invoice_no", "quantity", "unit_price"],
            [("5", "1", "2.95"), ("6", "6", "2.50")],
        ),
        (
            "missing_invoice_numbers",
            [],
            [
                (3, 4, "never arrived"),
                *(
                    (invoice_no, invoice_no, "all lines rejected")
                    for invoice_no in (2, 5, 6)
                ),
            ],
        ),
        (
            "raw_column_profile",
            [],
            [
                ("invoice_no", 7, 0, 0, 0, 5, 2, "1", 2),
                ("stock_code", 7, 0, 0, 0, 1, 2, "A1", 7),
                ("description", 7, 0, 0, 0, 1, 3, "MUG", 7),
                ("quantity", 7, 0, 1, 2, 4, 5, "1", 4),
                ("invoice_date", 7, 0, 0, 1, 2, 16, "05/06/2024 09:07", 6),
                ("unit_price", 7, 1, 0, 1, 4, 4, "2.50", 3),
                ("customer_id", 7, 0, 0, 0, 1, 2, "10", 7),
                ("country", 7, 0, 0, 0, 1, 6, "France", 7),
            ],
        ),
    ],
)
def test_reports_data_quality_issues(spark, tmp_path, name, columns, expected):
    assert_same_rows(run(spark, tmp_path, name, *columns, sales=DIRTY_LINES), expected)


def test_maps_spelling_variants_to_most_frequent_value(spark, tmp_path):
    sales = [
        line(invoice_no=1),
        line(invoice_no=2),
        line(invoice_no=3, customer_id="10.0", country=" FRANCE"),
    ]
    assert sorted(run(spark, tmp_path, "spelling_variants", sales=sales)) == [
        ("country", " FRANCE", "France", 1, 2.5),
        ("customer_id", "10.0", "10", 1, 2.5),
    ]


def test_feed_audit_compares_deliveries_with_history_and_each_other(spark, tmp_path):
    on_time = line(invoice_date="30/06/2024 00:01")
    late = line(invoice_date="30/06/2024 00:00")
    feed = [
        line(),
        on_time,
        on_time,
        line(invoice_date="soon"),
        *(row | {"delivery_id": 4} for row in (on_time, late)),
    ]
    history_lag_minutes = 25 * 1440 + 14 * 60 + 53
    assert sorted(
        run(spark, tmp_path, "feed_delivery_audit", sales=[line()], feed=feed)
    ) == [
        (1, 4, 1, 1, 2, 1, history_lag_minutes),
        (4, 2, 0, 1, 1, 1, 1440),
    ]
