"""End-to-end tests on 17 synthetic invoice lines with hand-calculated expected results.

The data distinguishes the intended rules from similar alternatives: half-even vs. half-up rounding,
elapsed days vs. calendar days, rank-based quartiles vs. ntile, and lexicographic vs. numeric ordering.
"""

import pytest

from tests.support import HEADER, line, create_raw_df, collect_tuples
from tillroll import reports
from tillroll.batch import publish_marts, write_csv_outputs
from tillroll.operators.marts import MART_TABLES, build_marts
from tillroll.operators.summary import sales_summary
from tillroll.reports import REPORTS
from tillroll.sources.catalog import load_csv_tables, open_database
from tillroll.sources.export_files import read_transactions

LINES = """\
1001,A1,MUG,2,05/06/2011 10:00,2.50,10,United Kingdom
1001,A1,MUG,2,05/06/2011 10:00,2.5,10,United Kingdom
1002,B2,"CARD , BIRD ",1,18/01/2011 14:44,0.125,10,United Kingdom
1003,A1,MUG,4,01/12/2010 08:26,2.50,9,France
1004,A1,BIG MUG,10,09/10/2011 12:00,3.00,11,France
1005,C3,,3,30/11/2011 09:00,5.00,12,Germany
1006,A1,MUG,8,09/12/2011 12:50,2.50,13,Germany
1007,A1,MUG,1,08/12/2011 18:00,2.50,14,
1008,A1,MUG,6,09/10/2011 13:00,2.50,,France
1009,P0,PADS,1,09/10/2011 14:00,0.001," ",France
C1010,A1,MUG,-2,10/10/2011 09:00,2.50,11,France
C1010,A1,MUG,-2,10/10/2011 09:00,2.50,11,France
C1011,M,Manual,-1,11/10/2011 09:00,0,,
1012,A1,MUG,-5,12/10/2011 09:00,0,,France
A1013,B,Bad debt,1,12/10/2011 10:00,-9.99,,France
1014,A1,MUG,0,13/10/2011 09:00,2.50,11,France
1015,A1,MUG,1,31/02/2011 09:00,2.50,11,France
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("example") / "lines.csv"
    path.write_text(f"{HEADER}\n{LINES}")
    return read_transactions(spark, str(path)).transactions.drop("file_name")


@pytest.fixture(scope="module")
def marts(raw):
    return build_marts(raw)


@pytest.fixture(scope="module")
def database(spark, raw):
    name = open_database(spark, None)
    publish_marts(raw, name)
    return name


def test_builds_all_mart_tables(marts):
    assert tuple(marts) == MART_TABLES


def test_revenue_overflow_is_logged(spark, caplog):
    build_marts(create_raw_df(spark, [line(), line(quantity="1e17")]))
    assert "1 clean lines have a revenue of 9.22e+16 or more" in caplog.text


def test_cleaning_log_counts_rows_under_first_failed_step(marts):
    log_rows = sorted(collect_tuples(marts["cleaning_log"]))
    assert [removed for _, removed, _ in log_rows] == [1, 2, 2, 2, 1, 0]
    assert log_rows[-1][2].startswith("2 clean lines")


def test_cancellations_keep_invalid_prices_and_null_customers(marts):
    cancellations = collect_tuples(
        marts["cancellations"], "invoice_no", "unit_price", "customer_id"
    )
    assert sorted(cancellations) == [("C1010", 2.5, "11"), ("C1011", 0.0, None)]


def test_monthly_revenue_is_sorted_chronologically(marts):
    assert collect_tuples(
        marts["monthly_revenue"], "month_name", "total_revenue", "orders", "items_sold"
    ) == [
        ("Dec 2010", 10.0, 1, 4),
        ("Jan 2011", 0.12, 1, 1),
        ("Jun 2011", 5.0, 1, 2),
        ("Oct 2011", 45.0, 3, 17),
        ("Nov 2011", 15.0, 1, 3),
        ("Dec 2011", 22.5, 2, 9),
    ]


def test_revenue_by_country_counts_guests_as_one_customer(marts):
    assert collect_tuples(
        marts["revenue_by_country"], "country", "total_revenue", "orders", "customers"
    ) == [
        ("France", 55.0, 4, 3),
        ("Germany", 35.0, 2, 2),
        ("United Kingdom", 5.12, 2, 1),
    ]


def test_top_products_groups_by_stock_code_and_description(marts):
    assert collect_tuples(marts["top_products"]) == [
        ("A1", "MUG", 52.5, 21, 5),
        ("A1", "BIG MUG", 30.0, 10, 1),
        ("B2", "CARD , BIRD ", 0.12, 1, 1),
        ("P0", "PADS", 0.0, 1, 1),
    ]


def test_rfm_segments(marts):
    columns = (
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "rfm_score",
        "segment",
    )
    assert sorted(collect_tuples(marts["customer_segments"], *columns)) == [
        ("10", 188, 2, 5.12, "141", "Lost / Inactive"),
        ("11", 62, 1, 30.0, "214", "Lost / Inactive"),
        ("12", 10, 1, 15.0, "313", "Promising"),
        ("13", 1, 1, 20.0, "424", "Loyal Customers"),
        ("14", 1, 1, 2.5, "431", "Loyal Customers"),
        ("9", 374, 1, 10.0, "142", "Lost / Inactive"),
    ]


def test_sales_summary(raw, marts):
    assert collect_tuples(
        sales_summary(raw, marts["sales_clean"], marts["cancellations"])
    ) == [
        (
            17,
            9,
            2,
            52.9,
            97.62,
            9,
            10.85,
            18.2,
            6,
            1,
            16.7,
            "Oct 2011",
            "France",
            "MUG",
            52.5,
        )
    ]


def test_headline_kpis_exclude_guests(spark, database):
    assert collect_tuples(reports.headline_kpis(spark, database)) == [
        (82.62, 7, 6, 11.8)
    ]


def test_funnel_report(spark, database):
    assert collect_tuples(reports.funnel(spark, database), "count", "pct_of_top") == [
        (9, 100),
        (8, 88.9),
        (6, 66.7),
        (1, 11.1),
    ]


REPORT_ROWS = {
    "monthly_trend": [
        ("Dec 2010", 2010, 12, 10.0, 1, 4),
        ("Jan 2011", 2011, 1, 0.12, 1, 1),
        ("Jun 2011", 2011, 6, 5.0, 1, 2),
        ("Oct 2011", 2011, 10, 45.0, 3, 17),
        ("Nov 2011", 2011, 11, 15.0, 1, 3),
        ("Dec 2011", 2011, 12, 22.5, 2, 9),
    ],
    "top_countries": [
        ("France", 55.0, 4, 3),
        ("Germany", 35.0, 2, 2),
        ("United Kingdom", 5.12, 2, 1),
    ],
    "top_products": [
        ("MUG", 52.5, 21, 5),
        ("BIG MUG", 30.0, 10, 1),
        ("CARD , BIRD ", 0.12, 1, 1),
        ("PADS", 0.0, 1, 1),
    ],
    "segment_breakdown": [
        ("Lost / Inactive", 3, 50.0, 15.04),
        ("Promising", 1, 16.7, 15.0),
        ("Loyal Customers", 2, 33.3, 11.25),
    ],
    "funnel": [
        ("1. Total Orders Placed", 9, 100),
        ("2. Orders With Revenue", 8, 88.9),
        ("3. Registered Customers", 6, 66.7),
        ("4. Repeat Customers", 1, 11.1),
    ],
    "cancellations_by_country": [("", 1), ("France", 1)],
    "cleaning_audit": [
        ("2-duplicates", 2),
        ("3-cancellations", 2),
        ("4-bad-prices", 2),
        ("1-date-parse", 1),
        ("5-bad-quantity", 1),
        ("6-guest-customers", 0),
    ],
}


@pytest.mark.parametrize("name", REPORT_ROWS)
def test_reports_return_expected_rows_in_order(spark, database, name):
    expected = [
        (position, *row) for position, row in enumerate(REPORT_ROWS[name], start=1)
    ]
    assert collect_tuples(REPORTS[name](spark, database).drop("reason")) == expected


def test_reports_match_for_string_and_typed_tables(spark, marts, database, tmp_path):
    untyped_database = open_database(spark, None)
    load_csv_tables(spark, write_csv_outputs(marts, str(tmp_path)), untyped_database)
    for report in REPORTS.values():
        assert collect_tuples(report(spark, untyped_database)) == collect_tuples(
            report(spark, database)
        )
