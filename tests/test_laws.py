"""Tests for cross-query reconciliation and invariance to row order and duplicates."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_tuples, write_tables
from tillroll.operators.marts import DERIVED_TABLES, build_marts
from tillroll.plans.inputs import Inputs
from tillroll.plans.revenue import queries as revenue

pytestmark = pytest.mark.background


def column_sum(df, column):
    return sum(value for (value,) in collect_tuples(df, column))


def test_marts_reconcile(spark, small_tables):
    marts = build_marts(Inputs(spark, small_tables).raw)
    sales_df = marts["sales_clean"]
    assert marts["sales_raw"].count() == sales_df.count() + column_sum(
        marts["cleaning_log"], "rows_removed"
    )
    for table, column, predicate in (
        ("monthly_revenue", "total_revenue", "true"),
        ("revenue_by_country", "total_revenue", "country IS NOT NULL"),
        ("customer_segments", "monetary", "customer_type = 'Registered'"),
    ):
        assert column_sum(marts[table], column) == pytest.approx(
            column_sum(sales_df.filter(predicate), "revenue"), abs=1e-4
        )
    orders, paid_orders, customers, repeat_customers = (
        count for _, count, _ in sorted(collect_tuples(marts["conversion_funnel"]))
    )
    assert (
        paid_orders <= orders
        and repeat_customers <= customers == marts["customer_segments"].count()
    )


def test_reordered_and_duplicated_input_only_changes_cleaning_log(
    spark, odd_tables, tmp_path
):
    rows = pq.read_table(f"{odd_tables}/sales_raw.parquet").to_pylist()
    duplicated_dir = write_tables(tmp_path, rows[::-1] + rows[:1] * 20_000)
    before, after = (
        build_marts(Inputs(spark, input_dir).raw.repartition(5))
        for input_dir in (odd_tables, duplicated_dir)
    )
    for name in set(DERIVED_TABLES) - {"cleaning_log"}:
        assert_same_rows(collect_tuples(after[name]), collect_tuples(before[name]))
    rows_removed = [
        dict(collect_tuples(marts["cleaning_log"], "step", "rows_removed"))
        for marts in (before, after)
    ]
    assert rows_removed[1] == rows_removed[0] | {
        "2-duplicates": rows_removed[0]["2-duplicates"] + 20_000
    }


@pytest.mark.parametrize(
    "bridge", [revenue.product_revenue_bridge, revenue.customer_revenue_bridge]
)
def test_revenue_bridge_reconciles_consecutive_months(spark, small_tables, bridge):
    monthly_totals = [
        total
        for (total,) in collect_tuples(
            revenue.monthly_revenue(spark, small_tables), "total_revenue"
        )
    ]
    bridge_rows = sorted(collect_tuples(bridge(spark, small_tables)))
    assert [(row[1], row[-1]) for row in bridge_rows] == list(
        zip(monthly_totals, monthly_totals[1:])
    )
    assert all(
        sum(row[1:-1]) == pytest.approx(row[-1], abs=1e-6) for row in bridge_rows
    )
