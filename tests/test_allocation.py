"""Test FIFO allocation of cancelled units to sales against a sequential replay of the cancellations."""

import random
from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    line,
    format_invoice_date,
    run_reference_sql,
    collect_tuples,
    write_tables,
)
from tillroll.plans.cancellations.queries import allocate_cancelled_units


def replay_allocation(source_dir):
    units_sold, units_cancelled = Counter(), Counter()
    for row in run_reference_sql(source_dir, "sales_in_cents"):
        lot = (
            row["account"],
            row["stock_code"],
            row["invoice_no"],
            row["invoice_date"],
        )
        if None not in lot:
            units_sold[lot] += row["quantity"]
    fifo_lots = sorted(units_sold, key=lambda lot: (lot[3], lot[2]))
    for cancellation in sorted(
        run_reference_sql(source_dir, "cancelled_lines"),
        key=lambda row: row["invoice_date"],
    ):
        remaining = max(-(cancellation["quantity"] or 0), 0)
        for lot in fifo_lots:
            if (
                lot[:2] == (cancellation["customer_id"], cancellation["stock_code"])
                and lot[3] <= cancellation["invoice_date"]
            ):
                allocated = min(remaining, units_sold[lot] - units_cancelled[lot])
                units_cancelled[lot] += allocated
                remaining -= allocated
    return [
        (*lot, units_sold[lot], float(units))
        for lot, units in units_cancelled.items()
        if units > 1e-6
    ]


@pytest.mark.background
def test_unallocated_units_are_not_carried_forward(spark, tmp_path):
    events = [
        ("C0", -9),
        ("1", 2),
        ("2", 3),
        ("C3", -7),
        ("4", 5),
        ("5", 5),
        ("C6", -1.5),
    ]
    lines = [
        line(
            invoice_no=invoice_no, quantity=units, invoice_date=format_invoice_date(day)
        )
        for day, (invoice_no, units) in enumerate(events)
    ]
    result_df = allocate_cancelled_units(spark, write_tables(tmp_path, lines))
    assert sorted(collect_tuples(result_df, "invoice_no", "units_cancelled")) == [
        ("1", 2),
        ("2", 3),
        ("4", 1.5),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_allocates_skewed_customer_product_key_across_tasks(spark, tmp_path):
    rng = random.Random(8)
    lines = [
        line(
            invoice_no=f"{prefix}{rng.randint(1, 300)}",
            quantity=sign * rng.choice([0.1, 1, 2, 7]),
            invoice_date=format_invoice_date(rng.randint(0, 60)),
            customer_id=rng.choice(["10", "10", "10", "11", "GUEST", None]),
        )
        for prefix, sign in rng.choices(
            [("", 1), ("C", -1), ("C", 1)], [10, 9, 1], k=900
        )
    ]
    source_dir = write_tables(tmp_path, lines)
    assert_same_rows(
        collect_tuples(allocate_cancelled_units(spark, source_dir)),
        replay_allocation(source_dir),
    )


@pytest.mark.background
def test_allocation_matches_replay_on_sample_and_edge_case_tables(
    spark, small_tables, odd_tables
):
    for source_dir in (small_tables, odd_tables):
        assert_same_rows(
            collect_tuples(allocate_cancelled_units(spark, source_dir)),
            replay_allocation(source_dir),
        )
