"""Tests that queries without a SQL statement handle empty, single-row and edge-case tables."""

import math

import pytest

from tests.support import line, collect_tuples, write_tables
from tillroll.plans.registry import all_queries
from tillroll.plans.statements import statement_names

QUERIES = {
    name: query
    for name, query in all_queries().items()
    if name not in statement_names()
}

SINGLE_LINE_ROW_COUNTS = {
    "approx_customer_segments": 1,
    "approx_distinct_counts": 4,
    "approx_frequent_products": 1,
    "approx_order_value_quantiles": 5,
    "build_dashboard_model": 1,
    "publish_with_date_layouts": 1,
    "rfm_clusters": 1,
    "unusual_invoices": 1,
}


@pytest.mark.background
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_degenerate_input(
    spark, empty_tables, odd_tables, tmp_path, name
):
    input_dirs = (empty_tables, write_tables(tmp_path, [line()]), odd_tables)
    empty, single_row, edge_case = (
        QUERIES[name](spark, input_dir).toArrow() for input_dir in input_dirs
    )
    assert empty.schema.types == single_row.schema.types == edge_case.schema.types
    assert (len(empty), len(single_row)) == (0, SINGLE_LINE_ROW_COUNTS.get(name, 0))
    assert len(edge_case) and all(
        math.isfinite(value)
        for row in collect_tuples(edge_case)
        for value in row
        if isinstance(value, float)
    )
    assert not any(
        edge_case[field.name].null_count
        for field in edge_case.schema
        if field.type == "double"
    )
