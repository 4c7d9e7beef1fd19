"""Check that every query with a reference SQL statement returns the same result as that statement."""

import pytest

from tests.support import assert_same_table, run_sql
from tillroll.plans.registry import all_queries
from tillroll.plans.statements import load_statement, statement_names

QUERIES = all_queries()


@pytest.mark.background
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) & set(statement_names())))
def test_query_matches_reference_sql(
    spark, small_tables, odd_tables, empty_tables, name, tables
):
    source_dir = {"sample": small_tables, "odd": odd_tables, "empty": empty_tables}[
        tables
    ]
    assert_same_table(
        QUERIES[name](spark, source_dir).toArrow(),
        run_sql(source_dir, load_statement(name)),
    )
