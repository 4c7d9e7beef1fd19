"""Tests that customer and product lookups use hash joins, so invoice lines are not sorted or buffered in memory."""

import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, generate_raw_lines, collect_tuples
from tillroll.models import anomalies
from tillroll.operators import cleaning, dimensions, quality, spreading
from tillroll.workspace import materialise


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_join_operators(df) -> list[str]:
    return [
        token
        for token in df._jdf.queryExecution().sparkPlan().toString().split()
        if token.endswith("Join")
    ]


@pytest.mark.parametrize(
    "threshold, task_bytes, join",
    [
        ("10m", 10_000, "BroadcastHashJoin"),
        ("100", 10_000, "ShuffledHashJoin"),
        ("100", 10, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_lookup_size(
    session, monkeypatch, threshold, task_bytes, join
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(spreading, "BYTES_PER_TASK", task_bytes)
    lookup_df = spreading.with_lookup_join_hint(
        materialise(session.range(1000), "table")
    )
    assert get_join_operators(session.range(5000).join(lookup_df, "id")) == [join]


def test_facts_use_shuffled_hash_join_when_dimensions_exceed_broadcast_threshold(
    session,
):
    joins_by_table = {}

    def record_joins_and_materialise(df, name):
        joins_by_table[name] = get_join_operators(df)
        return materialise(df, name)

    raw_df = generate_raw_lines(session, 0, 1000).withColumn(
        "customer_id", expr("IF(customer_id < '4', NULL, customer_id)")
    )
    facts_df = dimensions.denormalise_facts(
        dimensions.star_schema(
            raw_df,
            session.sql("SELECT 'P0' AS stock_code"),
            record_joins_and_materialise,
        )
    )
    assert (
        joins_by_table[dimensions.FACT_TABLE] + get_join_operators(facts_df)
        == ["ShuffledHashJoin"] * 7
    )
    expected = [
        (None if n < 400 else str(n // 100), f"P{n % 500}", n % 500 == 0)
        for n in range(1000)
    ]
    assert_same_rows(
        collect_tuples(facts_df, "customer_id", "stock_code", "is_charge"), expected
    )


def test_price_outliers_use_shuffled_hash_join_when_medians_exceed_broadcast_threshold(
    session,
):
    raw_df = generate_raw_lines(session, 0, 1500).withColumn(
        "unit_price", expr("IF(invoice_no = '0', '25', unit_price)")
    )
    outliers_df = quality.price_outliers(cleaning.clean_sales(raw_df))
    assert get_join_operators(outliers_df) == ["ShuffledHashJoin"]
    assert_same_rows(
        collect_tuples(outliers_df, "stock_code", "median_price"),
        [(f"P{n}", 2.5) for n in range(10)],
    )


def test_z_scores_use_shuffled_hash_join_when_group_stats_exceed_broadcast_threshold(
    spark, session
):
    query = "SELECT id, IF(id % 2 = 0, NULL, id % 7) AS owner, double(id % 13) AS value FROM range(200)"
    shuffled_df, broadcast_df = (
        anomalies._leave_one_out_z_scores(s.sql(query), "owner", ["value"])
        for s in (session, spark)
    )
    assert get_join_operators(shuffled_df) + get_join_operators(broadcast_df) == [
        "ShuffledHashJoin",
        "BroadcastHashJoin",
    ]
    assert shuffled_df.count() == 200
    assert_same_rows(collect_tuples(shuffled_df), collect_tuples(broadcast_df))
