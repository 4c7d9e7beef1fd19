"""Tests for the physical plan properties that keep queries efficient on large tables."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import line, create_raw_df
from tillroll.operators import audit, cleaning, frames, products, revenue, summary
from tillroll.operators.ordered import ordinal_rank
from tillroll.plans.inputs import Inputs
from tillroll.schema import TYPED_SCHEMA
from tillroll.sources.batch_tables import DeduplicatedTable, collect_day_numbers


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def inputs(spark, small_tables):
    return Inputs(spark, small_tables)


def test_cleaning_scans_parses_and_shuffles_once_without_python_udfs(inputs):
    plan = get_query_plan(inputs.sales)
    assert (
        len(re.findall(r"\) Scan parquet", plan))
        == len(re.findall(r"\) Exchange", plan))
        == 1
    )
    assert plan.count("gettimestamp") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_cancellation_prefix_filter_is_pushed_down(inputs):
    assert "StringStartsWith(invoice_no,C)" in get_query_plan(inputs.cancelled)


def test_query_without_deduplication_prunes_unused_columns(inputs):
    (schema,) = re.findall(
        "ReadSchema: .*",
        get_query_plan(summary.repeat_customer_rate(inputs.sales_with_repeats)),
    )
    assert not {"description", "stock_code", "country"} & set(
        re.findall(r"\w+", schema)
    )


def test_unused_calendar_and_guest_columns_are_never_computed(inputs):
    plan = get_query_plan(revenue.monthly_revenue(inputs.sales))
    assert "weekday" not in plan and "White_Space" not in plan


def test_top_n_limit_is_applied_before_shuffle(inputs):
    assert "TakeOrderedAndProject" in get_query_plan(
        products.top_products(inputs.sales)
    )
    assert "20, Partial" in get_query_plan(
        products.top_merchandise_by_country(inputs.sales, inputs.charge_codes)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_ranking_distributes_hot_key_across_partitions(spark, keys):
    df = spark.range(40_000).selectExpr(
        "IF(id % 2 = 0, 0, id % 999) AS key", "id % 3 AS value", "id"
    )
    ranked_df = ordinal_rank(df, ["value", "id"], keys=keys).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        row.size
        for row in ranked_df.groupBy("task")
        .agg(count("*").alias("size"), F.max("rank"))
        .collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.5 * 40_000 / 8


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("arriving_rows", [3, frames.MAX_BROADCAST_HASHES + 1])
def test_anti_join_broadcasts_incoming_keys_only_for_small_batches(
    spark, arriving_rows
):
    existing_df = spark.sql("VALUES (1, NULL), (NULL, 2), (3, 3) AS t (a, b)")
    incoming_df = spark.sql("VALUES (1, NULL), (2, NULL), (4, 4) AS t (a, b)")
    unmatched_df = frames.null_safe_anti_join(
        incoming_df, existing_df, ["a", "b"], arriving_rows
    )
    assert ("Broadcast" in get_query_plan(unmatched_df)) == (arriving_rows == 3)
    assert sorted(row.a for row in unmatched_df.collect()) == [2, 4]


@pytest.mark.parametrize("grouped_again", [False, True])
def test_skew_join_is_used_when_group_summary_exceeds_broadcast_threshold(
    spark, grouped_again
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "IF(id % 4 > 0, 0, id) AS key", "id"
    )
    joined_df = frames.with_group_summary(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    result_df = (
        joined_df.groupBy("key").max("id", "count") if grouped_again else joined_df
    )
    assert len(result_df.collect()) == (25_000 if grouped_again else 100_000)
    assert "skew=true" in get_query_plan(result_df)


def test_clean_with_audit_parses_input_once_for_all_outputs(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = create_raw_df(spark, [line(), line(invoice_no="C1"), line(quantity=0)])
    outputs = audit.clean_with_audit(raw_df.mapInArrow(count_rows, raw_df.schema))
    assert [df.count() for df in outputs] == [1, 1, 5] and rows_read.value == 3


def test_read_days_prunes_month_partitions(spark, tmp_path):
    table = DeduplicatedTable(spark, str(tmp_path), TYPED_SCHEMA)
    inserted_df = table.admit(
        cleaning.parse_invoice_dates(create_raw_df(spark, [line()]))
    )
    assert re.search(
        r"PartitionFilters: .*invoice_month#\d+ = 202406",
        get_query_plan(table.read_days(collect_day_numbers(inserted_df))),
    )
