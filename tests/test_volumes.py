"""Tests for the shuffle volume and execution memory usage of the jobs."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, transform, xxhash64

from tests.support import (
    assert_same_rows,
    generate_raw_lines,
    count_shuffled_rows,
    collect_stage_metrics,
    collect_tuples,
    write_tables,
)
from tillroll.operators import frames, membership, products, similarity, spreading
from tillroll.operators.deliveries import delivery_audit
from tillroll.operators.marts import build_marts
from tillroll.plans.publishing.queries import load_csv_tables
from tillroll.plans.registry import all_queries
from tillroll.sources import batch_tables
from tillroll.streaming.clean_tables import CleanTables
from tillroll.streaming.monthly import MonthlyTable

NUM_LINES = 10_000


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def large_deliveries(monkeypatch):
    """Lower the size thresholds so a few thousand incoming rows take the code paths meant for millions."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_HASHES", 2000)
    monkeypatch.setattr(membership, "FEW_ARRIVALS", 2000)
    monkeypatch.setattr(batch_tables, "LARGE_LOT_ROWS", 2000)


def with_delivery_metadata(df, delivery_id: int):
    return df.selectExpr(
        "*",
        f"{delivery_id}L AS delivery_id",
        "TIMESTAMP_NTZ '2024-07-01 00:00' AS received_at",
    )


def test_compaction_does_not_shuffle(session, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "BYTES_PER_TASK", 10_000)
    tables = CleanTables(session, str(tmp_path))
    tables.merge(generate_raw_lines(session, 0, NUM_LINES))
    tables.backfill(
        with_delivery_metadata(
            generate_raw_lines(session, NUM_LINES - 50, NUM_LINES + 50), 1
        )
    )
    rows_before = collect_tuples(tables.result())
    assert count_shuffled_rows(session, tables.sales.compact) == 0
    assert len(tables.result().inputFiles()) == 1 and len(rows_before) == NUM_LINES + 50
    assert_same_rows(collect_tuples(tables.result()), rows_before)


@pytest.mark.usefixtures("large_deliveries")
@pytest.mark.parametrize("words", [1, 5000])
def test_unseen_rows_are_exact_regardless_of_filter_saturation(
    session, monkeypatch, words
):
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", words)
    df = session.range(6000).selectExpr("id", "IF(id % 3 = 0, NULL, 'x') AS note")
    incoming_df = df.filter("id >= 2000 OR id % 7 = 0")
    existing_df = df.filter("id < 1900 OR id % 11 = 0 AND id < 5000")
    bucket = expr("id div 1000")
    unseen_df = membership.unseen(
        incoming_df,
        existing_df,
        df.columns,
        bucket,
        dict(incoming_df.groupBy(bucket).count().collect()),
    )
    assert_same_rows(
        collect_tuples(unseen_df),
        set(collect_tuples(incoming_df)) - set(collect_tuples(existing_df)),
    )


@pytest.mark.usefixtures("large_deliveries")
def test_large_feed_audit_does_not_shuffle_history(session):
    history_df = generate_raw_lines(session, 0, NUM_LINES)
    feed_df = with_delivery_metadata(
        generate_raw_lines(session, NUM_LINES - 100, NUM_LINES + 2400), 1
    )
    audit_rows = []
    assert (
        count_shuffled_rows(
            session,
            lambda: audit_rows.extend(delivery_audit(history_df, feed_df).collect()),
        )
        < 1.5 * 2500
    )
    assert [(row.new_rows, row.repeated_rows) for row in audit_rows] == [(2400, 100)]


@pytest.mark.background
def test_load_csv_tables_stages_compressed_files(spark, odd_tables, tmp_path):
    assert load_csv_tables(spark, odd_tables, str(tmp_path)).count() == 9
    assert len({path.parent for path in tmp_path.rglob("*.csv.gz")}) == 9 and not list(
        tmp_path.rglob("*.csv")
    )


@pytest.mark.usefixtures("large_deliveries")
def test_merge_shuffles_history_only_on_initial_load(session, tmp_path):
    tables = CleanTables(session, str(tmp_path))
    assert (
        count_shuffled_rows(
            session, lambda: tables.merge(generate_raw_lines(session, 0, NUM_LINES))
        )
        == NUM_LINES
    )
    delivery_df = with_delivery_metadata(
        generate_raw_lines(session, NUM_LINES - 100, NUM_LINES + 2400), 7
    )
    assert count_shuffled_rows(session, lambda: tables.merge(delivery_df)) < 2.5 * 2500
    assert dict(
        collect_tuples(tables.result().groupBy("first_delivery_id").count())
    ) == {None: NUM_LINES, 7: 2400}


def test_lsh_pass_count_is_independent_of_customer_count():
    band_configs = [
        similarity.band_shape(10**exponent, 0.4, 5, 0.02) for exponent in range(2, 9)
    ]
    assert len({passes for passes, _, _ in band_configs}) == 1
    for passes, bands, band_length in band_configs:
        collision_probability = 0.4 ** (band_length - 1) * (1 - 3 ** (1 - band_length))
        assert (1 - 0.4 * (1 - (1 - collision_probability) ** bands)) ** passes <= 0.02


def test_skewed_cell_is_split_without_missing_pairs(session):
    groups_df = session.range(90).selectExpr(
        "id AS leader", "array_append(sequence(1L, 30L), 100 + id) AS codes"
    )
    groups_df = groups_df.withColumn(
        "codes", transform("codes", lambda code: xxhash64(code))
    )
    assigned_df = similarity._assign_to_cells(
        groups_df, passes=10, cells=3, part_size=10
    )
    assert (
        assigned_df.groupBy("turn", "cell", "meeting")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 45
    )
    pairs = collect_tuples(
        similarity._find_similar_pairs(assigned_df, bands=13, length=3, threshold=0.4)
    )
    assert sorted(pairs) == [(a, b, 30, 30 / 32) for a, b in combinations(range(90), 2)]


def test_marts_count_orders_only_for_top_products(session):
    tables = {}
    stages = collect_stage_metrics(
        session,
        lambda: tables.update(build_marts(generate_raw_lines(session, 0, NUM_LINES))),
    )
    assert sum(stage.shuffleWriteRecords() > NUM_LINES / 2 for stage in stages) == 1
    assert_same_rows(
        collect_tuples(tables["top_products"]),
        collect_tuples(products.top_products(tables["sales_clean"])),
    )


def test_partition_count_scales_with_input_size(session, tmp_path):
    padding = expr(
        "concat_ws('', transform(sequence(1, 64), n -> sha2(invoice_no || stock_code || ' ' || n, 512)))"
    )
    generate_raw_lines(session, 0, 1000).withColumn(
        "description", padding
    ).write.parquet(str(tmp_path / "raw"))
    raw_df = session.read.parquet(str(tmp_path / "raw"))
    num_copies = min(session.sparkContext.defaultParallelism, 50)
    assert (
        spreading.repartition_by_invoice(
            frames.union_by_name([raw_df] * num_copies)
        ).rdd.getNumPartitions()
        >= 1.9 * num_copies
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_sales",
        "duplicate_lines",
        "cleaning_log",
        "report_cleaning_audit",
        "approx_distinct_counts",
        "approx_frequent_products",
        "build_dashboard_model",
        "report_headline_kpis",
        "segment_top_products",
        "price_outliers",
        "unusual_invoices",
    ],
)
def test_scan_stage_avoids_map_side_aggregation(spark, tmp_path, name):
    source_dir = write_tables(
        tmp_path, generate_raw_lines(spark, 0, NUM_LINES).toArrow().to_pylist()
    )
    stages = collect_stage_metrics(
        spark, lambda: all_queries()[name](spark, source_dir).collect()
    )
    shuffle_stages = [
        stage
        for stage in stages
        if stage.inputRecords() >= NUM_LINES
        and stage.shuffleWriteRecords() >= NUM_LINES
    ]
    assert (
        min(shuffle_stages, key=lambda stage: stage.stageId()).peakExecutionMemory()
        == 0
    )


@pytest.mark.usefixtures("large_deliveries")
def test_monthly_refresh_shuffles_history_only_on_initial_load(session, tmp_path):
    table = MonthlyTable(session, str(tmp_path))
    assert (
        count_shuffled_rows(
            session, lambda: table.refresh(generate_raw_lines(session, 0, NUM_LINES))
        )
        < 1.5 * NUM_LINES
    )
    assert (
        count_shuffled_rows(
            session,
            lambda: table.refresh(
                generate_raw_lines(session, NUM_LINES - 100, NUM_LINES + 2400)
            ),
        )
        < NUM_LINES
    )
    assert collect_tuples(
        table.changes_since(0), "orders", "added_lines", "status"
    ) == [(1240, 2400, "updated")]


def test_purchases_are_repartitioned_before_aggregation(spark, odd_tables):
    plan = (
        all_queries()["segment_top_products"](spark, odd_tables)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert any(
        "RepartitionByExpression [customer_id" in node and "stock_code" in node
        for node in plan.splitlines()
    )
