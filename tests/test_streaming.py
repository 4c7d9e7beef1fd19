"""Check that incremental jobs produce the same tables regardless of arrival order or point of failure."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    HEADER,
    Stopped,
    assert_same_table,
    get_parquet_mtimes,
    line,
    create_raw_df,
    run_sql,
    stop,
    collect_tuples,
)
from tillroll.plans.feed import queries
from tillroll.plans.inputs import Inputs
from tillroll.plans.statements import load_statement
from tillroll.sources.batch_tables import BY_DAY, BatchTable
from tillroll.streaming import monthly
from tillroll.streaming.alerts import QuickCancellationAlerts
from tillroll.streaming.clean_tables import CleanTables, LiveCleaningLog
from tillroll.streaming.customers import CustomerTotals
from tillroll.streaming.daily import DailyCountryRevenue, TrendingProducts
from tillroll.streaming.runner import export_stream, feed_stream

JOBS = {
    "stream_clean_sales": CleanTables,
    "stream_cleaning_log": LiveCleaningLog,
    "stream_customer_upsert": CustomerTotals,
    "stream_daily_country_revenue": DailyCountryRevenue,
    "stream_trending_products": TrendingProducts,
    "stream_quick_cancellations": QuickCancellationAlerts,
}


@pytest.mark.background
@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_recovers_after_failure(spark, odd_tables, tmp_path, name):
    feed = pq.read_table(f"{odd_tables}/invoice_feed.parquet")
    shuffled_indices = random.Random(4).sample(range(len(feed)), len(feed))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for part in range(3):
        pq.write_table(
            feed.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
        )
    inputs = Inputs(spark, odd_tables)

    def create_job():
        extra_args = [inputs.charge_codes] if JOBS[name] is TrendingProducts else []
        return JOBS[name](spark, str(tmp_path / "job"), *extra_args)

    def fail_before_second_commit(batch_df, batch_id):
        create_job().process(batch_df, batch_id)
        if batch_id == 1:
            stop()

    failing_job = create_job()
    if JOBS[name] is CustomerTotals:
        failing_job.load_history(inputs.raw)
    failing_job.process = fail_before_second_commit
    with pytest.raises(StreamingQueryException, match="Stopped"):
        failing_job.catch_up(feed_stream(spark, str(landing_dir), files_per_batch=1))
    result_df = create_job().catch_up(
        feed_stream(spark, str(landing_dir), files_per_batch=1)
    )
    assert_same_table(
        result_df.drop("first_delivery_id").toArrow(),
        run_sql(odd_tables, load_statement(name)),
    )


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    table.write(spark.range(50), 1)
    (tmp_path / "_batches_0_1").rename(tmp_path / "_batches_0_0")
    assert table.read().count() == 2
    table.write(spark.range(3), 1)
    table.write(spark.range(99), 1)
    assert table.read().count() == 5


@pytest.mark.background
def test_merge_is_idempotent_on_redelivery_and_after_partial_failure(
    spark, odd_tables, tmp_path
):
    inputs = Inputs(spark, odd_tables)
    tables = CleanTables(spark, str(tmp_path))
    tables.merge(inputs.raw)
    tables.cancellations.admit = stop
    with pytest.raises(Stopped):
        tables.merge(inputs.feed.filter("delivery_id <= 30"))
    tables = CleanTables(spark, str(tmp_path))
    tables.merge(inputs.feed)
    tables.merge(inputs.feed.filter("delivery_id = 20"))
    assert_same_table(
        tables.result().toArrow(),
        run_sql(odd_tables, load_statement("merge_feed_lines")),
    )
    all_cancellations_sql = load_statement(
        "cancelled_lines", raw=f"({load_statement('history_and_deliveries')})"
    )
    assert_same_table(
        tables.cancellations.read().drop("first_delivery_id").toArrow(),
        run_sql(odd_tables, all_cancellations_sql),
    )


@pytest.mark.background
def test_read_days_returns_all_requested_days_when_range_limit_is_exceeded(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "invoice_date date, day bigint", BY_DAY)
    table.write(
        spark.range(-50, 350).selectExpr(
            "date_from_unix_date(int(id)) AS invoice_date", "id AS day"
        ),
        0,
    )
    for days in (set(random.Random(1).sample(range(-50, 350), 120)), {7}, set()):
        assert {day for (day,) in collect_tuples(table.read_days(days), "day")} == days


def test_refresh_rewrites_only_changed_months_after_failure(
    spark, tmp_path, monkeypatch
):
    january, february, march = (
        line(invoice_no=month, invoice_date=f"01/0{month}/2024 10:00")
        for month in (1, 2, 3)
    )
    table = monthly.MonthlyTable(spark, str(tmp_path))
    table.refresh(create_raw_df(spark, [january, february]))
    january_mtimes = get_parquet_mtimes(
        tmp_path / "monthly_revenue" / "year=2024" / "month=1"
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(table, "recompute", stop)
        table.refresh(create_raw_df(spark, [january, february | {"stock_code": "B2"}]))
    table.refresh(create_raw_df(spark, [march]))
    assert sorted(
        collect_tuples(
            table.changes_since(0),
            "month",
            "total_revenue",
            "orders",
            "added_lines",
            "status",
        )
    ) == [
        (1, 2.5, 1, 0, "unchanged"),
        (2, 5.0, 1, 1, "updated"),
        (3, 2.5, 1, 1, "new"),
    ]
    assert (
        january_mtimes
        and get_parquet_mtimes(tmp_path / "monthly_revenue" / "year=2024" / "month=1")
        == january_mtimes
    )


@pytest.mark.background
def test_export_watcher_processes_each_file_once_and_quarantines_invalid_input(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    record = "1,A1,MUG,1,05/06/2024 09:07,2.50,10,France"

    def run_watcher():
        watcher = monthly.ExportWatcher(spark, str(tmp_path / "job"))
        return collect_tuples(
            watcher.catch_up(export_stream(spark, str(landing_dir))),
            "total_revenue",
            "orders",
        )

    (landing_dir / "a.csv").write_text(f'{HEADER}\n{record}\n2,"cut\n')
    assert run_watcher() == [(2.5, 1)]
    (landing_dir / "b.csv").write_text(
        f"{HEADER}\n{record}\n{record.replace('A1', 'B2')}\n"
    )
    (landing_dir / "c.csv").write_text(f"InvoiceNo\n{record}\n")
    assert run_watcher() == [(5.0, 1)]
    for table, expected_file in {
        "malformed_records": "a.csv",
        "rejected_files": "c.csv",
    }.items():
        assert collect_tuples(
            spark.read.parquet(str(tmp_path / "job" / table)), "file_name"
        ) == [(expected_file,)]


@pytest.mark.background
def test_replay_is_idempotent(spark, odd_tables, tmp_path):
    queries.stream_clean_sales(spark, odd_tables, str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path)
    queries.stream_clean_sales(spark, odd_tables, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes_before


@pytest.mark.background
@pytest.mark.parametrize("name", [*JOBS, "stream_export_folder"])
def test_replay_into_existing_output_ingests_new_source_rows(
    spark, odd_tables, tmp_path, name
):
    partial_source_dir = shutil.copytree(odd_tables, tmp_path / "earlier")
    for table, sort_columns in (
        ("invoice_feed", ["delivery_id"]),
        ("export_records", ["file_name", "line_no"]),
    ):
        rows = pq.read_table(partial_source_dir / f"{table}.parquet").sort_by(
            [(column, "ascending") for column in sort_columns]
        )
        pq.write_table(rows[: len(rows) // 2], partial_source_dir / f"{table}.parquet")
    query = getattr(queries, name)
    expected = run_sql(odd_tables, load_statement(name))
    assert set(
        collect_tuples(query(spark, str(partial_source_dir), str(tmp_path / "job")))
    ) != set(collect_tuples(expected))
    assert_same_table(
        query(spark, odd_tables, str(tmp_path / "job")).toArrow(), expected
    )


@pytest.mark.background
def test_merging_in_reverse_order_yields_same_first_delivery_ids(
    spark, odd_tables, tmp_path
):
    inputs = Inputs(spark, odd_tables)
    tables = CleanTables(spark, str(tmp_path))
    for batch_df in (
        inputs.feed.filter("delivery_id > 30"),
        inputs.feed.filter("delivery_id <= 30"),
        inputs.raw,
    ):
        tables.merge(batch_df)
    assert_same_table(
        tables.result().toArrow(),
        run_sql(odd_tables, load_statement("merge_feed_lines")),
    )
