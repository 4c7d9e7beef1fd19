"""Tests that compaction keeps file counts low and never loses or duplicates rows when interrupted."""

import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    get_parquet_mtimes,
    line,
    create_raw_df,
    stop,
    collect_tuples,
)
from tillroll.sources import files
from tillroll.sources.batch_tables import BY_CUSTOMER, COMPACT_EVERY, BatchTable
from tillroll.streaming.clean_tables import CleanTables
from tillroll.streaming.customers import CustomerTotals


@pytest.mark.background
def test_auto_compaction_merges_small_files_and_preserves_batch_ids(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    batch_ids = range(2 * COMPACT_EVERY + 3)
    for batch_id in batch_ids:
        assert collect_tuples(
            table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        ) == [(batch_id,)]
    assert len(get_parquet_mtimes(tmp_path)) == 3
    assert sorted(collect_tuples(table.read_with_batch())) == list(
        zip(batch_ids, batch_ids)
    )
    assert collect_tuples(table.read([5])) == [(5,)]


@pytest.mark.parametrize(
    "moment", ["while staging", "while replacing", "before finishing"]
)
def test_recovers_from_interrupted_compaction(spark, tmp_path, monkeypatch, moment):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(2):
        table.write(spark.range(2), batch_id)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        original_rename = files.rename
        patch.setattr(
            files,
            "rename",
            lambda session, *paths: (stop if session is spark else original_rename)(
                session, *paths
            ),
        )
        table.compact()
    if moment == "while staging":
        next(tmp_path.glob("_staging/*/_SUCCESS")).unlink()
    if moment == "while replacing":
        next(tmp_path.glob("part=0/*/*.parquet")).unlink()
    assert sorted(collect_tuples(table.read())) == [(0,), (0,), (1,), (1,)]
    table.write(table.read().selectExpr("max(id) + 1 AS id"), 2)
    table.compact()
    assert sorted(collect_tuples(table.read())) == [(0,), (0,), (1,), (1,), (2,)]
    assert len(get_parquet_mtimes(tmp_path)) == 1


@pytest.mark.background
def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, tmp_path):
    tables = CleanTables(spark, str(tmp_path))
    batch_df = create_raw_df(
        spark, [line(customer_id=" "), line(invoice_no="C1")]
    ).selectExpr("*", "7L AS delivery_id")
    tables.merge(
        create_raw_df(
            spark, [line(customer_id=None), line(invoice_date="01/01/2024 10:00")]
        )
    )
    tables.merge(batch_df)
    expected = collect_tuples(tables.result())
    january_mtimes = get_parquet_mtimes(
        tmp_path / "sales_clean" / "invoice_month=202401"
    )

    assert sorted(collect_tuples(tables.compact())) == [
        ("cancellations", 2024, 6, 1, 1.0, 1),
        ("sales_clean", 2024, 1, 1, 2.5, 1),
        ("sales_clean", 2024, 6, 2, 5.0, 1),
    ]
    compacted_mtimes = get_parquet_mtimes(tmp_path)
    assert (
        len(compacted_mtimes) == 3 and january_mtimes.items() < compacted_mtimes.items()
    )
    tables.merge(batch_df)
    tables.compact()
    assert get_parquet_mtimes(tmp_path) == compacted_mtimes
    assert_same_rows(collect_tuples(tables.result()), expected)


@pytest.mark.background
def test_single_customer_batch_prunes_files_and_compaction_drops_old_versions(
    spark, tmp_path
):
    job = CustomerTotals(spark, str(tmp_path))
    job.load_history(
        create_raw_df(spark, [line(invoice_no=n, customer_id=n) for n in range(400)])
    )
    batch_df = create_raw_df(spark, [line(invoice_no="new", customer_id=7)])
    for table in (job.orders, job.customers):
        pruned_df = table.read_slots(BY_CUSTOMER.slots_of(batch_df))
        assert (
            len(pruned_df.inputFiles()),
            len(table.read().inputFiles()),
            pruned_df.count(),
        ) == (1, 16, 1)
    job.process(batch_df, 0)
    job.customers.compact()
    assert job.customers.read().count() == 400
    assert collect_tuples(
        job.result().filter("frequency > 1"), "customer_id", "monetary"
    ) == [("7", 5.0)]
