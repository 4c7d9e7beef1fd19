"""Incrementally update the clean sales table, the cancellations table and the cleaning log."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, input_file_name, lit

from tillroll.functions.times import day_number
from tillroll.operators import audit, cleaning
from tillroll.operators.deliveries import first_deliveries
from tillroll.operators.frames import union_by_name
from tillroll.operators.marts import CONTROL_TOTALS
from tillroll.schema import CANCELLED_SCHEMA, LINE_COLUMNS, SALES_SCHEMA, TYPED_SCHEMA
from tillroll.sources.batch_tables import (
    TARGET_FILE_BYTES,
    BatchTable,
    DeduplicatedTable,
)
from tillroll.sources.tables import read_if_present, replace_table
from tillroll.streaming.runner import StreamJob
from tillroll.workspace import run_concurrently


def _deduplicate_and_split(
    raw_df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate raw lines, keeping the first delivery of each, and return (sales, cancellations)."""
    lines = first_deliveries(raw_df, *aggregates).withColumn(
        "source_customer_id", col("customer_id")
    )
    cancelled = first_deliveries(raw_df.filter(cleaning.is_cancellation()), *aggregates)
    return cleaning.filter_sales(lines), cleaning.filter_cancellations(cancelled)


class CleanTables(StreamJob):
    """Maintain the sales_clean and cancellations tables, inserting only new lines.

    Lines are never deleted, and only first_delivery_id is updated. Sales also retain their source customer ID,
    because the guest placeholder would make distinct lines look like duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sales = DeduplicatedTable(
            spark,
            f"{folder}/sales_clean",
            f"{SALES_SCHEMA}, first_delivery_id bigint, source_customer_id string",
            key=[
                "source_customer_id" if name == "customer_id" else name
                for name in LINE_COLUMNS
            ],
            least="first_delivery_id",
        )
        self.cancellations = DeduplicatedTable(
            spark,
            f"{folder}/cancellations",
            f"{CANCELLED_SCHEMA}, first_delivery_id bigint",
            key=LINE_COLUMNS,
            least="first_delivery_id",
        )

    def merge(self, raw_df: DataFrame) -> None:
        """Upsert raw lines, either historical data or deliveries with a delivery_id, in any order."""
        sales, cancelled = _deduplicate_and_split(raw_df)
        next_batch, in_spans = None, True
        run_concurrently(
            self.spark,
            lambda: self.sales.admit(sales, next_batch, in_spans),
            lambda: self.cancellations.admit(cancelled, next_batch, in_spans),
        )

    def backfill(self, feed: DataFrame) -> None:
        """Merge recorded deliveries in bulk, with the same result as one run per received_at day."""
        (first_day,) = feed.agg(F.min(day_number("received_at"))).first()
        sales, cancelled = _deduplicate_and_split(
            feed, F.min(day_number("received_at") - (first_day or 0)).alias("step")
        )
        run_concurrently(
            self.spark,
            lambda: self.sales.backfill(sales),
            lambda: self.cancellations.backfill(cancelled),
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact small files and return the resulting row count, control total and file count per table and month."""

        def compact_table(name: str, table: BatchTable) -> DataFrame:
            table.compact(target_bytes)
            agg_fn, column = CONTROL_TOTALS[name]
            lines = table.read().withColumn("file", input_file_name())
            by_month = lines.groupBy(lit(name).alias("table_name"), "year", "month")
            file_count = count_distinct("file").alias("data_files")
            return by_month.agg(
                count("*").alias("row_count"),
                agg_fn(column).alias("control_total"),
                file_count,
            )

        tables = {"sales_clean": self.sales, "cancellations": self.cancellations}
        return union_by_name(
            run_concurrently(
                self.spark, *(partial(compact_table, *item) for item in tables.items())
            )
        )

    def process(self, batch_df: DataFrame, batch: int) -> None:
        self.merge(batch_df)

    def result(self) -> DataFrame:
        return self.sales.read().drop("source_customer_id")


class LiveCleaningLog(StreamJob):
    """Maintain the cumulative cleaning log, with per-batch counts in the batch_tallies table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = DeduplicatedTable(spark, f"{folder}/lines", TYPED_SCHEMA)
        self.tallies = BatchTable(
            spark,
            f"{folder}/batch_tallies",
            "outcome string, raw_rows bigint, lines bigint",
        )
        self.path = f"{folder}/cleaning_log"

    def process(self, batch_df: DataFrame, batch: int) -> None:
        new_df = self.lines.admit(
            cleaning.parse_invoice_dates(batch_df).distinct(), batch
        )
        raw_counts = audit.count_by_outcome(
            cleaning.cast_columns(batch_df),
            audit.outcome(),
            raw_rows=lit(1),
            lines=lit(0),
        )
        deduplicated_counts = audit.count_by_outcome(
            new_df, audit.outcome(), raw_rows=lit(0), lines=lit(1)
        )
        self.tallies.write(raw_counts.unionByName(deduplicated_counts), batch)
        replace_table(audit.cleaning_log_from_counts(self.tallies.read()), self.path)

    def result(self) -> DataFrame:
        empty_log = audit.cleaning_log_from_counts(self.tallies.read([]))
        return (
            read_if_present(self.spark, self.path, empty_log.schema)
            if self.tallies.batches()
            else empty_log
        )
