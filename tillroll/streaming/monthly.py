"""Incrementally update the monthly revenue table, rewriting only the months with new lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count, when

from tillroll.functions.money import sum_or_zero
from tillroll.operators import cleaning
from tillroll.operators.revenue import monthly_revenue
from tillroll.operators.spreading import repartition_by_time
from tillroll.schema import TYPED_SCHEMA
from tillroll.sources.batch_tables import BatchTable, DeduplicatedTable, month_key
from tillroll.sources.export_files import FileNamer, parse_text, with_base_names
from tillroll.sources.tables import read_if_present, replace_partitions
from tillroll.streaming.runner import StreamJob
from tillroll.workspace import run_concurrently

MONTHLY_SCHEMA = "year int, month int, month_name string, total_revenue double, orders bigint, items_sold double"


class MonthlyTable(StreamJob):
    """Maintain monthly revenue over all ingested lines, partitioned by month.

    Order counts are not additive, since a late-arriving line may belong to an existing invoice. Months with
    new lines are therefore recomputed from their stored lines, and no other month is read or written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = DeduplicatedTable(spark, f"{folder}/lines", TYPED_SCHEMA)
        self.refreshes = BatchTable(
            spark, f"{folder}/refreshes", "year int, month int, added_lines bigint"
        )
        self.path = f"{folder}/monthly_revenue"

    def refresh(self, raw_df: DataFrame) -> None:
        """Ingest raw lines. Each batch is logged as the last step, so the next run completes an interrupted batch."""
        sales = cleaning.parse_invoice_dates(raw_df).filter(cleaning.is_sale())
        self.lines.admit(repartition_by_time(sales).distinct(), in_spans=True)
        for batch in self.lines.batches()[len(self.refreshes.batches()) :]:
            new_df = cleaning.add_calendar_columns(self.lines.read([batch]))
            self.recompute(
                [month for (month,) in new_df.select(month_key()).distinct().collect()]
            )
            self.refreshes.write(
                new_df.groupBy("year", "month").agg(count("*").alias("added_lines")),
                batch,
            )

    def recompute(self, months: Iterable[int]) -> None:
        """Recompute the given months (YYYYMM, e.g. 202403) from stored lines and overwrite their partitions."""
        monthly_totals = monthly_revenue(
            cleaning.filter_sales(self.lines.read(partitions=months))
        )
        replace_partitions(monthly_totals, self.path, "year", "month")

    def process(self, batch_df: DataFrame, batch: int) -> None:
        self.refresh(batch_df)

    def result(self) -> DataFrame:
        return read_if_present(self.spark, self.path, MONTHLY_SCHEMA)

    def changes_since(self, batch: int) -> DataFrame:
        """Return monthly revenue with the added line count and status (new, updated or unchanged) since ``batch``."""
        is_later = col("batch") > batch
        added_lines = sum_or_zero(when(is_later, col("added_lines")))
        status = (
            when(bool_and(is_later), "new")
            .when(bool_or(is_later), "updated")
            .otherwise("unchanged")
        )
        by_month = self.refreshes.read_with_batch().groupBy("year", "month")
        return self.result().join(
            by_month.agg(added_lines.alias("added_lines"), status.alias("status")),
            ["year", "month"],
        )


class ExportWatcher(MonthlyTable):
    """Maintain monthly revenue from a stream of CSV exports, quarantining rejected files and malformed records."""

    def __init__(
        self, spark: SparkSession, folder: str, file_namer: FileNamer = with_base_names
    ):
        super().__init__(spark, folder)
        self.name_files = file_namer

    def load_history(self, raw_df: DataFrame) -> None:
        self.refresh(raw_df)

    def process(self, batch_df: DataFrame, batch: int) -> None:
        def write_batch(df: DataFrame, table_name: str) -> DataFrame:
            return BatchTable(
                self.spark, f"{self.folder}/{table_name}", df.schema
            ).write(df, batch)

        exports = parse_text(batch_df, self.name_files)
        run_concurrently(
            self.spark,
            lambda: write_batch(exports.rejected_files, "rejected_files"),
            lambda: write_batch(exports.malformed_records, "malformed_records"),
            lambda: self.refresh(exports.transactions),
        )
