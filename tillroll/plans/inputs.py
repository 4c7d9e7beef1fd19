"""Input tables in a source directory, and the cleaned views used by queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning
from tillroll.sources.tables import read_table


class Inputs:
    """Lazily loads each input table on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def raw(self) -> DataFrame:
        """Raw sales history, with one row of string columns per invoice line."""
        return read_table(self.spark, self.folder, "sales_raw")

    @cached_property
    def feed(self) -> DataFrame:
        """Incremental invoice lines delivered after the historical data, with delivery_id and received_at."""
        return read_table(self.spark, self.folder, "invoice_feed")

    @cached_property
    def export_lines(self) -> DataFrame:
        """Archived CSV exports, one row per line of a file."""
        return read_table(self.spark, self.folder, "export_records")

    @cached_property
    def charge_codes(self) -> DataFrame:
        """Stock codes for shipping, fees and other charges."""
        return read_table(self.spark, self.folder, "charge_codes")

    @cached_property
    def sales(self) -> DataFrame:
        """Cleaned historical sales lines."""
        return cleaning.clean_sales(self.raw)

    @cached_property
    def sales_with_repeats(self) -> DataFrame:
        """Cleaned sales lines without deduplication, which avoids a shuffle when duplicates can't affect the result."""
        return cleaning.sales_with_repeats(self.raw)

    @cached_property
    def cancelled(self) -> DataFrame:
        """Historical cancellation lines."""
        return cleaning.cancelled_lines(self.raw)
