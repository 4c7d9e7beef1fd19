"""Streaming aggregates by sale date. Late-arriving lines update the totals for their date, however old it is."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    when,
)

from tillroll.functions.money import exact_total, sum_or_zero
from tillroll.functions.times import is_on_days
from tillroll.operators import cleaning
from tillroll.operators.frames import top_per_group
from tillroll.schema import TYPED_SCHEMA
from tillroll.sources.batch_tables import (
    BY_DAY,
    BatchTable,
    DeduplicatedTable,
    expand_days,
    collect_day_numbers,
)
from tillroll.sources.tables import read_if_present, replace_partitions
from tillroll.streaming.runner import StreamJob


class DailyCountryRevenue(StreamJob):
    """Aggregate revenue, units, orders and cancellation lines per day and country, partitioned by day."""

    SCHEMA = (
        "sale_date date, country string, total_revenue double, items_sold double, "
        "orders bigint, cancellation_rows bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = DeduplicatedTable(spark, f"{folder}/lines", TYPED_SCHEMA)
        self.path = f"{folder}/daily_country_revenue"

    def process(self, batch_df: DataFrame, batch: int) -> None:
        is_sale = cleaning.is_sale()
        is_cancellation = cleaning.is_cancellation()
        new_df = self.lines.admit(
            cleaning.parse_invoice_dates(batch_df)
            .filter(is_sale | is_cancellation)
            .distinct(),
            batch,
        )
        updated_totals = (
            cleaning.add_line_revenue(self.lines.read_days(collect_day_numbers(new_df)))
            .fillna({"country": ""})
            .groupBy(col("invoice_date").cast("date").alias("sale_date"), "country")
            .agg(
                exact_total(when(is_sale, col("revenue"))).alias("total_revenue"),
                sum_or_zero(when(is_sale, col("quantity"))).alias("items_sold"),
                count_distinct(when(is_sale, col("invoice_no"))).alias("orders"),
                count_if(is_cancellation).alias("cancellation_rows"),
            )
        )
        replace_partitions(updated_totals, self.path, "sale_date")

    def result(self) -> DataFrame:
        return read_if_present(self.spark, self.path, self.SCHEMA)


class TrendingProducts(StreamJob):
    """Maintain the top merchandise by revenue for each sliding window of whole days, partitioned by window.

    Each batch appends its totals per day and stock code to a small table. Affected windows are
    re-ranked from these partial aggregates, so individual lines are never exploded across windows.
    """

    SCHEMA = "window_start date, position int, stock_code string, total_revenue double, units_sold double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        charge_codes: DataFrame,
        window_days: int = 7,
        n: int = 20,
    ):
        super().__init__(spark, folder)
        self.charge_codes = charge_codes
        self.reach = window_days - 1
        self.n = n
        self.lines = DeduplicatedTable(spark, f"{folder}/lines", TYPED_SCHEMA)
        sums_schema = (
            "invoice_date date, stock_code string, revenue double, quantity double"
        )
        self.sums = BatchTable(spark, f"{folder}/daily_sums", sums_schema, BY_DAY)
        self.path = f"{folder}/trending_products"

    def process(self, batch_df: DataFrame, batch: int) -> None:
        sales = cleaning.merchandise(
            cleaning.parse_invoice_dates(batch_df).filter(cleaning.is_sale()),
            self.charge_codes,
        )
        new_df = cleaning.add_line_revenue(self.lines.admit(sales.distinct(), batch))
        grouped = new_df.groupBy(
            col("invoice_date").cast("date").alias("invoice_date"), "stock_code"
        )
        self.sums.write(
            grouped.agg(
                exact_total().alias("revenue"), F.sum("quantity").alias("quantity")
            ),
            batch,
        )
        window_starts = expand_days(collect_day_numbers(new_df), self.reach, 0)
        window_totals = (
            self.sums.read_days(expand_days(window_starts, 0, self.reach))
            .withColumn("days_in", explode(lit(list(range(self.reach + 1)))))
            .withColumn("window_start", date_sub("invoice_date", "days_in"))
            .filter(is_on_days("window_start", window_starts))
            .groupBy("window_start", "stock_code")
            .agg(
                exact_total().alias("total_revenue"),
                F.sum("quantity").alias("units_sold"),
            )
        )
        top_products = top_per_group(
            window_totals,
            ["window_start"],
            [desc("total_revenue"), "stock_code"],
            self.n,
        )
        replace_partitions(top_products, self.path, "window_start")

    def result(self) -> DataFrame:
        return read_if_present(self.spark, self.path, self.SCHEMA)
