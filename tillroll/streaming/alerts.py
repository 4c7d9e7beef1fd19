"""Alerts for products that a customer cancels within a day of ordering them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from tillroll.functions.times import day_number, days
from tillroll.operators import cleaning
from tillroll.sources.batch_tables import (
    BatchTable,
    DeduplicatedTable,
    expand_days,
    collect_day_numbers,
)
from tillroll.streaming.runner import StreamJob

EVENT_SCHEMA = "customer_id string, stock_code string, invoice_no string, invoice_date timestamp_ntz"
ALERT_SCHEMA = (
    "customer_id string, stock_code string, sale_invoice_no string, sale_date timestamp_ntz, "
    "cancel_invoice_no string, cancel_date timestamp_ntz"
)


def _join_within_24_hours(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Join each sale to cancellations for the same customer and product 0 to 24 hours later.

    The day is part of the join key, so a high-volume customer's sales are compared only with
    cancellations from the same or the following day.
    """
    sale_df = sales.withColumn("day", day_number())
    sale_df = sale_df.withColumnsRenamed(
        {"invoice_no": "sale_invoice_no", "invoice_date": "sale_date"}
    )
    cancel_df = cancellations.withColumn(
        "day", explode(array(day_number(), day_number() - 1))
    )
    cancel_df = cancel_df.withColumnsRenamed(
        {"invoice_no": "cancel_invoice_no", "invoice_date": "cancel_date"}
    )
    within_24_hours = col("cancel_date").between(
        col("sale_date"), col("sale_date") + days(1)
    )
    return sale_df.join(cancel_df, ["customer_id", "stock_code", "day"]).filter(
        within_24_hours
    )


class QuickCancellationAlerts(StreamJob):
    """Maintain an append-only table of cancellation alerts.

    Sales and cancellations are deduplicated, and a pair is emitted only in the batch in which its second
    event arrives. This prevents duplicate alerts without having to read the alerts table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = DeduplicatedTable(spark, f"{folder}/events", EVENT_SCHEMA)
        self.alerts = BatchTable(spark, f"{folder}/alerts", ALERT_SCHEMA)

    def process(self, batch_df: DataFrame, batch: int) -> None:
        is_eligible = (
            cleaning.is_sale() | cleaning.is_cancellation()
        ) & ~cleaning.is_guest()
        incoming = (
            cleaning.parse_invoice_dates(batch_df)
            .filter(is_eligible)
            .select(*self.events.key)
            .dropna()
        )
        new_df = self.events.admit(incoming.distinct(), batch)
        prior_df = self.events.read_days(
            expand_days(collect_day_numbers(new_df), 1, 1),
            self.events.batches_before(batch),
        )
        new_sales, new_cancellations = cleaning.split_cancellations(new_df)
        prior_sales, prior_cancellations = cleaning.split_cancellations(prior_df)
        new_sale_alerts = _join_within_24_hours(
            new_sales, new_cancellations.union(prior_cancellations)
        )
        self.alerts.write(
            new_sale_alerts.union(
                _join_within_24_hours(prior_sales, new_cancellations)
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
