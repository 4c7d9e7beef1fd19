"""Incrementally update each registered customer's purchase totals for rescoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tillroll.functions.money import exact_total, sum_or_zero
from tillroll.operators import cleaning
from tillroll.operators.frames import union_by_name, top_per_group
from tillroll.schema import TYPED_SCHEMA
from tillroll.sources.batch_tables import BY_CUSTOMER, BatchTable, DeduplicatedTable
from tillroll.streaming.runner import StreamJob

CUSTOMER_SCHEMA = "customer_id string, first_purchase timestamp_ntz, last_purchase timestamp_ntz, frequency bigint, monetary double"


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return top_per_group(versions, ["customer_id"], [desc("batch")], 1).drop("position")


class CustomerTotals(StreamJob):
    """Maintain the first and last purchase time, order count and total spend per customer.

    Each batch appends a new version only for the customers it changes, and reads return the latest
    version. Order keys are also stored, so an invoice split across deliveries is counted once.
    Both tables are clustered by customer, so a batch skips most other customers' rows. Compaction
    drops superseded versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = DeduplicatedTable(spark, f"{folder}/lines", TYPED_SCHEMA)
        self.orders = DeduplicatedTable(
            spark,
            f"{folder}/orders",
            "customer_id string, invoice_no string",
            BY_CUSTOMER,
        )
        self.customers = BatchTable(
            spark,
            f"{folder}/customers",
            CUSTOMER_SCHEMA,
            BY_CUSTOMER,
            fold=_get_latest_versions,
        )

    def process(self, batch_df: DataFrame, batch: int) -> None:
        registered_sales = cleaning.parse_invoice_dates(batch_df).filter(
            cleaning.is_sale() & ~cleaning.is_guest()
        )
        new_df = cleaning.add_line_revenue(
            self.lines.admit(registered_sales.distinct(), batch)
        )
        new_orders = self.orders.admit(
            new_df.select("customer_id", "invoice_no").dropna().distinct(), batch
        )
        versions = self.customers.read_slots(
            BY_CUSTOMER.slots_of(new_df), self.customers.batches_before(batch)
        )
        prior_totals = _get_latest_versions(
            versions.join(
                new_df.select("customer_id").distinct(), "customer_id", "left_semi"
            )
        )
        purchases = new_df.selectExpr(
            "customer_id",
            "invoice_date AS first_purchase",
            "invoice_date AS last_purchase",
            "revenue AS monetary",
        )
        combined_df = union_by_name(
            [
                prior_totals,
                purchases,
                new_orders.selectExpr("customer_id", "1L AS frequency"),
            ]
        )
        updated_totals = combined_df.groupBy("customer_id").agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            sum_or_zero("frequency").alias("frequency"),
            exact_total("monetary").alias("monetary"),
        )
        self.customers.write(updated_totals, batch)

    def result(self) -> DataFrame:
        return _get_latest_versions(self.customers.read_with_batch()).drop("batch")
