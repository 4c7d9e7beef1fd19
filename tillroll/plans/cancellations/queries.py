"""Queries that measure cancellations and match them to the original sales."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cancellations
from tillroll.plans.inputs import Inputs


def cancellation_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cancellation rates by country and month, with subtotals."""
    inputs = Inputs(spark, sf_dir)
    return cancellations.cancellation_rates(inputs.sales_with_repeats, inputs.cancelled)


def net_revenue_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's revenue net of refunds and its unit return rate."""
    inputs = Inputs(spark, sf_dir)
    return cancellations.net_revenue_by_product(inputs.sales, inputs.cancelled)


def match_cancellations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each cancellation line to the latest prior sale for the same customer and product."""
    inputs = Inputs(spark, sf_dir)
    return cancellations.match_cancellations(
        inputs.sales_with_repeats, inputs.cancelled
    )


def allocate_cancelled_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate cancelled units to sales in FIFO order, so no unit is refunded twice."""
    inputs = Inputs(spark, sf_dir)
    return cancellations.allocate_cancelled_units(inputs.sales, inputs.cancelled)
